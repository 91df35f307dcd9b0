"""Preparing a table of documents for language-model training, stage by stage.

Every stage takes ``(spark, docs, root)`` and works on all documents that the
one before it kept. All but the last return the columns of the documents; the
last returns their tokens. ``root`` holds the tables ``documents``, ``labels``
and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.llm.benchmark_leaks import find_leaks
from seriescast.llm.fuzzy_passages import remove_shared_passages
from seriescast.llm.near_duplicates import near_duplicates
from seriescast.llm.quality_rules import apply_quality_rules
from seriescast.llm.storage import stored
from seriescast.llm.subword_sampling import sample_segmentations
from seriescast.llm.vocabulary import read_model


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``found``. These are stored first, so Spark sees whether they are few enough to broadcast."""
    dropped = stored(found.select("doc_id").distinct(), "dropped-ids")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    judged = apply_quality_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is alike in its five-word strings."""
    return _without(docs, near_duplicates(docs, shingle_words=5).where("not kept"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return remove_shared_passages(docs, length="n_chars" if "n_chars" in docs.columns else None)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two random segmentations of each remaining text into tokens."""
    return sample_segmentations(docs, read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
