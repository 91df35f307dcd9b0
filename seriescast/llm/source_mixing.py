"""Mixing the sources of a corpus to target weights by repeating documents.

Words are added up per source, a source's rate is its target over its words,
and each document is taken floor(rate) times plus once more with probability
equal to the fraction. That last draw is a hash of the document under a seed, so
reruns agree. Among a few seeds each source uses the one whose draws come closest
to its target, which matters where few or very long documents make up a source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.storage import stored
from seriescast.llm.words import IS_SPACE, pieces, text_bytes

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)

#: A document is taken at most this many times.
MOST_COPIES = 3

#: Seeds that a source chooses from.
SEEDS = 64


def count_words(column: pa.Array) -> np.ndarray:
    """Words of each text: runs of bytes other than spaces and the control characters 9 to 13."""
    data, offsets = text_bytes(column)
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = word[first]
    return np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words; null texts have none) and ``key`` (what draws are hashed from) of each row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), _key(doc_id, text).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes = pa.array(count_words(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], ["doc_id", "source", "key", "size"])

    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, key long, size long")


def source_rates(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    All words are shared among the sources by ``weights``, dealt in code point
    order with the null source last. A target above ``most`` times the source's
    words stops there and the excess goes to the others by weight. Columns:
    ``source``, ``source_size``, ``target``, ``whole`` (copies of every
    document), ``fraction`` (chance of one more) and ``seed``.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    # One narrow row per source from here on, so windows over all of them are small.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    shared = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources fill up in the order of cap / weight. The level per weight is highest
    # just when those that stop at their cap, and no others, are left out.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = F.max("level").over(Window.partitionBy())
    rated = (
        shared.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * level))
        .withColumn("rate", F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most))))
        .select("source", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("fraction"))
    )
    rated = stored(rated, "rates")
    drawn = _with_rates(sizes, rated)
    tried = drawn.groupBy("rates.source").agg(*[F.sum(F.when(_draw(F.lit(seed)) < F.col("rates.fraction"), F.col("size")).otherwise(0)).alias(f"s{seed}") for seed in range(SEEDS)])
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(missing - F.col(f"s{seed}")).alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    found = rated.alias("a").join(tried.alias("b"), F.expr("a.source <=> b.source"))
    return stored(found.select("a.*", best["seed"].alias("seed")), "rates")


def choose_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of each row of ``sizes``."""
    return _with_rates(sizes, rates).select("doc_id", "size", "rates.source_size", "rates.target", _copies().alias("copies"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The mixed corpus: every row of ``docs``, all its columns, as often as it is taken.

    Null and empty texts have no words but are repeated like the rest of their
    source; a source without any words is left out. Rows that repeat an id are
    taken equally often. A row without an id is drawn by its text.
    """
    rates = source_rates(stored(document_sizes(docs, doc_id, text, source), "sizes"), weights, most)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("source"), _key(doc_id, text).alias("key"))
    return _with_rates(rows, rates).select("row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("row.*")


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row with its source's rate. The rates are stored, so Spark knows whether they are small enough to broadcast."""
    return rows.alias("rows").join(rates.alias("rates"), F.expr("rows.source <=> rates.source"))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 that depends on the row's key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("key", seed), 11) / F.lit(float(1 << 53))


def _copies() -> Column:
    return F.col("rates.whole") + F.when(_draw(F.col("rates.seed")) < F.col("rates.fraction"), 1).otherwise(0)


def documents_by_source_weight(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all documents by source weight takes each of them, in words."""
    sizes = stored(document_sizes(spark.read.parquet(f"{root}/documents.parquet")), "sizes")
    chosen = choose_copies(sizes, source_rates(sizes))
    return chosen.withColumn("taken", F.col("copies") * F.col("size"))
