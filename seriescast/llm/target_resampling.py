"""Drawing the documents that resemble a target corpus, by importance resampling.

Texts are split by an untrained pre-tokeniser, and every run of words falls into
a bucket by its CRC. How much more frequent a bucket is in the target than in the
documents is its gain; a document's weight is the sum over its features. Gumbel
noise on the weights turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from seriescast.llm.storage import stored
from seriescast.llm.words import pieces

BUCKETS = 10_000

#: Words are runs of characters other than ASCII ones that are neither digits nor small letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

#: Scores that are ranked together.
BAND = 1 << 16

#: Characters split at once; longer texts are cut between words.
BLOCK = 1 << 19

#: Checksums of distinct words that a task remembers, and the longest of these words.
REMEMBERED, REMEMBERED_LENGTH = 1 << 18, 64


class WordRuns(dict):
    """Buckets of all runs of 1 to ``longest`` words of a text, remembering checksums by word."""

    def __init__(self, longest: int, buckets: int):
        super().__init__()
        self.longest, self.buckets = longest, buckets
        self.split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True).pre_tokenize_str

    def __missing__(self, word: str) -> int:
        code = crc32(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = code
        return code

    def features(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every run."""
        count, found, before = 0, [], []
        for block in blocks(text.encode().lower().decode()):
            # Words come with their offsets; a window of n of these pairs is a run of n words.
            new = self.split(block)
            count += len(new)
            pairs = before + new
            codes = [self[word] for word, _ in pairs]
            found.append(np.array(codes[len(before) :], np.uint32))
            for size in range(2, self.longest + 1):
                # A checksum goes on from that of the run without its last word.
                codes = [crc32(b" " + word.encode(), code) for code, (word, _) in zip(codes, pairs[size - 1 :])]
                found.append(np.array(codes[max(len(before) - size + 1, 0) :], np.uint32))
            before = pairs[max(len(pairs) - self.longest + 1, 0) :]
        runs = np.concatenate(found) if found else np.zeros(0, np.uint32)
        return count, (runs % np.uint32(self.buckets)).astype(np.int32)


def blocks(text: str) -> Iterator[str]:
    """A text in parts of about ``BLOCK`` characters that do not cut words."""
    at = 0
    while at < len(text):
        cut = BETWEEN_WORDS.search(text, at + BLOCK)
        stop = cut.end() if cut else len(text)
        yield text[at:stop]
        at = stop


def word_run_buckets(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` (the bucket of every run of words, repeats included) of each row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WordRuns(longest, buckets)
        for batch in pieces(batches):
            made = [runs.features(x.as_py() or "") for x in batch.column("text")]
            ends = np.cumsum([0, *(len(found) for _, found in made)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *(found for _, found in made)])
            counts = pa.array([count for count, _ in made], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.ListArray.from_arrays(ends, values)], ["doc_id", "n_words", "found"])

    return rows.mapInArrow(split, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, found array<int>")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all rows; every task sends one histogram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("found").flatten(), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in features.select("found").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over corpus share, each count raised by one."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, more likely the more they resemble ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1, 2, 3... for those drawn, by
    descending score and then ascending id; null for the others). ``target``
    needs a column ``text``.

    Null and empty texts have no features and weigh 0. A row's noise depends on
    its id and the seed alone: rows that repeat an id share it, and a missing id
    counts as empty text.
    """
    features = stored(word_run_buckets(docs, longest, buckets, doc_id, text), "word-runs")
    aims = word_run_buckets(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aims, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            sums = np.concatenate([[0], np.cumsum(gains[found.flatten()])])
            ends = np.concatenate([[0], np.cumsum(found.value_lengths())]).astype(np.int64)
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    return _ranked(scored, F.col("n_words") >= min_words, percent)


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Number the highest scores among the eligible rows.

    Rows are counted by band of scores, then by score within the band, which gives
    every score its first rank; only rows with equal scores meet in one window. The
    noise spreads copies of one text over thousands of scores.
    """
    counts = stored(scored.where(eligible).groupBy("score", F.floor(F.col("score") / BAND).alias("band")).agg(F.count("*").alias("n")), "counts")
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("size").over(Window.partitionBy()) * percent / 100)
    bands = counts.groupBy("band").agg(F.sum("n").alias("size")).select("band", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("higher"), drawn.alias("drawn"))
    within = Window.partitionBy("band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.col("higher") + F.coalesce(F.sum("n").over(within), F.lit(0))
    places = stored(counts.join(bands.where("higher < drawn"), "band").select("score", above.alias("above"), "drawn").where("above < drawn"), "places")

    placed = scored.withColumn("eligible", eligible).join(places, "score", "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    near = placed.where("eligible and above is not null").withColumn("place", place)
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = placed.where("not eligible or above is null").select(*columns, F.lit(None).cast("long").alias("rank"))
    return near.select(*columns, F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank")).unionByName(rest)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A draw of one document in ten, more likely the more its words resemble those of the benchmark."""
    return resample_to_target(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
