"""How text filters interact: what each removes in every order they could run in.

One pass over the bytes of a text tells which filters it fails. Everything else
follows from counts per combination of failed filters, of which there are only
32, so the documents are read once for all 120 orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.words import IS_SPACE, pieces, text_bytes

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: copy of a document with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

# The transducer. A byte is of one of five kinds; the state, between words or in
# one, and the kind of the next byte tell what that byte begins, ends or counts as.
SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
BEGINS_WORD, ENDS_WORD, IS_CAPITAL, IS_CODE_POINT, IS_SYMBOL = (1 << i for i in range(5))

KIND = np.full(256, OTHER, np.uint8)
KIND[IS_SPACE] = SPACE
KIND[ord("A") : ord("Z") + 1] = CAPITAL
KIND[list(SYMBOLS)] = SYMBOL
KIND[0x80:0xC0] = CONTINUATION

NEXT_STATE = np.array([0, 1, 1, 1, 1], np.uint8)
_COUNTS = np.array([IS_CODE_POINT, IS_CODE_POINT | IS_CAPITAL, IS_CODE_POINT | IS_SYMBOL, 0, IS_CODE_POINT], np.uint8)
OUTPUT = np.array([_COUNTS | [0, BEGINS_WORD, BEGINS_WORD, BEGINS_WORD, BEGINS_WORD], _COUNTS | [ENDS_WORD, 0, 0, 0, 0]], np.uint8)

#: Words put into the hash table at once.
WORD_BLOCK = 1 << 16


class TextCounts(NamedTuple):
    words: int
    distinct_words: int
    capitals: int
    code_points: int
    symbols: int

    def failed(self) -> int:
        """A bit for each of the filters A to D that the text fails."""
        fails = (
            self.words < MIN_WORDS,
            100 * self.distinct_words < MIN_DISTINCT_PERCENT * self.words,
            100 * self.capitals > MAX_CAPITAL_PERCENT * self.code_points,
            self.symbols > 0,
        )
        return sum(fail << bit for bit, fail in enumerate(fails))


def count_text(data: np.ndarray) -> TextCounts:
    """Counts of one UTF-8 text from a single pass of the transducer."""
    kind = KIND[data]
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = NEXT_STATE[kind]
    out = OUTPUT[state[:-1], kind]
    begins = np.flatnonzero(out & BEGINS_WORD)
    ends = np.flatnonzero(out & ENDS_WORD)
    if state[-1]:
        ends = np.append(ends, len(data))
    # A set compares the bytes themselves wherever hashes agree, so no two words are taken for one.
    text, table = data.tobytes(), set()
    for at in range(0, len(begins), WORD_BLOCK):
        table.update(text[a:b] for a, b in zip(begins[at : at + WORD_BLOCK].tolist(), ends[at : at + WORD_BLOCK].tolist()))
    return TextCounts(len(begins), len(table), *(int(np.count_nonzero(out & flag)) for flag in (IS_CAPITAL, IS_CODE_POINT, IS_SYMBOL)))


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text and ``failed`` (bits of the filters A to D) of each row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            texts = [data[a:b] for a, b in zip(offsets, offsets[1:])]
            digests = pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary())
            failed = pa.array([count_text(x).failed() for x in texts], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), digests, failed], ["doc_id", "part", "digest", "failed"])

    return rows.mapInArrow(check, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, digest binary, failed int")


def count_failures(checked: DataFrame) -> DataFrame:
    """Documents per ``part`` and combination of failed filters, copies of earlier documents told apart.

    ``checked`` has the columns of :func:`failed_filters` besides ``good`` and
    ``toxic`` (0 or 1). Copies are gathered per part before those of all parts
    meet, so a text that makes up a third of the rows does not land in one task.
    """
    counts = ["n", "good", "toxic"]
    # A row without an id is no copy, and nothing is a copy of it.
    known = checked.withColumn("digest", F.when(F.col("doc_id").isNotNull(), F.col("digest")))
    by_id = known.groupBy("digest", "part", "failed", "doc_id").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    by_part = by_id.groupBy("digest", "part", "failed").agg(*[F.sum(c).alias(c) for c in counts], F.min(F.struct("doc_id", *counts)).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = [F.when(F.col("digest").isNull(), F.col(c)).when(F.col("first.doc_id") == F.col("smallest"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in counts]
    split = by_part.withColumn("smallest", smallest).withColumn("original", F.struct(*originals))
    copies = [(F.col(c) - F.col(f"original.{c}")).alias(c) for c in counts]
    both = F.array(F.struct("failed", "original.*"), F.struct((F.col("failed") + COPY).alias("failed"), *copies))
    return split.select("part", F.inline(both)).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counts])


def filter_orders(spark: SparkSession) -> DataFrame:
    """What happens to a text at each step of each order, for every combination of filters it may fail.

    A fixed table of 32 x 120 x 5 rows. ``orders_removed`` is the number of
    orders in which the step's filter is the one that removes such a text.
    """
    steps = []
    orders = ["".join(order) for order in permutations(FILTERS)]
    for failed in range(1 << len(FILTERS)):
        fails = {f for bit, f in enumerate(FILTERS) if failed >> bit & 1}
        for order in orders:
            for step, here in enumerate(order, 1):
                gone, fail = bool(fails & set(order[: step - 1])), here in fails
                share = len(orders) // len(fails) if fail else 0
                steps.append((failed, order, step, int(not gone and not fail), int(fail and not gone), int(fail and gone), int(fails == {here}), share))
    return spark.createDataFrame(steps, "failed int, filter_order string, step int, kept int, removed int, redundant int, only int, orders_removed int")


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Counts for every part, order of the five filters and step.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter
    but were removed earlier), ``unique_fails`` (fail no other), ``good_lost``
    and ``toxic_lost`` (removed here though good, or toxic, by ``labels``) and
    ``shapley`` (removed by its filter, summed over all orders).

    Null texts count as empty, a null part as the empty string. Every row
    counts, also one that repeats an id; it is no copy of itself. A row without
    an id is no copy either.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    checked = failed_filters(docs, doc_id, text, part).join(marked, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # Each combination of a part meets the steps of that combination: at most 32 rows per part do.
    met = count_failures(checked).join(F.broadcast(filter_orders(docs.sparkSession)), "failed")
    return met.groupBy("part", "filter_order", "step").agg(
        F.sum(F.col("n") * F.col("kept")).alias("kept"),
        F.sum(F.col("n") * F.col("removed")).alias("removed"),
        F.sum(F.col("n") * F.col("redundant")).alias("redundant"),
        F.sum(F.col("n") * F.col("only")).alias("unique_fails"),
        F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
        F.sum(F.col("n") * F.col("orders_removed")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Interaction of the five filters on all documents, by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
