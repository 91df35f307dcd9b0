"""Quality scores of documents from random-indexing word vectors and a small network.

Every token has a fixed sparse random vector; a token's word vector is the sum
of those of its neighbours, so tokens used alike get similar vectors. A document
is the mean of its tokens' vectors, which a two-layer network turns into a
probability, calibrated by one temperature. The vectors, network and temperature
are fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.storage import stored
from seriescast.llm.words import PrefixHasher, mix, pieces, text_bytes

#: Tokens share this many word vectors by hash, so the model has a fixed size.
SLOTS = 1 << 15
DIMENSIONS = 48
REACH = 2
AGAIN = 0

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000


class Network(NamedTuple):
    """Word vectors, scaling of document vectors, two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh((pooled - self.mean) / self.spread @ self.hidden + self.hidden_bias)
        return inner @ self.output + self.output_bias

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -40, 40)))


#: Kinds of bytes: 0 space, 1 small letter or beyond ASCII, 2 capital, 3 digit, 4 other sign.
KINDS = np.full(256, 4, np.uint8)
KINDS[:33] = 0
KINDS[97:123] = KINDS[128:] = 1
KINDS[65:91] = 2
KINDS[48:58] = 3


def token_slots(column: pa.Array, hasher: PrefixHasher) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each token of a string column, and where each row's tokens begin (one entry more).

    Tokens are runs of bytes of one kind. Runs of capitals and of digits count by
    length only; a token that repeats the one before is the token "again".
    """
    data, offsets = text_bytes(column)
    kinds = KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    keep = kinds[start] > 0
    start, end = start[keep], end[keep]
    spelled = hasher.spans(hasher.prefixes(data), start, end)
    kind = kinds[start]
    shape = mix(kind.astype(np.uint64) * np.uint64(1000) + np.minimum(end - start, 4).astype(np.uint64))
    slots = np.where((kind == 2) | (kind == 3), shape, spelled) % np.uint64(SLOTS)
    slots, first = slots.astype(np.int64), np.searchsorted(start, offsets)
    again = np.zeros(len(slots), bool)
    again[1:] = slots[1:] == slots[:-1]
    again[first[:-1][first[:-1] < len(slots)]] = False
    return np.where(again, AGAIN, slots), first


def index_vectors() -> np.ndarray:
    """The fixed random vector of each slot: four entries of 1 or -1."""
    slot = np.arange(SLOTS, dtype=np.uint64)[:, None]
    draws = mix(slot * np.uint64(8) + np.arange(4, dtype=np.uint64) + np.uint64(1))
    out = np.zeros((SLOTS, DIMENSIONS), np.float32)
    np.add.at(out, (slot.astype(np.int64), (draws >> np.uint64(1)).astype(np.int64) % DIMENSIONS), np.where(draws & np.uint64(1), 1, -1))
    return out


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors per slot, over one task's texts, in blocks of slots."""
    random, hasher = index_vectors(), PrefixHasher()
    sums = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for batch in pieces(batches):
        slots, first = token_slots(batch.column("text"), hasher)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for away in range(1, REACH + 1):
            left, right = slots[:-away], slots[away:]
            same = row[:-away] == row[away:]
            pairs, n = np.unique(np.concatenate([left[same] * SLOTS + right[same], right[same] * SLOTS + left[same]]), return_counts=True)
            target, begin = np.unique(pairs // SLOTS, return_index=True)
            if len(target):
                sums[target] += np.add.reduceat(random[pairs % SLOTS] * n[:, None].astype(np.float32), begin)
    blocks = sums.reshape(32, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(32), pa.int32()), pa.array([x.tobytes() for x in blocks], pa.binary())], ["block", "sums"])


def _add_blocks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table.column("sums"))
    return pa.table({"block": table.column("block")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Word vectors of length 1 (or 0) for every slot, learned from ``texts``."""
    parts = texts.select("text").repartition(8).mapInArrow(_neighbour_sums, "block int, sums binary")
    blocks = parts.groupBy("block").applyInArrow(_add_blocks, "block int, sums binary").collect()
    vectors = np.concatenate([np.frombuffer(x["sums"], np.float32) for x in sorted(blocks)]).reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pool(column: pa.Array, vectors: np.ndarray, hasher: PrefixHasher) -> np.ndarray:
    slots, first = token_slots(column, hasher)
    out = np.zeros((len(column), DIMENSIONS), np.float64)
    for row, (a, b) in enumerate(zip(first, first[1:])):
        for at in range(a, b, 65_536):
            out[row] += vectors[slots[at : min(b, at + 65_536)]].sum(0, dtype=np.float64)
    return out / np.maximum(np.diff(first), 1)[:, None]


def fit_network(pooled: np.ndarray, good: np.ndarray, vectors: np.ndarray, hidden: int = 16, steps: int = 1500, seed: int = 7) -> Network:
    """Train by Adam on four fifths of the rows, and set the temperature on the rest."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(good))
    held, used = order[: len(good) // 5], order[len(good) // 5 :]
    mean, spread = pooled.mean(0), pooled.std(0) + 1e-6
    x, y = (pooled - mean) / spread, good.astype(float)
    weights = [draw.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.choice(used, min(256, len(used)), replace=False)
        inner = np.tanh(x[rows] @ weights[0] + weights[1])
        miss = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
        back = miss[:, None] * weights[2] * (1 - inner**2)
        slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ miss + 1e-4 * weights[2], miss.sum(keepdims=True)]
        for w, m, v, slope in zip(weights, first, second, slopes):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(vectors, mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if len(held) < 10:
        return network
    logits, truth = network.logits(pooled[held]), y[held]
    loss = lambda t: np.mean(np.logaddexp(0, -np.where(truth > 0, 1, -1) * logits / t))
    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 41), key=loss)))


def fit_quality_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``quality``), on about ``sample_rows`` rows of it at most.

    None if there are not labels of both kinds.
    """
    n = labelled.count()
    # Rows are drawn by a hash of the id, so every run draws the same.
    share = min(1.0, sample_rows / max(n, 1))
    sample = stored(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))), "labelled-sample")
    vectors = word_vectors(sample)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHasher()
        for batch in pieces(batches):
            packed = [x.tobytes() for x in _pool(batch.column("text"), vectors, hasher)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "pooled"])

    kinds = "doc_id long, quality int, pooled binary"
    rows = sorted(sample.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(pool, kinds).collect())
    good = np.array([x["quality"] for x in rows], float)
    if not 0 < good.sum() < len(good):
        return None
    return fit_network(np.stack([np.frombuffer(x["pooled"]) for x in rows]), good, vectors)


def score_quality(docs: DataFrame, model: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``; 0.5 without a model.

    Null texts count as empty; the score of an empty text is that of a mean of no vectors.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHasher()
        for batch in pieces(batches):
            found = model.probabilities(_pool(batch.column("text"), model.vectors, hasher)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs.join(labels.where(~held_out), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
