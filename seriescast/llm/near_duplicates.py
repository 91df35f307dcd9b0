"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, the
smallest and the largest, so a signature of a given length costs half the hash
evaluations of plain MinHash. Documents that agree on all values of a band are
candidates; a link needs the exact Jaccard similarity of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.components import connected_components
from seriescast.llm.storage import stored
from seriescast.llm.words import PrefixHasher, find_words, mix, pieces, shingles

#: Signature: 240 values from 120 permutations, in 40 bands of 6. A pair at
#: similarity 0.8 shares no band with probability (1 - 0.8**6)**40 = 5e-6.
BANDS = 40
BAND_SIZE = 6

#: Rounds against one document of each bucket before all remaining pairs are compared.
LEADER_ROUNDS = 4

#: Bytes kept of each shingle hash when full sets are compared.
HASH_BYTES = 6

#: 64-bit values in the parity bitmap of a set. A bit tells whether an odd number
#: of shingles falls on it, so two sets differ in at least as many shingles as
#: their bitmaps do in bits.
PARITY_LONGS = 16


def near_duplicates(
    docs: DataFrame, shingle_words: int = 2, min_percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose word sets are alike, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set of ``shingle_words``-word shingles), ``component_id`` (smallest id
    of the group) and ``kept`` (true for that document).

    Null and empty texts have no shingles and are linked with nothing; a text
    with fewer words counts as one shingle. Rows that repeat an id share one
    group and one decision. A row without an id is kept, with a null group.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(rows.mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")

    # Documents with the same set are one node of the graph, named by the smallest id.
    same = ["set_1", "set_2", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = stored(filled.select("doc_id", *same).join(nodes, same).select("doc_id", "node"), "members")

    first_rows = filled.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    banded = first_rows.select("doc_id", "n_shingles", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = stored(banded.join(shared.select("band"), "band"), "buckets")
    sets = stored(rows.join(buckets.select("doc_id").distinct(), "doc_id").mapInArrow(_set_maker(shingle_words), _SET).dropDuplicates(["doc_id"]), "sets")

    # Comparing a bucket with one of its documents joins up large groups with
    # few comparisons. What is still apart gets another leader, and in the end
    # every pair of a bucket that lies in different groups is compared.
    links = groups = None
    apart = buckets.withColumn("component", F.col("doc_id"))
    for turn in range(LEADER_ROUNDS + 1):
        last = turn == LEADER_ROUNDS
        pairs = _pairs_apart(apart.join(sets.select("doc_id", "parity"), "doc_id"), min_percent) if last else _pairs_with_leader(apart, turn)
        found = stored(_alike(pairs, sets, min_percent), "links")
        links = found if links is None else links.unionByName(found)
        if turn == 0 or not found.isEmpty():
            groups = stored(connected_components(links), "groups")
        if last:
            break
        placed = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        apart = stored(placed.join(split.select("band"), "band"), "apart")
        if apart.isEmpty():
            break

    grouped = members.join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id")).distinct()
    return (
        sketches.select("doc_id", "n_shingles")
        .join(grouped, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _pairs_with_leader(apart: DataFrame, turn: int) -> DataFrame:
    """Each document of a bucket with the one that comes first in an order that changes every turn."""
    rank = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
    leader = F.min(F.struct(rank.alias("rank"), "doc_id", "n_shingles", "component"))
    led = apart.join(apart.groupBy("band").agg(leader.alias("leader")), "band")
    # Groups that are already joined need no further link.
    other = led.where("component <> leader.component")
    return other.select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b"), F.col("n_shingles").alias("n_a"), F.col("leader.n_shingles").alias("n_b"))


def _pairs_apart(apart: DataFrame, min_percent: int) -> DataFrame:
    """All pairs of a bucket in different groups, but for those whose parity bitmaps prove them unlike."""
    left, right = apart.alias("l"), apart.alias("r")
    differ = " + ".join(f"bit_count(l.parity[{i}] ^ r.parity[{i}])" for i in range(PARITY_LONGS))
    alike = f"({differ}) * {100 + min_percent} <= (l.n_shingles + r.n_shingles) * {100 - min_percent}"
    return left.join(right, F.expr(f"l.band = r.band and l.component < r.component and {alike}")).select(
        F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), F.col("l.n_shingles").alias("n_a"), F.col("r.n_shingles").alias("n_b")
    )


def _alike(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; sizes alone rule many out."""
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    pairs = pairs.where("a <> b").where(100 * small >= min_percent * large).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.join(sets.selectExpr("doc_id as a", "hashes as set_a"), "a").join(sets.selectExpr("doc_id as b", "hashes as set_b"), "b")
    return both.mapInArrow(_comparer(min_percent), "a long, b long")


_SKETCH = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"
_SET = "doc_id long, hashes binary, parity array<long>"


def _document_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and distinct shingle hashes, sorted, of the documents of each slice."""
    hasher = PrefixHasher(fold_case=True)
    for batch in pieces(batches):
        found, first = shingles(find_words(batch.column("text"), hasher), size)
        yield batch.column("doc_id"), [np.unique(found[a:b]) for a, b in zip(first, first[1:])]


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            seeds = mix(np.arange(1, BANDS * BAND_SIZE // 2 + 1, dtype=np.uint64)) | np.uint64(1)
            shift = mix(seeds)
            place = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))
            for ids, sets in _document_sets(batches, size):
                sums = np.zeros((len(sets), 2), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for row, hashes in enumerate(sets):
                    if not len(hashes):
                        continue
                    sums[row] = hashes.sum(), mix(hashes ^ np.uint64(0x5851F42D4C957F2D)).sum()
                    low, high = np.full(len(seeds), ~np.uint64(0)), np.zeros(len(seeds), np.uint64)
                    for at in range(0, len(hashes), 2048):
                        permuted = hashes[at : at + 2048, None] * seeds + shift
                        low, high = np.minimum(low, permuted.min(0)), np.maximum(high, permuted.max(0))
                    values = np.concatenate([low, high]).reshape(BAND_SIZE, BANDS)
                    band = place
                    for part in values:
                        band = mix(band * np.uint64(31) + part)
                    bands[row] = band
                counts = np.array([len(x) for x in sets], np.int64)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)), lists],
                    ["doc_id", "n_shingles", "set_1", "set_2", "bands"],
                )

    return sketch


def _set_maker(size: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _document_sets(batches, size):
            packed = [x.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes() for x in sets]
            bits = 64 * PARITY_LONGS
            odd = [np.packbits(np.bincount((x % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary()), pa.array(odd, pa.list_(pa.int64()))], ["doc_id", "hashes", "parity"])

    return make


def _comparer(min_percent: int):
    def unpack(packed: bytes) -> np.ndarray:
        out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
        out[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
        return out.view(np.uint64).ravel()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = unpack(a.as_py()), unpack(b.as_py())
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * shared >= min_percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return compare


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents: two-word shingles, similarity of 80 % or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
