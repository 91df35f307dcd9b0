"""Removing every long byte string that occurs more than once, anywhere in a corpus.

Each window of ``LENGTH`` bytes has an anchor: the shorter string in it with the
smallest hash. Equal windows have equal anchors at the same place, so only texts
around anchors that occur twice need to meet. Anchors are long enough that common
phrases, which a large corpus is full of, don't make texts meet. There, suffixes are sorted by
merging; two suffixes are compared by a binary search for their common beginning
over prefix hashes, and equal neighbours are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.storage import stored
from seriescast.llm.words import PrefixHasher, pieces, text_bytes

LENGTH = 200
ANCHOR = 80

#: Longest part of a text handled at once; positions in it fit the low bits of an anchor's rank.
SECTION = 1 << 23
PLACE = np.uint64((1 << 24) - 1)

#: Texts around one anchor that are sorted together; larger groups are split and their rest is compared by hash.
GROUP = 4096


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` without the bytes that a repeated string of ``LENGTH`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes, which may cut a character). Repeats
    may overlap, and stand in one text or in two; they are judged on the input.
    Null texts count as empty. A repeated row repeats its text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.xxhash64(doc_id, whole).alias("row"))
    # Both the count of anchors and the join with it read the runs, so these are found once.
    runs = stored(rows.where(F.octet_length("text") >= LENGTH).select("row", "text").mapInArrow(_anchored_runs, _RUN), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(runs.join(anchors.select("anchor"), "anchor"), "shared-runs")

    # Runs of windows that recur as a whole are settled; the others meet those with the same anchor.
    alike = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "windows")).alias("first"))
    alike = stored(alike, "distinct-runs")
    groups = alike.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("least")).where("members > 1 and least = 1")
    repeated = shared.join(alike.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    settled = repeated.select("row", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    parts = F.ceil(F.col("members") / GROUP)
    open_runs = alike.join(groups, "anchor").select(
        "first.row", F.struct("first.start", "first.windows", "anchor", (F.col("n") > 1).alias("known"), parts.alias("parts")).alias("run")
    )
    by_row = open_runs.groupBy("row").agg(F.collect_list("run").alias("runs"))
    cut = rows.select("row", "text").join(by_row, "row")
    texts = cut.select("row", F.col("text").cast("binary").alias("bytes"), F.explode("runs").alias("run")).select(
        "row", "run.*", F.expr(f"substring(bytes, run.start + 1, run.windows + {LENGTH - 1})").alias("bytes")
    )
    part = F.pmod(F.xxhash64("row", "start"), F.col("parts")).alias("part")
    together = texts.select("*", part).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = stored(together.mapInArrow(_sorted_repeats, _FOUND), "found-repeats")
    across = found.where("window is not null").groupBy("window").agg(F.collect_set(F.struct("row", "start", "end")).alias("at")).where("size(at) > 1")
    spans = settled.unionByName(found.where("window is null").select("row", "start", "end")).unionByName(across.select(F.inline("at")))
    packed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return rows.join(packed, "row", "left").select("doc_id", "text", "spans").mapInArrow(_without_spans, _result_type(rows))


_RUN = "anchor long, content long, row long, start int, windows int"
_FOUND = "row long, start int, end int, window long"


def _result_type(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal runs of windows with one anchor, of at least one window each."""
    hasher = PrefixHasher()
    for batch in pieces(batches):
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("row").to_numpy()
        for begin in range(0, max(len(data) - LENGTH + 1, 0), SECTION):
            section = data[begin : begin + SECTION + LENGTH - 1]
            sums = hasher.prefixes(section)
            at = np.arange(len(section) - ANCHOR + 1)
            hashes = hasher.spans(sums, at, at + ANCHOR)
            least = _window_minimum(hashes & ~PLACE | at.astype(np.uint64), LENGTH - ANCHOR + 1)
            window = np.arange(len(least))
            row = np.searchsorted(offsets, window + begin, "right") - 1 if len(offsets) > 2 else np.zeros(len(least), np.int64)
            inside = np.flatnonzero(window + begin + LENGTH <= offsets[row + 1])
            if not len(inside):
                continue
            change = (np.diff(least[inside]) != 0) | (np.diff(inside) != 1)
            first = inside[np.concatenate([[True], change])]
            last = inside[np.concatenate([change, [True]])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[(least[first] & PLACE).astype(np.int64)].view(np.int64)),
                    pa.array(hasher.spans(sums, first, last + LENGTH).view(np.int64)),
                    pa.array(ids[row[first]]),
                    pa.array((first + begin - offsets[row[first]]).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)),
                ],
                ["anchor", "content", "row", "start", "windows"],
            )


class Suffixes:
    """Comparison of suffixes of ``data`` up to ``LENGTH`` bytes, by hashes of their beginnings."""

    def __init__(self, data: np.ndarray, hasher: PrefixHasher):
        self.data, self.hasher, self.sums = data, hasher, hasher.prefixes(data)
        at = np.arange(max(len(data) - LENGTH + 1, 0))
        self.whole = self.hash(at, at + LENGTH)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes to compare strings of one length with."""
        return (self.sums[end] - self.sums[start]) * self.hasher.down[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each pair, found by binary search."""
        out = np.full(len(a), LENGTH, np.int64)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[differ], b[differ]
        length = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            more = np.minimum(length + step, LENGTH - 1)
            length = np.where(self.hash(a + length, a + more) == self.hash(b + length, b + more), more, length)
        out[differ] = length
        return out

    def below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        length = self.common(a, b)
        ends = length == LENGTH
        length[ends] = 0
        return np.where(ends, or_equal, self.data[a + length] < self.data[b + length])

    def sort(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``start`` merge-sorted by suffix inside each group of neighbouring entries."""
        start = start.copy()
        if not len(start):
            return start
        edge = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0, [True]]))
        size = np.diff(edge)
        low, high = np.repeat(edge[:-1], size), np.repeat(edge[1:], size)
        index, width = np.arange(len(start)), 1
        while width < size.max():
            left = low + (index - low) // (2 * width) * (2 * width)
            middle = left + width
            moving = np.flatnonzero(middle < high)
            begin, middle, end = left[moving], middle[moving], np.minimum(left + 2 * width, high)[moving]
            on_right = moving >= middle
            # How many entries of the other half come before each entry.
            other = np.where(on_right, begin, middle)
            least, most = other.copy(), np.where(on_right, middle, end)
            while len(busy := np.flatnonzero(least < most)):
                probe = (least[busy] + most[busy]) // 2
                before = self.below(start[probe], start[moving[busy]], on_right[busy])
                least[busy] = np.where(before, probe + 1, least[busy])
                most[busy] = np.where(before, most[busy], probe)
            place = begin + moving - np.where(on_right, middle, begin) + least - other
            start[place] = start[moving]
            width *= 2
        return start


def _slabs(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.Table]:
    """Sorted batches cut into tables of about ``size`` bytes of text that never split a group."""
    held, amount = [], 0
    for batch in batches:
        anchors, parts = batch.column("anchor").to_numpy(), batch.column("part").to_numpy()
        new = np.concatenate([[0], np.flatnonzero((np.diff(anchors) != 0) | (np.diff(parts) != 0)) + 1, [len(anchors)]])
        sizes = np.concatenate([[0], np.cumsum(batch.column("windows").to_numpy().astype(np.int64) + LENGTH - 1)])
        for a, b in zip(new, new[1:]):
            key = (anchors[a], parts[a]) if b > a else None
            if held and amount >= size and key != last:
                yield pa.Table.from_batches(held)
                held, amount = [], 0
            held.append(batch.slice(a, b - a))
            amount, last = amount + sizes[b] - sizes[a], key
    if held:
        yield pa.Table.from_batches(held)


def _sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that equal another window; of split groups also the hashes of single ones."""
    hasher = PrefixHasher()
    for table in _slabs(batches):
        table = table.combine_chunks()
        column = table.column("bytes").combine_chunks()
        data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        windows = table.column("windows").to_numpy().astype(np.int64)
        first = np.concatenate([[0], np.cumsum(windows + LENGTH - 1)])[:-1]
        run = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows) + first[run]
        suffixes = Suffixes(data, hasher)
        # Equal windows hold the anchor at the same distance from their start.
        anchor_at = _anchor_places(data, first, windows, suffixes)
        group = np.unique(np.stack([table.column("anchor").to_numpy(), table.column("part").to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        family = group[run] * LENGTH + anchor_at[run] - start
        order = np.argsort(family, kind="stable")
        ordered = suffixes.sort(start[order], family[order])
        back = np.zeros(len(data) + 1, np.int64)
        back[start] = np.arange(len(start))
        a, b = ordered[:-1], ordered[1:]
        near = np.flatnonzero((np.diff(family[order]) == 0) & (suffixes.whole[a] == suffixes.whole[b]))
        view = sliding_window_view(data, LENGTH) if len(data) >= LENGTH else data.reshape(0, 1)
        real = np.concatenate([(view[a[x]] == view[b[x]]).all(1) for x in np.array_split(near, len(near) // 20_000 + 1)]) if len(near) else near.astype(bool)
        equal = np.zeros(len(start), bool)
        equal[back[a[near[real]]]] = equal[back[b[near[real]]]] = True
        offset = table.column("start").to_numpy().astype(np.int64)[run] + start - first[run]
        rows, known, parts = (table.column(x).to_numpy()[run] for x in ("row", "known", "parts"))
        known = known.astype(bool)
        hit = np.flatnonzero(equal & ~known)
        joined = np.concatenate([[False], (np.diff(hit) == 1) & (np.diff(run[hit]) == 0)]) if len(hit) else np.zeros(0, bool)
        head = hit[~joined]
        tail = hit[np.concatenate([~joined[1:], [True]])] if len(hit) else hit
        # In a split group every distinct window is shown to the other parts once.
        leader = np.ones(len(ordered), bool)
        leader[near[real] + 1] = False
        shown = back[ordered[leader]]
        shown = shown[parts[shown] > 1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([rows[head], rows[shown]])),
                pa.array(np.concatenate([offset[head], offset[shown]]).astype(np.int32)),
                pa.array(np.concatenate([offset[tail], offset[shown]]).astype(np.int32) + np.int32(LENGTH)),
                pa.concat_arrays([pa.nulls(len(head), pa.int64()), pa.array(hasher.spans(suffixes.sums, start[shown], start[shown] + LENGTH).view(np.int64))]),
            ],
            ["row", "start", "end", "window"],
        )


def _anchor_places(data: np.ndarray, first: np.ndarray, windows: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """Where the anchor of each run stands: the smallest rank in its first window."""
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = suffixes.hasher.spans(suffixes.sums, at, at + ANCHOR)
    return (_window_minimum(hashes & ~PLACE | at.astype(np.uint64), LENGTH - ANCHOR + 1)[first] & PLACE).astype(np.int64)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_py().encode()
            kept, removed, n, end = [], 0, 0, 0
            for a, b in sorted((x["start"], x["end"]) for x in spans.as_py() or ()):
                if a > end or n == 0:
                    kept.append(data[end:a])
                    n += 1
                    removed -= a
                    removed += b
                    end = b
                elif b > end:
                    removed += b - end
                    end = b
            kept.append(data[end:])
            out.append((len(data), removed, n, b"".join(kept)))
        columns = [pa.array([x[i] for x in out], pa.int64() if i < 3 else pa.binary()) for i in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings of 200 bytes leave of every document: sizes and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
