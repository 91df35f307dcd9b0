"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Windows of template words are joined by hash with those of the
benchmark, and what fills the placeholders must be consistent: one value in the
question always stands for one value in the document, and the other way round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.words import PrefixHasher, Words, find_words, mix, pieces, shingles

WINDOW = 8

#: Placeholders a window may hold; more would match unrelated text.
MOST_SLOTS = 4

#: Characters of benchmark text that tasks compare with at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000

UNITS = "mm cm m km in ft mi mg g kg t lb oz ml l s sec min h hours days weeks years % percent usd eur dollars euros".split()


class Templates:
    """Template words of an Arrow column of texts."""

    def __init__(self) -> None:
        self.hasher = PrefixHasher(fold_case=True)
        self.units = find_words(pa.array([" ".join(UNITS)]), self.hasher).hashes
        self.ends = np.isin(np.arange(256), list(b".,;:!?)(\"'"))
        self.stops = np.isin(np.arange(256), list(b".!?:|"))

    def read(self, column: pa.Array) -> tuple[Words, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Words, the hash of what each says, and three readings: template hashes, and which words fill a placeholder.

        The second reading takes a capital that begins a sentence for a name too;
        the third has no placeholders.
        """
        words = find_words(column, self.hasher)
        data, start, end = words.data, words.start, words.end.copy()
        if not len(start):
            return words, words.hashes, [(words.hashes, np.zeros(0, bool))] * 3
        closing = self.stops[data[end - 1]]
        for _ in range(3):
            end -= self.ends[data[end - 1]] & (end - start > 1)
        said = self.hasher.spans(self.hasher.prefixes(data), start, end)
        head = data[start]
        number = (head >= 48) & (head <= 57) | np.isin(head, list(b"$-+")) & (end - start > 1) & (data[np.minimum(start + 1, len(data) - 1)] - 48 < 10)
        after_number = np.concatenate([[False], number[:-1]])
        unit = after_number & np.isin(said, self.units)
        # A capital marks a name unless it begins a sentence, a line or the text.
        begins = np.concatenate([[True], closing[:-1]])
        begins[words.first[:-1][words.first[:-1] < len(start)]] = True
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        begins[1:] |= breaks[start[1:]] > breaks[words.end[:-1]]
        second = data[np.minimum(start + 1, len(data) - 1)]
        capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        # Text all in capitals has no names to tell.
        small = (second >= 97) | (end - start == 1)
        readings = []
        for name in (capital & small & ~begins & ~number, capital & small & ~number):
            kind = np.select([number, unit, name], [1, 2, 3], 0).astype(np.uint64)
            readings.append((np.where(kind > 0, mix(kind), said), kind > 0))
        return words, said, [*readings, (said, np.zeros(len(said), bool))]


class Question:
    """Where a template window stands in the benchmark, and what fills its placeholders."""

    def __init__(self, items: list[tuple[int, str]]):
        #: By reading and window length: the item and place of each window hash.
        self.windows: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        words, said, readings = Templates().read(pa.array([text for _, text in items], pa.string()))
        self.ids = [item for item, _ in items]
        self.sizes = np.diff(words.first)
        spans = list(zip(words.first, words.first[1:]))
        self.said = [said[a:b] for a, b in spans]
        self.slots = [[slot[a:b] for a, b in spans] for _, slot in readings]
        lengths = {min(size, WINDOW) for size in self.sizes.tolist()} - {0}
        hashes = {(i, n): shingles(words._replace(hashes=template), n) for i, (template, _) in enumerate(readings) for n in lengths}
        for item, size in enumerate(self.sizes.tolist()):
            # An item shorter than a window has one of its own length.
            length = min(size, WINDOW)
            for at in range(size - length + 1 if size else 0):
                filled = [int(slots[item][at : at + length].sum()) for slots in self.slots]
                fitting = [i for i in (0, 1) if filled[i] * WINDOW <= MOST_SLOTS * length and (i == 0 or filled[1] > filled[0])]
                # Windows of little but placeholders are found by what they say.
                for reading in fitting if 0 in fitting else [2]:
                    values, first = hashes[reading, length]
                    self.windows[reading, length][int(values[first[item] + at])].append((item, at))
        self.hashes = {key: np.array(sorted(windows), np.uint64) for key, windows in self.windows.items()}

    def covered(self, item: int, hits: list[tuple[int, int, int]], said: np.ndarray) -> int:
        """Most words of the question that one passage of the document repeats consistently.

        ``hits`` are places in the question and in the document, and the reading.
        Those with the same shift between the texts belong together; stretches
        with other shifts add to them if near and filled with the same values.
        """
        size = int(self.sizes[item])
        length = min(size, WINDOW)
        shifts: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for at, place, reading in sorted(hits):
            shifts[place - at].append((at, place, reading))
        stretches = []
        for shift, there_hits in shifts.items():
            seen, there, back = set(), {}, {}
            for at, place, reading in there_hits:
                slots = np.flatnonzero(self.slots[reading][item][at : at + length])
                pairs = [(int(self.said[item][at + i]), int(said[place + i])) for i in slots]
                if _join_values(there, back, pairs):
                    seen.update(range(at, at + length))
            stretches.append((shift, seen, there))
        stretches.sort(key=lambda x: (-len(x[1]), x[0]))
        best = len(stretches[0][1])
        for shift, seen, there in stretches:
            if best == size:
                break
            seen, there = set(seen), dict(there)
            back = {b: a for a, b in there.items()}
            for other, more, values in stretches:
                if 0 < abs(other - shift) <= size and not more <= seen and _join_values(there, back, list(values.items())):
                    seen |= more
            best = max(best, len(seen))
        return best


def _join_values(there: dict[int, int], back: dict[int, int], pairs: list[tuple[int, int]]) -> bool:
    """Add ``pairs`` of values to those known in both directions, unless one contradicts them or another."""
    new, new_back = dict(pairs), {b: a for a, b in pairs}
    if not all(new[a] == b and new_back[b] == a and there.get(a, b) == b and back.get(b, a) == a for a, b in pairs):
        return False
    there.update(new)
    back.update(new_back)
    return True


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that repeat at least ``min_share`` of the words of a ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and ``share``, once for each row of ``docs``
    and item found in it. Null and empty texts match nothing; an item shorter
    than a window matches where all its words follow one another.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("length(trim(text)) > 0")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        hits = rows.mapInArrow(_matcher([tuple(x) for x in part.collect()], min_share), "doc_id long, item_id long, share double")
        found = hits if found is None else found.unionByName(hits)
    return found


def _matcher(items: list[tuple[int, str]], min_share: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, question = Templates(), Question(items)
        for batch in pieces(batches):
            words, said, readings = templates.read(batch.column("text"))
            found: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
            for (reading, length), wanted in question.hashes.items():
                hashes, first = shingles(words._replace(hashes=readings[reading][0]), length)
                near = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hits = np.flatnonzero(wanted[near] == hashes)
                rows = np.searchsorted(first, hits, "right") - 1
                places = words.first[rows] + hits - first[rows]
                # A text with fewer words than the window has one hash of them all.
                whole = places + length <= words.first[rows + 1]
                for hit, row, place in zip(hits[whole].tolist(), rows[whole].tolist(), places[whole].tolist()):
                    for item, at in question.windows[reading, length][int(hashes[hit])]:
                        found[row, item].append((at, place, reading))
            out = []
            for (row, item), places in found.items():
                share = question.covered(item, places, said) / int(question.sizes[item])
                if share >= min_share:
                    out.append((row, question.ids[item], share))
            if out:
                row, item, share = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "share"]
                )

    return match


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats half of a benchmark item or more, and the item."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
