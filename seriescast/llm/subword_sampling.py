"""Several distinct random segmentations of each text into SentencePiece tokens, and back.

All segmentations of a text form a lattice. Its paths are drawn without
replacement by the Gumbel-top-k trick: every path has a perturbed log
probability, and a best-first search takes the k largest. A search state is a
path already taken plus the place where another one leaves it; its bound is the
largest perturbed value of all paths that leave there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.vocabulary import read_model
from seriescast.llm.words import mix, pieces

SPACE = 0x2581
SMOOTHING = 0.2

#: Bytes of texts whose words share a lattice. A task holds some hundred times as much.
CHUNK_BYTES = 1 << 20

#: Paths with less than exp(-NEGLIGIBLE) of the probability can't be drawn: random numbers have 53 bits.
NEGLIGIBLE = 45.0
BASE = 0x9E3779B97F4A7C15 | 1


class Pieces:
    """The vocabulary with a probability for each piece.

    The model ranks its pieces instead of weighing them. Weights are taken to
    fall with the rank as word frequencies do, 1 / rank; raised to the power
    ``SMOOTHING`` they let samples differ.
    """

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.vocab_size()
        self.texts = [loaded.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        usable = [i for i in range(size) if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
        # A space only begins a piece here, so words can be looked at one by one.
        usable = [i for i in usable if "▁" not in self.texts[i][1:]]
        ranks = np.argsort(np.argsort([-loaded.get_score(i) for i in usable], kind="stable"))
        weight = 1 / (ranks + 3.0)
        self.longest = max(len(self.texts[i]) for i in usable)
        hashes = np.array([self._hash(self.texts[i]) for i in usable], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = hashes[order], np.array(usable)[order], SMOOTHING * np.log(weight / weight.sum())[order]
        self.byte_score = float(self.scores.min())
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True
        spelled = [t.replace("▁", " ").encode() for t in self.texts]
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.spelled = spelled

    @staticmethod
    def _hash(piece: str) -> int:
        out = np.zeros(1, np.uint64)
        for c in piece:
            out = out * np.uint64(BASE) + mix(np.array([ord(c)], np.uint64))
        return int(mix(out)[0])

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode()


class Lattice:
    """Arcs (pieces) between the characters of distinct words, and how likely each is taken next."""

    def __init__(self, chars: np.ndarray, ends: np.ndarray, pieces: Pieces):
        """``ends`` holds for each character where its word ends."""
        n = len(chars)
        values = mix(chars.astype(np.uint64))
        hashes, start, stop, ids, scores = np.zeros(n, np.uint64), [], [], [], []
        left = ends - np.arange(n)
        at = np.arange(n)
        known = np.zeros(n, bool)
        for size in range(1, pieces.longest + 1):
            at = at[left[at] >= size]
            hashes[at] = hashes[at] * np.uint64(BASE) + values[at + size - 1]
            mixed = mix(hashes[at])
            likely = np.flatnonzero(pieces.maybe[mixed >> np.uint64(42)])
            near = np.minimum(np.searchsorted(pieces.hashes, mixed[likely]), len(pieces.hashes) - 1)
            real = pieces.hashes[near] == mixed[likely]
            found, near = at[likely[real]], near[real]
            if size == 1:
                known[found] = True
            start.append(found), stop.append(found + size), ids.append(pieces.ids[near]), scores.append(pieces.scores[near])
        # A character outside the vocabulary is spelled as its bytes.
        odd = np.flatnonzero(~known)
        width = 1 + (chars[odd] > 0x7F) + (chars[odd] > 0x7FF) + (chars[odd] > 0xFFFF).astype(np.int64)
        start.append(odd), stop.append(odd + 1), ids.append(-1 - chars[odd].astype(np.int64)), scores.append(width * pieces.byte_score)
        start, stop, ids, scores = map(np.concatenate, (start, stop, ids, scores))
        order = np.lexsort((stop, start))
        self.stop, self.ids, scores, start = stop[order], ids[order], scores[order], start[order]
        self.first = np.searchsorted(start, np.arange(n + 1))
        # From the ends of the words to their beginnings: all ways to finish a word, summed.
        total = np.zeros(n + 1)
        by_left = np.argsort(left[start], kind="stable")
        steps = np.searchsorted(left[start][by_left], np.arange(1, (left.max() if n else 0) + 2))
        last = np.zeros(n + 1, bool)
        last[ends] = True
        for a, b in zip(steps, steps[1:]):
            arcs = by_left[a:b]
            rest = np.where(self.stop[arcs] == ends[start[arcs]], 0.0, total[np.minimum(self.stop[arcs], n)])
            edge = np.flatnonzero(np.concatenate([[True], np.diff(start[arcs]) != 0])) if len(arcs) else []
            if len(arcs):
                total[start[arcs[edge]]] = np.logaddexp.reduceat(scores[arcs] + rest, edge)
        rest = np.where(self.stop == ends[start], 0.0, total[np.minimum(self.stop, n)]) if n else total[:0]
        log = np.minimum(scores + rest - total[start], 0.0)
        likely_first = np.lexsort((-log, start))
        self.stop, self.ids, self.log = self.stop[likely_first], self.ids[likely_first], log[likely_first]
        self.alone = np.repeat(np.diff(self.first) == 1, np.diff(self.first))
        self.leading = np.exp(self.log[self.first[:-1]])
        sums = np.concatenate([[0.0], np.cumsum(np.exp(self.log))])
        self.upto = start + np.minimum(sums[1:] - sums[self.first[start]], 1.0)

    def walk(self, at: np.ndarray, end: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random arcs from each ``at`` to ``end``, end to end, and how many each took."""
        taken, who, busy, at = [], [], np.flatnonzero(at < end), at.copy()
        step = 0
        while len(busy):
            here = at[busy]
            draw = uniform(seed[busy] + np.uint64(step))
            arc = self.first[here]
            less = np.flatnonzero(draw > self.leading[here])
            there = here[less]
            arc[less] = np.clip(np.searchsorted(self.upto, there + draw[less]), arc[less], self.first[there + 1] - 1)
            taken.append(arc), who.append(busy)
            at[busy] = self.stop[arc]
            busy, step = busy[at[busy] < end[busy]], step + 1
        who = np.concatenate(who) if who else np.zeros(0, np.int64)
        count = np.bincount(who, minlength=len(at))
        return (np.concatenate(taken)[np.argsort(who, kind="stable")] if taken else who), count


def uniform(seed: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each seed."""
    return ((mix(mix(seed) + np.uint64(BASE)) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _below(limit: float, log_mass: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """The largest perturbed value of paths with a summed probability, given that it is under ``limit``."""
    return -np.logaddexp(-limit, np.log(-np.log(draw)) - log_mass)


class Path:
    """A segmentation, and for each of its arcs the bound of the paths that leave it there."""

    def __init__(self, arcs: np.ndarray, lattice: Lattice, fork: int, value: float, seed: np.uint64):
        self.arcs, self.value = arcs, value
        self.log = np.concatenate([[0.0], np.cumsum(lattice.log[arcs])])
        near = fork + int(np.searchsorted(-self.log[fork:-1], NEGLIGIBLE - self.log[fork]))
        close = arcs[fork:near]
        with np.errstate(divide="ignore"):
            other = np.log(-np.expm1(lattice.log[close]))
        # With one way on only, nothing leaves; rounding must not pretend otherwise.
        other[lattice.alone[close]] = -np.inf
        self.bounds = np.full(len(arcs), -np.inf)
        self.bounds[fork:near] = _below(value, self.log[fork:near] + other, uniform(seed + np.arange(len(other), dtype=np.uint64)))
        self.used: dict[int, list[int]] = {}


def sample_segmentations(docs: DataFrame, model: bytes, samples: int = 2, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``samples`` different segmentations for each row of ``docs``, drawn by their probability.

    Returns ``doc_id``, ``sample`` (from 1, in the order drawn), ``ids``,
    ``n_tokens``, ``log_prob`` (natural logarithm of the path's probability),
    ``log_inclusion`` (that of the probability that the path is among those
    drawn, given the first value left out) and ``exact`` (the ids decode to the text). The draw
    depends on ``seed``, the id and the text only. A text with fewer
    segmentations gives them all; null and empty texts give one without tokens.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Pieces(model)
        for batch in pieces(batches, limit=CHUNK_BYTES):
            texts = [x.as_py() or "" for x in batch.column("text")]
            keys = batch.column("key").to_numpy().view(np.uint64)
            out = [(row, *found) for row, paths in enumerate(_sample_batch(texts, keys, vocabulary, samples)) for found in paths]
            row, number, ids, log, inclusion = zip(*out)
            exact = [vocabulary.decode(i.tolist()) == texts[r] if len(i) else not texts[r] for r, i in zip(row, ids)]
            sizes = np.array([len(i) for i in ids])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            columns = [pa.array(number, pa.int32()), lists, pa.array(sizes, pa.int64()), pa.array(log, pa.float64()), pa.array(inclusion, pa.float64()), pa.array(exact)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *columns], [x.split()[0] for x in kinds.split(", ")])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), doc_id, text).alias("key"))
    kinds = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, sample int, ids array<int>, n_tokens long, log_prob double, log_inclusion double, exact boolean"
    return rows.mapInArrow(sample, kinds)


def _sample_batch(texts: list[str], keys: np.ndarray, vocabulary: Pieces, samples: int) -> Iterator[list[tuple]]:
    """For each text its (number, ids, log probability, inclusion)."""
    joined = "".join("▁" + t.replace(" ", "▁") if t else "" for t in texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    row_first = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])])
    start = np.flatnonzero(chars == SPACE)
    size = np.diff(np.append(start, len(chars)))
    # Equal words share one lattice.
    number: dict[str, int] = {}
    word = np.array([number.setdefault(w, len(number)) for w in joined.split("▁")[1:]], np.int64)
    kind, one = np.unique(word, return_index=True)
    sizes = size[one]
    first = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(first[-1]) + np.repeat(start[one] - first[:-1], sizes)
    lattice = Lattice(chars[places], np.repeat(first[1:], sizes), vocabulary)
    begin, end = first[word], first[word + 1]
    word_first = np.searchsorted(start, row_first)
    row = np.repeat(np.arange(len(texts)), np.diff(word_first))
    own = (np.arange(len(word)) - word_first[row]).astype(np.uint64)
    arcs, count = lattice.walk(begin, end, mix(keys[row] + own * np.uint64(BASE)))
    edges = np.concatenate([[0], np.cumsum(count)])
    for i, key in enumerate(keys):
        a, b = word_first[i], word_first[i + 1]
        if a == b:
            yield [(1, np.zeros(0, np.int64), 0.0, 0.0)]
            continue
        top = -np.log(-np.log(uniform(np.array([key]))[0]))
        paths = [Path(arcs[edges[a] : edges[b]], lattice, 0, top, mix(np.array([key]))[0])]
        left_out = -np.inf
        while True:
            best = max(paths, key=lambda p: p.bounds.max())
            fork = int(best.bounds.argmax())
            value = float(best.bounds[fork])
            if len(paths) == samples or value == -np.inf:
                left_out = value
                break
            paths.append(_leave(best, fork, value, lattice, begin[a:b], end[a:b], mix(np.array([key + np.uint64(len(paths))]))[0]))
        yield [(n + 1, _ids(p.arcs, lattice, vocabulary), p.log[-1], _log_inclusion(p.log[-1] - left_out)) for n, p in enumerate(paths)]


def _log_inclusion(above: float) -> float:
    """Logarithm of the probability that a path passes the first value left out, which it exceeds by ``above`` in the mean."""
    if above < -30 or above > 5:
        return min(float(above), 0.0)
    return float(np.log(-np.expm1(-np.exp(above))))


def _leave(path: Path, fork: int, value: float, lattice: Lattice, begin: np.ndarray, end: np.ndarray, seed: np.uint64) -> Path:
    """The best path that leaves ``path`` at ``fork``; the bound there falls to what then remains."""
    taken = int(path.arcs[fork])
    here = int(np.searchsorted(lattice.first, taken, "right")) - 1
    used = path.used.setdefault(fork, [taken])
    ways = np.setdiff1d(np.arange(lattice.first[here], lattice.first[here + 1]), used)
    chance = np.exp(lattice.log[ways])
    draws = uniform(seed + np.arange(2, dtype=np.uint64))
    pick = min(int(np.searchsorted(np.cumsum(chance), draws[0] * chance.sum())), len(ways) - 1)
    used.append(int(ways[pick]))
    rest = np.delete(chance, pick).sum()
    path.bounds[fork] = _below(value, path.log[fork] + np.log(rest), draws[1]) if rest > 0 else -np.inf
    # Which word the fork is in: arcs that end a word have been counted before it.
    word = int(np.isin(lattice.stop[path.arcs[:fork]], end).sum()) if fork else 0
    at, until = begin[word:].copy(), end[word:]
    at[0] = lattice.stop[ways[pick]]
    more, _ = lattice.walk(at, until, mix(seed + np.arange(len(at), dtype=np.uint64) * np.uint64(BASE)))
    return Path(np.concatenate([path.arcs[:fork], ways[pick : pick + 1], more]), lattice, fork + 1, value, mix(np.array([seed]))[0])


def _ids(arcs: np.ndarray, lattice: Lattice, vocabulary: Pieces) -> np.ndarray:
    ids = lattice.ids[arcs]
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids
    spelled = [vocabulary.byte_ids[list(chr(-1 - int(ids[i])).encode())] for i in odd]
    parts = np.split(ids, odd)
    return np.concatenate([parts[0], *[x for s, p in zip(spelled, parts[1:]) for x in (s, p[1:])]])


def document_segmentations(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Two random segmentations of every document."""
    return sample_segmentations(spark.read.parquet(f"{root}/documents.parquet"), read_model(model_path))
