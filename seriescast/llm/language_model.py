"""Log probabilities of texts under a context-mixing language model.

Every token of the running text has a code of bits, the first of its hash, and
is coded bit by bit. Predictors count these bits over all training texts, each
in its own context: anywhere, after the last common word, after the common word
before that, after the last two words, and in the text itself so far. Logistic
mixing combines them by weights for the place in the code and for how much the
contexts have seen; the weights are learned online and an adaptive table refines the outcome. Tokens
with equal codes are told apart by their share of the corpus. Words that the
corpus lacks are spelled out by a mixture of the same kind over their bytes.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.storage import stored
from seriescast.llm.words import PrefixHasher, Words, find_words, mix, pieces, text_lengths

#: Bits of a token's code.
CODE_BITS = 16

#: The most common words, which serve as contexts, and one more for none so far.
COMMON = 32

#: Counts of codes, for two contexts.
CODES = 2 * COMMON << CODE_BITS

#: Slots for the hashes of two neighbouring words. Each holds the code that mostly follows; where more pairs than
#: slots occur, the steadiest stay. A slot takes 5 bytes in every task.
PHRASES = 1 << 22

#: Predictors of code bits: no context, two common words, the last two words, the text so far.
PREDICTORS = 5

#: Sets of weights for each bit of the code: whether the text so far has seen 0, 1, 2-7 or more tokens that begin alike,
#: and whether the last two words suggest the code not at all, once, 2-7 times or more often.
GATES = 16

#: Contexts within a word that predict its bytes, and the slots for the hashed counts of each.
CONTEXTS = 5
SLOTS = 1 << 18

#: Words that tasks hold in memory with their counts; those of all other words are joined. Results are the same.
FREQUENT = 1 << 19

#: Hash of the end of a text, which counts as a token.
END = 1

#: A refining table that changes nothing yet: for each half step of the logistic scale its chance.
UNREFINED = 1 / (1 + np.exp(-(np.arange(49) - 24) / 2))

#: Hashes of parts of words that are in small letters already.
SPELLED = PrefixHasher()

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Spelling(NamedTuple):
    """Which way each context slot leans, on the logistic scale, with mixing weights and the refining table."""

    leaning: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the probability of each word, its end included."""
        slots, bits, first = word_bits(words)
        total = np.empty(bits.shape, np.float32)
        for at in range(0, len(bits), 1 << 16):
            part = slice(at, at + (1 << 16))
            inputs = self.leaning[slots[:, part]] * (2 * bits[part] - np.float32(1))
            total[part] = np.log(_mixed(self.weights, self.refined, (inputs != 0).sum(0), inputs))
        return np.add.reduceat(total, first, dtype=np.float64) if len(first) else np.zeros(0)


def word_bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots by context and value of every bit of words that end in a space, and each word's first bit."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
    size = np.array([len(w) + 1 for w in words], np.int64)
    first = np.concatenate([[0], np.cumsum(size)])[:-1].astype(np.int64)
    start = np.repeat(first, size)
    at = np.arange(len(data))
    sums = SPELLED.prefixes(data)
    # The last 1, 2, 3 and 4 bytes of the word, and all of it so far.
    contexts = [SPELLED.spans(sums, np.maximum(start, at - order), at) for order in (1, 2, 3, 4)] + [SPELLED.spans(sums, start, at)]
    shift = np.arange(8)
    node = (1 << shift) | (data[:, None].astype(np.int64) >> (8 - shift))
    node = node.astype(np.uint64) * np.uint64(PrefixHasher.BASE)
    # The hashes are well mixed, so one more product spreads the nodes over the slots.
    slots = [((c[:, None] ^ node) * np.uint64(PrefixHasher.BASE) >> np.uint64(40)) & np.uint64(SLOTS - 1) | np.uint64(i * SLOTS) for i, c in enumerate(contexts)]
    bits = (data[:, None] >> (7 - shift)) & 1
    return np.stack(slots).reshape(CONTEXTS, -1).astype(np.int64), bits.ravel().astype(bool), first * 8


def _leaning(ones: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """What counts of a one say on the logistic scale."""
    return np.log((ones + np.float32(0.2)) / (seen - ones + np.float32(0.2)))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _weighed(weights: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The weighted sum of what the predictors say, by the set of weights of each bit."""
    total = np.zeros(len(gate), np.float32)
    for i, said in enumerate(inputs):
        total += weights[:, i].astype(np.float32)[gate] * said
    return np.clip(total, -12, 12)


def _cell(gate: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Place in the refining table."""
    return gate * 49 + np.rint(2 * total).astype(np.int64) + 24


def _mixed(weights: np.ndarray, refined: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Chance of the bits towards which ``inputs`` lean: the mean of what the weights and the refining table give.

    Opposite inputs give opposite chances, as the table's halves mirror each other.
    """
    total = _weighed(weights, gate, inputs)
    return (_squash(total) + refined.ravel().astype(np.float32)[_cell(gate, total)]) / 2


class Learner:
    """Online learning of mixing weights, by Newton steps over all bits so far, and of the refining table."""

    def __init__(self, weights: np.ndarray, refined: np.ndarray):
        self.weights, self.refined, self.bits = weights.copy(), refined.copy(), 0
        self.curvature = np.tile(50 * np.eye(weights.shape[1]), (len(weights), 1, 1))
        self.used = np.full(refined.shape, 20.0)

    def learn(self, gate: np.ndarray, inputs: np.ndarray) -> None:
        """Adapt to bits that came, towards which ``inputs`` lean."""
        total = _weighed(self.weights, gate, inputs)
        mixed, cell = _squash(total), _cell(gate, total)
        for i in np.flatnonzero(np.bincount(gate)):
            here = gate == i
            said, chance = inputs[:, here], mixed[here]
            self.curvature[i] += (said * (chance * (1 - chance))) @ said.T
            self.weights[i] += np.linalg.solve(self.curvature[i], said @ (1 - chance))
        hits = np.bincount(cell, minlength=self.refined.size).reshape(self.refined.shape)
        used = hits + hits[:, ::-1]
        self.used += used
        self.refined += (hits - used * self.refined) / self.used
        self.bits += len(gate)


def learn_spelling(ones: np.ndarray, seen: np.ndarray, words: list[bytes], learner: Learner, step: int = 4096) -> None:
    """Adapt the mixing of spelled words to ``words``, which the counts hold once each."""
    slots, bits, _ = word_bits(words)
    for at in range(0, len(bits), step):
        part, bit = slots[:, at : at + step], bits[at : at + step]
        # A word's own bits say nothing about new words.
        inputs = _leaning(ones[part] - bit, seen[part] - 1) * (2 * bit - np.float32(1))
        learner.learn((inputs != 0).sum(0), inputs)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each stretch of texts in small letters, with their counts; the end is an empty word."""
    hasher = PrefixHasher(fold_case=True)
    for batch in pieces(batches):
        words = find_words(batch.column("text"), hasher)
        hashes, one, n = np.unique(words.hashes, return_index=True, return_counts=True)
        data = LOWER[words.data].tobytes()
        spelled = [data[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([*spelled, b""], pa.binary()), pa.array(np.append(hashes.view(np.int64), END)), pa.array(np.append(n, batch.num_rows))], ["word", "hash", "n"]
        )


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ones, seen = np.zeros(CONTEXTS * SLOTS, np.int64), np.zeros(CONTEXTS * SLOTS, np.int64)
    for batch in batches:
        words = batch.column("word").to_pylist()
        for at in range(0, len(words), 5000):
            slots, bits, _ = word_bits(words[at : at + 5000])
            seen += np.bincount(slots.ravel(), minlength=len(seen))
            ones += np.bincount(slots[:, bits].ravel(), minlength=len(seen))
    slot = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(ones[slot]), pa.array(seen[slot])], ["slot", "ones", "seen"])


class Tokens(NamedTuple):
    """Tokens of several texts in reading order: hashes, the row of each, where each row begins, and the words among them."""

    words: Words
    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray
    is_word: np.ndarray

    @property
    def code(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def find_tokens(column: pa.Array, hasher: PrefixHasher) -> Tokens:
    """The words of each text and its end."""
    words = find_words(column, hasher)
    size = np.diff(words.first) + 1
    first = np.concatenate([[0], np.cumsum(size)])
    hashes = np.full(first[-1], END, np.uint64)
    is_word = np.ones(len(hashes), bool)
    is_word[first[1:] - 1] = False
    hashes[is_word] = words.hashes
    return Tokens(words, hashes, np.repeat(np.arange(len(column)), size), first, is_word)


def last_common(tokens: Tokens, common: np.ndarray) -> list[np.ndarray]:
    """For each token the number of the last common word before it in its text, and of the one before that; 0 for none."""
    if not len(common):
        return [np.zeros(len(tokens.hashes), np.int64)] * 2
    order = np.argsort(common)
    near = order[np.minimum(np.searchsorted(common[order], tokens.hashes), len(common) - 1)]
    is_common = common[near] == tokens.hashes
    place = np.concatenate([[-1, -1], np.flatnonzero(is_common)])
    before = np.cumsum(is_common) - is_common
    start = tokens.first[tokens.row]
    return [np.where(place[before + back] >= start, near[place[before + back]] + 1, 0) for back in (1, 0)]


def _said(tokens: Tokens, prefix: np.ndarray, bits: int) -> np.ndarray:
    """How many earlier tokens of its text share each token's first ``bits`` bits."""
    n = len(prefix)
    low = np.uint64(max(n - 1, 1).bit_length())
    keys = np.sort((((tokens.row << bits) | prefix).astype(np.uint64) << low) | np.arange(n, dtype=np.uint64))
    group, at = keys >> low, (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    out = np.empty(n, np.float32)
    out[at] = np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))
    return out


def last_two_words(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For each token the slot of the two tokens before it, and an entry: 16 more bits of their hash and the token's code."""
    start = tokens.first[tokens.row]
    at = np.arange(len(start))
    one, two = (np.where(at - back >= start, tokens.hashes[np.maximum(at - back, 0)], np.uint64(0)) for back in (1, 2))
    hashes = mix(two * np.uint64(PrefixHasher.BASE) + one)
    return (hashes % np.uint64(PHRASES)).astype(np.int64), ((hashes >> np.uint64(48) << np.uint64(16)) | tokens.code.astype(np.uint64)).astype(np.uint32)


def follow(entries: np.ndarray, times: np.ndarray, slot: np.ndarray, entry: np.ndarray) -> None:
    """Take ``entry`` into the table: equal ones add up, others weaken what a slot holds until they replace it."""
    keys, n = np.unique((slot.astype(np.uint64) << np.uint64(32)) | entry, return_counts=True)
    # The most frequent entry of each slot comes last.
    order = np.lexsort((n, keys >> np.uint64(32)))
    slot, entry, n = (keys[order] >> np.uint64(32)).astype(np.int64), keys[order].astype(np.uint32), n[order]
    last = np.append(slot[1:] != slot[:-1], True) if len(slot) else np.zeros(0, bool)
    slot, entry, n = slot[last], entry[last], n[last]
    held = times[slot]
    same = entries[slot] == entry
    entries[slot] = np.where(same | (held >= n), entries[slot], entry)
    times[slot] = np.where(same, held + n, np.abs(held - n))


class Mixer(NamedTuple):
    """Counts of codes after each common word, as sums over the codes that begin alike, what follows two words, mixing weights and refining table."""

    common: np.ndarray
    alone: np.ndarray
    after: np.ndarray
    entries: np.ndarray
    times: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def walk(self, tokens: Tokens, own: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each bit of the codes: its number, how the predictors lean towards the bit that came, and the set of weights.

        ``own`` is 1 for texts that the counts hold: a token says nothing about itself.
        """
        code, n = tokens.code, len(tokens.hashes)
        tables = [self.alone, *self.after]
        rows = [np.zeros(n, np.int64), *(c << (CODE_BITS + 1) for c in last_common(tokens, self.common))]
        seen = [table[row + 1] - np.float32(own) for table, row in zip(tables, rows)]
        said = _said(tokens, np.zeros(n, np.int64), 0)
        slot, entry = last_two_words(tokens)
        held = self.entries[slot]
        times = np.where(held >> 16 == entry >> 16, self.times[slot].astype(np.int64) - own * (held == entry), 0)
        expected = (held & 0xFFFF).astype(np.int64)
        sure = (times >= 1).astype(np.int64) + (times >= 2) + (times >= 8)
        for depth in range(CODE_BITS):
            prefix = code >> (CODE_BITS - 1 - depth)
            child = prefix + (2 << depth)
            odds = np.empty((PREDICTORS - 1, n), np.float32)
            for i, (table, row) in enumerate(zip(tables, rows)):
                taken = table[row + child if i else child] - np.float32(own)
                # A context that has seen little says what the corpus says.
                for_it, against = (taken + 4 * chance, seen[i] - taken + 4 * (1 - chance)) if i else (taken + np.float32(0.2), seen[i] - taken + np.float32(0.2))
                odds[i], seen[i] = for_it / against, taken
                if not i:
                    chance = for_it / (for_it + against)
            again = _said(tokens, prefix, depth + 1)
            odds[-1] = (again + 4 * chance) / (said - again + 4 * (1 - chance))
            gate = 4 * sure + (said >= 1) + (said >= 2) + (said >= 8)
            said = again
            as_expected = expected >> (CODE_BITS - 1 - depth) == prefix
            guess = np.where(sure > 0, np.where(as_expected, np.float32(1), np.float32(-1)), np.float32(0))
            yield depth, np.concatenate([np.log(np.clip(odds, 1e-6, 1e6)), guess[None]]), gate
            # Once a token has left the expected code, the rest of that says nothing.
            sure = sure * as_expected

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of the probability of each token's code."""
        total = np.ones(len(tokens.hashes))
        for depth, inputs, gate in self.walk(tokens):
            total *= _mixed(self.weights[depth], self.refined[depth], gate, inputs)
        return np.log(total)

    def learn(self, tokens: Tokens, learners: list[Learner], step: int = 4096) -> None:
        """Adapt the mixing of each bit of the codes to texts that the counts hold."""
        for depth, inputs, gate in self.walk(tokens, own=1):
            for at in range(0, len(gate), step):
                learners[depth].learn(gate[at : at + step], inputs[:, at : at + step])


def packed(model: NamedTuple) -> bytes:
    """A model to send to tasks: its tables are mostly zeros, so little is left of them."""
    return zlib.compress(cloudpickle.dumps(model), 1)


def unpacked(model: bytes) -> NamedTuple:
    return pickle.loads(zlib.decompress(model))


def _context_counter(common: np.ndarray):
    """Counts of codes after common words (slots from 0), and what follows two words (slots from ``CODES``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHasher(fold_case=True)
        counts, entries, times = np.zeros(CODES, np.int64), np.zeros(PHRASES, np.uint32), np.zeros(PHRASES, np.int64)
        for batch in pieces(batches):
            tokens = find_tokens(batch.column("text"), hasher)
            for i, context in enumerate(last_common(tokens, common)):
                np.add.at(counts, ((i * COMMON + context) << CODE_BITS) + tokens.code, 1)
            follow(entries, times, *last_two_words(tokens))
        for first, n, entry in ((0, counts, np.zeros(CODES, np.uint32)), (CODES, times, entries)):
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array((slot + first).astype(np.int32)), pa.array(entry[slot].view(np.int32)), pa.array(n[slot])], ["slot", "entry", "n"])

    return count


def _subtrees(counts: np.ndarray) -> np.ndarray:
    """Sums over all codes that begin alike: entry 1 of a row is its total, and entry i has the parts 2i and 2i + 1."""
    levels = [counts]
    while levels[0].shape[1] > 1:
        levels.insert(0, levels[0].reshape(len(counts), -1, 2).sum(2))
    return np.concatenate([np.zeros((len(counts), 1)), *levels], 1).astype(np.float32)


def _mean_of_tasks(learned: DataFrame, size: int) -> np.ndarray | None:
    """Mean of the parameters that tasks have learned (``at``, ``value``), weighted by their bits; None if none has."""
    rows = learned.groupBy("at").agg((F.sum(F.col("value") * F.col("bits")) / F.sum("bits")).alias("value")).toArrow()
    if not rows.num_rows:
        return None
    out = np.empty(size)
    out[rows.column("at").to_numpy()] = rows.column("value").to_numpy()
    return out


def _parameters(weights: np.ndarray, refined: np.ndarray, bits: int) -> pa.RecordBatch:
    values = np.concatenate([weights.ravel(), refined.ravel()])
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values), pa.array(np.full(len(values), bits))], ["at", "value", "bits"])


PARAMETERS = "at int, value double, bits long"


def fit_mixer(texts: DataFrame, common: np.ndarray) -> Mixer:
    """Counts of all tokens of ``texts`` by context, and weights learned from all of them."""
    # Of what the tasks have found to follow two words, the most frequent entry stays. One shuffle by slot serves both sums.
    found = texts.mapInArrow(_context_counter(common), "slot int, entry int, n long").repartition("slot").groupBy("slot", "entry").agg(F.sum("n").alias("n"))
    both = F.shiftleft("n", 32) + F.col("entry").cast("long") + F.lit(1 << 31)
    best = found.groupBy("slot").agg(F.max(both).alias("best")).toArrow()
    slot, best = best.column("slot").to_numpy(), best.column("best").to_numpy()
    n, entry = best >> 32, ((best & 0xFFFFFFFF) - (1 << 31)).astype(np.int32)
    of_codes, counts = slot < CODES, np.zeros(CODES)
    counts[slot[of_codes]] = n[of_codes]
    counts = counts.reshape(2, COMMON, -1)
    after = np.stack([_subtrees(c).ravel() for c in counts])
    entries, times = np.zeros(PHRASES, np.uint32), np.zeros(PHRASES, np.uint8)
    entries[slot[~of_codes] - CODES] = entry[~of_codes].view(np.uint32)
    times[slot[~of_codes] - CODES] = np.minimum(n[~of_codes], 255)
    weights = np.tile(np.array([0.0, 0.5, 0.3, 0.2, 1.0]), (CODE_BITS, GATES, 1))
    refined = np.tile(UNREFINED, (CODE_BITS, GATES, 1))
    start = Mixer(common, _subtrees(counts[0].sum(0)[None]).ravel(), after, entries, times, weights, refined)

    sent = packed(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = unpacked(sent)
        hasher, learners = PrefixHasher(fold_case=True), [Learner(w, r) for w, r in zip(start.weights, start.refined)]
        for batch in pieces(batches):
            start.learn(find_tokens(batch.column("text"), hasher), learners)
        if learners[0].bits:
            yield _parameters(np.stack([x.weights for x in learners]), np.stack([x.refined for x in learners]), learners[0].bits)

    learned = _mean_of_tasks(texts.mapInArrow(learn, PARAMETERS), weights.size + refined.size)
    if learned is None:
        return start
    return start._replace(weights=learned[: weights.size].reshape(weights.shape), refined=learned[weights.size :].reshape(refined.shape))


class Counted(NamedTuple):
    """Bits of ones and all bits by slot, and the mixture over them."""

    ones: np.ndarray
    seen: np.ndarray
    spelling: Spelling


def fit_spelling(words: DataFrame) -> Spelling:
    """Counts of the bits of all distinct ``words`` by context, and weights learned from all of them."""
    found = words.mapInArrow(_count_bits, "slot int, ones long, seen long").groupBy("slot").agg(F.sum("ones").alias("ones"), F.sum("seen").alias("seen")).toArrow()
    ones, seen = np.zeros((2, CONTEXTS * SLOTS), np.float32)
    slot = found.column("slot").to_numpy()
    ones[slot], seen[slot] = found.column("ones").to_numpy(), found.column("seen").to_numpy()
    start = Spelling(_leaning(ones, seen), np.full((CONTEXTS + 1, CONTEXTS), 1 / CONTEXTS), np.tile(UNREFINED, (CONTEXTS + 1, 1)))

    sent = packed(Counted(ones, seen, start))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, seen, start = unpacked(sent)
        learner = Learner(start.weights, start.refined)
        for batch in batches:
            learn_spelling(ones, seen, batch.column("word").to_pylist(), learner)
        if learner.bits:
            yield _parameters(learner.weights, learner.refined, learner.bits)

    learned = _mean_of_tasks(words.mapInArrow(learn, PARAMETERS), start.weights.size + start.refined.size)
    if learned is None:
        return start
    return start._replace(weights=learned[: start.weights.size].reshape(start.weights.shape), refined=learned[start.weights.size :].reshape(start.refined.shape))


class Model(NamedTuple):
    """Both mixtures, the frequent words with their counts, the sizes of the training text, and how likely a token is new."""

    mixer: Mixer
    spelling: Spelling
    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    new: float


def fit(training: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the texts of ``training``, and the counts (``hash``, ``n``) of the words that it doesn't hold itself."""
    words = stored(training.select("text").mapInArrow(_count_words, "word binary, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n")), "word-counts")
    levels = sorted(((x["n"], x["words"]) for x in words.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    tokens, distinct = sum(n * k for n, k in levels), sum(k for _, k in levels)
    least, held = 1 << 62, 0
    for n, k in levels:
        if held + k > FREQUENT:
            break
        least, held = n, held + k
    spelled = words.where("length(word) > 0")
    common = spelled.orderBy(F.desc("n"), "hash").select("hash").limit(COMMON - 1).toArrow().column("hash").to_numpy().view(np.uint64)
    frequent = words.where(F.col("n") >= least).select("hash", "n").toArrow()
    hashes = frequent.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # New words are as likely as words that have been seen once.
    new = min(0.5, max(1e-6, dict(levels).get(1, 0) / max(tokens, 1)))
    mixer = fit_mixer(training.select("text"), common)
    model = Model(mixer, fit_spelling(spelled.select("word")), hashes[order], frequent.column("n").to_numpy()[order], tokens, distinct, new)
    return model, words.where(F.col("n") < least).select("hash", "n")


def _scorer(model: Model):
    sent = packed(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unpacked(sent)
        hasher = PrefixHasher(fold_case=True)
        leaves = model.mixer.alone[1 << CODE_BITS :]
        for batch in pieces(batches):
            tokens = find_tokens(batch.column("text"), hasher)
            words, hashes, first = tokens.words, tokens.hashes, tokens.first
            near = np.minimum(np.searchsorted(model.hashes, hashes), max(len(model.hashes) - 1, 0))
            known = model.hashes[near] == hashes if len(model.hashes) else np.zeros(len(hashes), bool)
            count = np.where(known, model.counts[near], 0) if len(model.hashes) else np.zeros(len(hashes))
            # A known token: its code, then its share of the tokens with that code.
            shared = (np.log1p(-model.new) + model.mixer.log_probabilities(tokens) - np.log(np.maximum(leaves[tokens.code], 1))) / np.log(10)
            rare = np.flatnonzero(~known)
            fresh = np.full(len(rare), np.log10(model.new))
            spelled = np.flatnonzero(tokens.is_word[rare])
            place = np.cumsum(tokens.is_word) - 1
            kind, one, which = np.unique(hashes[rare[spelled]], return_index=True, return_inverse=True)
            data = LOWER[words.data].tobytes()
            at = place[rare[spelled[one]]]
            texts = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            fresh[spelled] += model.spelling.log_probabilities(texts)[which] / np.log(10)
            add = lambda x: np.add.reduceat(np.where(known, x, 0.0), first[:-1])
            base = add(np.log10((count + 1) / (model.tokens + model.distinct + 1)))
            total = add(shared + np.log10(np.maximum(count, 1)))
            edge = pa.array(np.searchsorted(rare, first).astype(np.int32))
            parts = [pa.array(hashes[rare].view(np.int64)), pa.array(shared[rare]), pa.array(fresh)]
            open_words = pa.ListArray.from_arrays(edge, pa.StructArray.from_arrays(parts, ["hash", "shared", "fresh"]))
            columns = [pa.array(np.diff(first)), pa.array(add(np.ones(len(known))).astype(np.int64)), pa.array(base), pa.array(total), pa.array(text_lengths(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, open_words], ["doc_id", "n_tokens", "n_known", "base_score", "score", "n_bytes", "open"])

    return score


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text of ``docs`` under a model of the texts of ``training`` (``text``).

    Tokens are the words in small letters and the end of the text. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the training
    texts), ``train_tokens``, ``base_score`` (add-one smoothed single words),
    ``score`` and ``bits_per_byte``, once per row. Null texts count as empty:
    only their end is scored.
    """
    model, counts = fit(training)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    kinds = "doc_id long, n_tokens long, n_known long, base_score double, score double, n_bytes long, open array<struct<hash: long, shared: double, fresh: double>>"
    scored = stored(rows.mapInArrow(_scorer(model), kinds).withColumn("row", F.monotonically_increasing_id()), "scored")
    n = F.coalesce("n", F.lit(0))
    rest = scored.select("row", F.inline("open")).join(counts, "hash", "left").groupBy("row").agg(
        F.count_if(n > 0).alias("known"),
        F.sum(F.log10((n + 1) / F.lit(float(model.tokens + model.distinct + 1)))).alias("base"),
        F.sum(F.when(n > 0, F.col("shared") + F.log10(n)).otherwise(F.col("fresh"))).alias("own"),
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    summed = scored.drop("open").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(model.tokens).cast("long").alias("train_tokens"), plus("base_score", "base"), plus("score", "own"), "n_bytes"
    )
    return summed.withColumn("bits_per_byte", F.try_divide(-F.col("score") * float(np.log2(10)), "n_bytes")).drop("n_bytes")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them; the rest is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
