"""Mixing sources, resampling towards a target and auditing filters, against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from llm.texts import odd_documents, word_list

from seriescast.llm import filter_audit, source_mixing, target_resampling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that the operators use themselves, here as other columns of the caller.
CLASHING = "doc_id long, text string, source string, size string, key string, rates string, rank string, failed string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents in several sources, with a null id, a null source and clashing column names."""
    rows = [(r.doc_id, r.text, ["b", "a", None, "é"][i % 4]) for i, r in enumerate(odd_documents(spark).collect())]
    rows += [(100 + i, " ".join(word_list(i, 3 * i + 1)).title() + " #"[i % 2], "a" if i % 3 else "large") for i in range(60)]
    rows += [(None, "no id", "a"), (None, "no id", "b"), (200, "One Two # x", "b"), (201, "One Two # x", "a")]
    return spark.createDataFrame([(*row, "s", "k", "r", "n", "f") for row in rows], CLASHING).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], CLASHING)


def expected_targets(sizes: dict) -> dict:
    weight = {s: source_mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
        left -= sum(3 * sizes[s] for s in over)


def test_sources_are_mixed_to_their_targets(spark, docs, nothing):
    rows = docs.collect()
    sizes = source_mixing.document_sizes(docs)
    found = source_mixing.source_rates(sizes)
    own = Counter()
    for r in rows:
        own[r.source] += len(WORD.findall(r.text or ""))
    assert {r.source: r.source_size for r in found.collect()} == own
    assert {r.source: r.target for r in found.collect()} == pytest.approx(expected_targets(own))
    chosen = source_mixing.choose_copies(sizes, found).collect()
    assert sorted((r.doc_id or -1, r.size) for r in chosen) == sorted((r.doc_id or -1, len(WORD.findall(r.text or ""))) for r in rows)
    assert all(0 <= r.copies <= 3 for r in chosen)
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken, copies = Counter(), Counter(mixed.collect())
    for r, n in copies.items():
        taken[r.source] += n * len(WORD.findall(r.text or ""))
    longest = {s: max(len(WORD.findall(r.text or "")) for r in rows if r.source == s) for s in own}
    assert all(abs(taken[r.source] - r.target) <= 0.3 * longest[r.source] + 1 for r in found.collect())
    assert copies == Counter(source_mixing.mix_sources(docs.repartition(5)).collect())
    assert source_mixing.mix_sources(nothing).count() == 0


def test_sources_without_words_are_left_out(spark):
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", "b")], "doc_id long, text string, source string")
    assert source_mixing.mix_sources(blank).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_documents_are_drawn_by_gain_and_noise(spark, docs, nothing, monkeypatch, longest):
    monkeypatch.setattr(target_resampling, "BLOCK", 50)  # texts are split in many parts
    monkeypatch.setattr(target_resampling, "BAND", 5000)  # and scores in many bands
    target = spark.createDataFrame([(" ".join(word_list(i, 30)),) for i in range(105, 110)] + [(None,)], "text string")
    size = 500

    def runs(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % size for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *runs(r.text)) for r in docs.collect()]
    s, t = Counter(b for *_, found in rows for b in found), Counter(b for r in target.collect() for b in runs(r.text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)}
    want = []
    for doc, n_words, found in rows:
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    enough = sorted((w for w in want if w[-1] >= 20), key=lambda w: (-w[3], w[0]))
    for place, w in enumerate(enough[: len(enough) * 30 // 100], 1):
        w[4] = place
    got = target_resampling.resample_to_target(docs, target, percent=30, longest=longest, buckets=size, seed=7).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(tuple(w[:5])) for w in want)
    assert target_resampling.resample_to_target(nothing, target).count() == 0


def test_text_counts_equal_those_of_a_plain_version(docs):
    for text in [r.text or "" for r in docs.collect()] + ["A", " é ", "a b", "É" * 9]:
        data = target_bytes(text)
        words = WORD.findall(text)
        want = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))
        assert filter_audit.count_text(data) == want


def target_bytes(text):
    return filter_audit.np.frombuffer(text.encode(), "uint8")


def test_filters_are_audited_in_every_order(spark, docs, nothing):
    # A label twice for one document, and one without a document.
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1), (12, 0, 1), (13, 1, None), (110, 1, 0), (131, None, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {1, 13, 110}, {1, 12, 131}
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text] = min(doc, first.get(text, doc))
    failing = []
    for doc, text, part in rows:
        n, distinct, capitals, points, symbols = filter_audit.count_text(target_bytes(text))
        fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * points, symbols > 0, doc is not None and doc > first[text]]
        failing.append((doc, part, {f for f, fail in zip("ABCDE", fails) if fail}))
    assert len({frozenset(f) for *_, f in failing}) > 6
    want, total = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for doc, part, fails in failing:
            gone = False
            for step, here in enumerate(order, 1):
                removed = here in fails and not gone
                counts = [not gone and not removed, removed, here in fails and gone, fails == {here}, removed and doc in good, removed and doc in toxic]
                want[part, order, step] = [a + b for a, b in zip(want[part, order, step], counts)]
                total[part, here] += removed
                gone |= removed
    got = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == {key: [*counts, total[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}
    assert len(got) == len(want)
    assert filter_audit.audit_filters(nothing, labels).count() == 0
