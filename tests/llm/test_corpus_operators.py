"""Each corpus operator against a brute-force version, a round trip or held-out labels."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from llm.texts import DOCUMENTS, odd_documents, word_list

from seriescast.llm import benchmark_leaks, chat_format, language_model, near_duplicates
from seriescast.llm import quality_classifier, quality_rules, repeated_bytes, subword_sampling, token_counts
from seriescast.llm.vocabulary import read_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("leader_rounds", [4, 0])  # without leaders, all pairs of a bucket are compared at once
def test_near_duplicates_are_linked_by_their_full_sets(docs, nothing, monkeypatch, leader_rounds):
    monkeypatch.setattr(near_duplicates, "LEADER_ROUNDS", leader_rounds)
    sets = {}
    for row in docs.collect():
        words = WORD.findall(small(row.text))
        sets[row.doc_id] = {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id) for r in got)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeated_strings_are_removed_from_every_place(docs, nothing, monkeypatch):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(data[i : i + 200] for _, data in rows for i in range(len(data) - 199))
    want = []
    for doc, data in rows:
        gone = {j for i in range(len(data) - 199) if seen[data[i : i + 200]] > 1 for j in range(i, i + 200)}
        spans = sum(j - 1 not in gone for j in gone)
        want.append((doc, len(data), len(gone), spans, bytes(c for i, c in enumerate(data) if i not in gone)))
    for group in (4096, 1):  # the second splits every group over several tasks
        monkeypatch.setattr(repeated_bytes, "GROUP", group)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeats(docs).collect()]
        assert sorted(got) == sorted(want)
    assert repeated_bytes.remove_repeats(nothing).count() == 0


def test_texts_with_common_phrases_are_not_compared():
    """Texts of 60-byte phrases in a new order each have no long string in common, so they need not meet."""
    rng = np.random.default_rng(5)
    phrases = ["".join(rng.choice(list("abcdefghij "), 60)) for _ in range(40)]
    texts = ["".join(phrases[i] for i in rng.permutation(40)[:20]) for _ in range(30)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(30), pa.int64()), pa.array(texts)], ["row", "text"])
    runs = pa.Table.from_batches(repeated_bytes._anchored_runs(iter([batch]))).to_pandas()
    alone = runs.groupby("anchor")["row"].transform("size") == 1
    assert len(runs) > 300 and alone.mean() > 0.8


def test_benchmark_questions_are_found_with_other_values(spark, nothing):
    question = "a farmer named Anna sells 12 kg of apples to Anna and keeps 30 kg for the long cold winter"
    changed = "a farmer named Bertha sells 15 kg of apples to Bertha and keeps 41 kg for the long cold winter"
    mixed = changed.replace("to Bertha", "to Clara").replace("winter", "summer")
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    texts = [(1, f"Intro. {question} End."), (2, changed), (3, " ".join(word_list(9, 50))), (4, None), (5, mixed), (2, changed)]
    rows = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    share = {r.doc_id: r.share for r in rows}
    assert len(rows) == 4 and share[1] > 0.9 and share[2] > 0.9 and share[5] < share[2]
    assert benchmark_leaks.find_leaks(nothing, items).count() == 0


def _leaks(spark, items, texts):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id): r.share for r in benchmark_leaks.find_leaks(docs, items).collect()}


def test_benchmark_items_of_numbers_short_ones_and_opening_names_are_found(spark):
    series = "continue the series 2 3 5 7 11 13 17 19 23 29 31 37 41"
    names = "Anna has 12 apples. Ben has 30 pears."
    around = " ".join(word_list(90, 20))
    texts = [f"{around} {series} {around}", f"{around} name the largest moon {around}", f"{around}. Carla has 15 apples. Dan has 41 pears. {around}", around]
    assert _leaks(spark, [series, "name the largest moon", names], texts) == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0}


def test_benchmark_items_that_repeat_a_template_are_found_whole(spark):
    sentence = "on day {} the baker sold {} loaves of fresh bread to people from the next town."
    item = f"{sentence.format(3, 40)} {sentence.format(5, 62)}"
    assert _leaks(spark, [item], [item, item.replace("40", "44").replace("62", "71")]) == {(0, 0): 1.0, (1, 0): 1.0}


def test_chats_are_read_back_from_the_formatted_text(spark):
    # Made-up turns: control strings, escapes, a null text, an unknown role, and turns out of order.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST] \\e \\l <"), (1, 1, "assistant", "<s>a\n"), (2, 1, "assistant", "x"), (2, 0, None, None), (2, 1, "assistant", "x")]
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    assert got[1].roles == ["user", "assistant"] and got[1].texts == [turns[0][3], turns[1][3]]
    assert got[1].loss_text == "<s>a\n" and got[1].valid_order
    assert got[2].texts == ["", "x", "x"] and got[2].first_invalid == 1 and got[2].loss_text == "xx"


def test_text_counts_and_learned_rules(spark, docs, nothing):
    good = [(i, " ".join(word_list(i, 60)), 1) for i in range(100, 220)]
    bad = [(i, " ".join(w + "$$" for w in word_list(i, 60)), 0) for i in range(300, 360)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    judged = quality_rules.apply_quality_rules(rows, rows.select("doc_id", "quality"))
    assert all(r.kept == (r.row.quality == 1) for r in judged.collect())
    counted = quality_rules.with_text_counts(docs, "text", ["doc_id", "text"]).collect()
    for r in counted:
        words = WORD.findall(r.row.text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.apply_quality_rules(nothing, rows.select("doc_id", "quality")).count() == 0


def test_classifier_tells_held_out_documents_apart(spark, docs, nothing):
    texts = [(i, " ".join(word_list(i, 50) if i % 3 else ["|", "!!"] * 3 + word_list(i, 5)), int(i % 3 > 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality_model(rows.where("doc_id < 300"))
    scores = quality_classifier.score_quality(rows.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scores) >= 95
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(docs, model).collect())
    assert quality_classifier.fit_quality_model(rows.where("quality = 1")) is None
    assert quality_classifier.score_quality(nothing, None).count() == 0


def test_token_counts_equal_the_tokenizer(docs, nothing):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sorted((r.doc_id, len((r.text or "").encode()), len(pieces.encode(r.text or ""))) for r in docs.collect())
    assert sorted(map(tuple, token_counts.count_tokens(docs, read_model()).collect())) == want
    assert token_counts.count_tokens(nothing, read_model()).count() == 0


def test_segmentations_are_distinct_and_decode(docs, nothing):
    rows = subword_sampling.sample_segmentations(docs, read_model(), samples=3).collect()
    assert all(r.exact and -math.inf < r.log_inclusion <= 0 and r.log_prob <= 1e-9 for r in rows)
    paths = Counter((r.doc_id, tuple(r.ids)) for r in rows if r.doc_id != 6)
    assert max(paths.values()) == 1 and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    pieces = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert all(pieces.decode(r.ids) == d.text for d in docs.where("doc_id in (1, 14)").collect() for r in rows if r.doc_id == d.doc_id)
    assert subword_sampling.sample_segmentations(nothing, read_model()).count() == 0


def test_inclusion_scores_weigh_samples_without_bias(spark):
    many = spark.range(4000).selectExpr("id as doc_id", "'on it' as text")
    weight, chance = Counter(), {}
    for r in subword_sampling.sample_segmentations(many, read_model(), samples=2).collect():
        weight[tuple(r.ids)] += math.exp(-r.log_inclusion) / 4000
        chance[tuple(r.ids)] = math.exp(r.log_prob)
    # Each path is expected once when draws are divided by their inclusion.
    assert all(abs(weight[path] - 1) < 0.25 for path, p in chance.items() if p > 0.05)


def test_language_model_base_scores_and_probabilities(docs, nothing):
    tokens = {r.doc_id: [*WORD.findall(small(r.text)), ""] for r in docs.collect()}
    training = docs.where("doc_id <> 6")
    counts = Counter(t for r in training.collect() for t in tokens[r.doc_id])
    total = sum(counts.values())
    for r in language_model.score_texts(docs, training).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert r.score < 0 and (r.doc_id != 12 or r.score > r.base_score)
    assert language_model.score_texts(nothing, training).count() == 0


def test_code_probabilities_add_up_to_one(monkeypatch):
    monkeypatch.setattr(language_model, "CODE_BITS", 4)
    draw = np.random.default_rng(1)
    hasher = language_model.PrefixHasher(fold_case=True)
    tokens = language_model.find_tokens(pa.array(["a b c a b d a b", None, "c"]), hasher)
    codes = draw.integers(0, 50, (2, language_model.COMMON, 16))
    after = np.stack([language_model._subtrees(c).ravel() for c in codes])
    entries, times = np.zeros(language_model.PHRASES, np.uint32), np.zeros(language_model.PHRASES, np.int64)
    language_model.follow(entries, times, *language_model.last_two_words(tokens))
    sets = (4, language_model.GATES)
    weights, refined = draw.normal(0.3, 0.2, (*sets, language_model.PREDICTORS)), np.tile(language_model.UNREFINED, (*sets, 1))
    mixer = language_model.Mixer(tokens.hashes[:2], language_model._subtrees(codes[0].sum(0)[None]).ravel(), after, entries, times, weights, refined)
    for at in (0, 5, 8, 10):
        total = 0.0
        for code in range(16):
            hashes = tokens.hashes.copy()
            hashes[at] = code << 60
            total += math.exp(mixer.log_probabilities(tokens._replace(hashes=hashes))[at])
        assert total == pytest.approx(1, abs=1e-5)


def test_language_model_foretells_unseen_texts_better_than_word_counts(spark):
    phrases = [" ".join(word_list(i, 8)) for i in range(40)]
    texts = [(i, " ".join(phrases[i * j * j % 40] for j in range(1, 12))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scored = language_model.score_texts(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0"))
    ours, base = scored.selectExpr("sum(score)", "sum(base_score)").first()
    assert ours > 0.6 * base


def test_mixing_weights_are_learned_from_every_stretch_of_text(spark):
    """Only the second stretch repeats words, so only it can teach what to do after repeated ones."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        texts = spark.createDataFrame([("",), ("one two three four " * 200,)], "text string").coalesce(1)
        mixer = language_model.fit_mixer(texts, np.zeros(0, np.uint64))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (mixer.weights[:, 15] != [0.0, 0.5, 0.3, 0.2, 1.0]).any()
