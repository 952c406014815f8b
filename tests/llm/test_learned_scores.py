"""Held-out accuracy and plain re-counts for the operators that learn from labels."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import bpe, language, lm_scoring, quality, queries, toxicity
from quotelake.llm.packing import token_encoding

TOKENIZER = bpe.read_tokenizer()
ENCODING = token_encoding(TOKENIZER)


@pytest.fixture(scope="module")
def tables(sf01):
    return os.path.join(os.path.dirname(sf01), "sf0.1")


def held(doc_id, divisor, remainder):
    return zlib.crc32(str(doc_id).encode()) % divisor == remainder


def test_languages_of_held_out_documents(spark, tables):
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, tables).collect()
    assert len(rows) == len(true) and all(r.held_out == held(r.doc_id, 3, 1) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == true[r.doc_id] for r in rows if r.held_out]
    assert np.mean(right) > 0.99


def test_spans_of_mixed_text():
    rng = random.Random(3)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    model = language.LanguageModel(["aa", "bb", "ru"], np.zeros((1 << 16, 3), np.float32), np.ones((len(language._SCRIPT_NAMES), 3), bool))
    for i, letters in enumerate(("abcde", "vwxyz", "жизнь")):
        counts = np.bincount(language._trigrams([say(letters, 5000)])[1], minlength=1 << 16) + 0.5
        model.scores[:, i] = np.log(counts / counts.sum())
    first, second = say("abcde", 30), say("vwxyz", 20)
    langs, scores, spans = language.label_texts(model, [f"{first}, {second}!", "", "12 34 ...", "жизнь", "abc " * 5000])
    assert langs == ["aa", "und", "und", "ru", "aa"] and scores[1:3] == [0, 0]
    assert spans[0] == [{"start": 0, "end": len(first), "lang": "aa"},
                        {"start": len(first) + 2, "end": len(first) + 2 + len(second), "lang": "bb"}]


def test_best_path_equals_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores, cost = rng.normal(size=(6, 3)) * 3, float(rng.uniform(0, 6))
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = lambda path: scores[range(6), path].sum() - cost * (np.diff(path) != 0).sum()
        assert value(language.best_path(scores, cost)) == pytest.approx(max(map(value, paths)))


def test_toxicity_of_held_out_documents(spark, tables):
    true = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, tables).collect()
    assert all(r.held_out == held(r.doc_id, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [(r.predicted, true[r.doc_id]) for r in rows if r.held_out and r.doc_id in true]
    assert np.mean([a for a, b in tested if b]) > 0.8 and np.mean([a for a, b in tested if not b]) < 0.05


def test_kernel_tolerates_inserted_characters():
    insults = ["idiot", "moron", "stupid", "pathetic"]  # chosen for the test
    clean = ["the", "house", "green", "walking", "patient", "student", "morning", "idea", "window", "table"] * 2
    table, bias = toxicity.fit_word_machine(insults, [*dict.fromkeys(clean)])
    worst = toxicity.worst_words(["what an id-iot", "you mor_on", "the morning idea", "", "a  b"], table, bias)[:, 0]
    assert worst[:2].min() > worst[2:].max()


def test_quality_counts_and_rules(spark, documents, odd):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in queries.quality_verdicts(spark, odd).collect():
        text = texts[row.doc_id]
        said, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = Counter(tuple(said[i:i + 8]) for i in range(len(said) - 7))
        repeated = {i + k for i in range(len(said) - 7) if windows[tuple(said[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(said), sum(map(len, said)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(said) < 20 or 100 * len(repeated) > 30 * len(said))
        assert not (row.base_failed and row.kept)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(2)
    rows = rng.uniform(size=(4000, 3)).astype(np.float32)
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(size=4000) * 0.1 > 0.6).astype(float)
    trees = quality.fit_trees(rows[:3000], labels[:3000], [1, 0, -1])
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    for feature, direction in ((0, 1), (2, -1)):
        steps = np.repeat(rows[:50], 40, 0)
        steps[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (direction * np.diff(trees.score(steps).reshape(50, 40)) >= -1e-12).all()


def test_target_likeness_from_plain_counts(spark):
    docs = [(1, "a b a b"), (2, "a b c"), (3, "c c d"), (4, None), (5, "D c, c"), (5, "zz")]
    got = lm_scoring.cross_entropy_difference(
        spark.createDataFrame([(*d, 0, "") for d in docs], "doc_id int, text string, _wanted int, _row string"),
        spark.createDataFrame([(1,), (2,), (2,), (9,)], "doc_id int"), TOKENIZER, ["doc_id", "_row"]).drop("_row").collect()
    tokens = [["<", *ENCODING.encode(t), "<"] if t else [] for _, t in docs]
    symbols = [*range(ENCODING.n_vocab), "<"]

    def loss(texts, first, second):
        pairs = Counter(p for t in texts for p in zip(t, t[1:]))
        unigram = Counter({w: 1 for w in symbols}) + Counter(b for t in texts for b in t[1:])
        before = sum(n for (a, _), n in pairs.items() if a == first)
        chance = pairs[first, second] + lm_scoring.SMOOTHING * unigram[second] / sum(unigram.values())
        return -np.log(chance / (before + lm_scoring.SMOOTHING))

    for row, said in zip(sorted(got, key=lambda r: (r.doc_id, -r.n_tokens)), tokens, strict=True):
        gains = [loss(tokens, *p) - loss(tokens[:2], *p) for p in zip(said, said[1:])]
        assert row.n_tokens == len(gains) and row.score == pytest.approx(np.mean(gains) if gains else 0, abs=1e-5)


def test_pairs_too_rare_to_send_are_joined(spark):
    docs = [(i, f"{i} {i * i} word") for i in range(60)] + [(60, ""), (61, "word")]
    table, target = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id int")
    sent = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(table, target, TOKENIZER, ["doc_id"]).collect()}
    joined = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(table, target, TOKENIZER, ["doc_id"], frequent=20).collect()}
    assert joined == pytest.approx(sent) and sent[60] == 0 and len(sent) == 62
    assert lm_scoring.cross_entropy_difference(table.limit(0), target, TOKENIZER, ["doc_id"]).collect() == []


def test_rare_words_tell_documents_apart(spark):
    common = " ".join(f"w{i} w{i}" for i in range(1500))
    docs = [(0, common), (1, "quark boson quark boson"), (2, "boson quark"), (3, "sonnet stanza")]
    found = lm_scoring.cross_entropy_difference(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(0,), (1,)], "doc_id int"), TOKENIZER, ["doc_id"])
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[2] > scores[3] + 0.1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words here", None), (2, None, None)], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([], "doc_id int, toxic int, quality int")
    assert [r.lang_pred for r in language.identify_languages(docs, language.learn_languages(docs), ["doc_id"]).collect()] == ["und"] * 2
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels), ["doc_id"]).count() == 2
    assert [r.kept for r in quality.judge_quality(docs, quality.learn_quality(docs, labels), ["doc_id"]).collect()] == [False] * 2
