import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st

from quotelake.llm import queries, target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@given(st.text(max_size=80) | st.text("aZ9é -", max_size=300), st.integers(1, 4))
def test_crcs_of_word_runs_equal_those_of_their_bytes(text, longest):
    words = plain_words(text)
    runs = [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    n_words, crcs = target_sampling.ngram_crcs(text, longest)
    assert n_words == len(words)
    assert crcs.tolist() == [crc32(run) for run in runs]


def test_sample_equals_a_plain_count(spark, odd):
    texts = {r.doc_id: plain_words(r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    target = [plain_words(r.text) for r in spark.read.parquet(os.path.join(odd, "benchmark.parquet")).collect()]

    def counted(said):
        return Counter(crc32(word.encode()) % 10_000 for words in said for word in words)

    s, t = counted(texts.values()), counted(target)
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scores = {}
    for doc_id, words in texts.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in (crc32(w.encode()) % 10_000 for w in words)]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        scores[doc_id] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fit = sorted((-score, doc_id) for doc_id, (n, _, score) in scores.items() if n >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(fit[:len(fit) * 10 // 100])}
    got = {r.doc_id: tuple(r[1:]) for r in queries.target_sample(spark, odd).collect()}
    assert got == {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in scores.items()}


def test_odd_tables(spark):
    columns = "doc_id long, text string, rank int, weight string, n_words int, score int"
    docs = spark.createDataFrame([(1, None, 0, "", 0, 0), (None, "a b", 0, "", 0, 0), (2, "a b", 0, "", 0, 0), (2, "a b", 0, "", 0, 0)], columns)
    for table, target in ((docs, docs), (docs.limit(0), docs), (docs, docs.limit(0))):
        rows = target_sampling.draw(target_sampling.likeness(table, target, ["doc_id"]), 50, 2, 7).collect()
        assert len(rows) == table.count()
        assert sorted(r["rank"] for r in rows if r["rank"]) == ([1] if rows else [])
