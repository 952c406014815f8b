import hashlib
import os
import random
import re

import pytest

from quotelake.llm import decontamination as d
from quotelake.llm import queries


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    """Slide every window over the text."""
    said, hit, names = words(text), set(), set()
    places = {}
    for size in {min(window, len(words(t))) for _, t in items}:
        for i in range(len(said) - size + 1):
            places.setdefault(tuple(said[i:i + size]), []).append(i)
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for p in places.get(tuple(w[i:i + size]), ()):
                hit.update(range(p, p + size))
                names.add(item)
    return len(said), len(hit), sorted(str(n) for n in names if n is not None)


def test_query_equals_sliding_windows(spark, documents, odd):
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(odd, "benchmark.parquet")).collect()]
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = queries.benchmark_contamination(spark, odd).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for row in rows:
        n_words, n_hit, names = expected(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(names), n_hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()


@pytest.mark.parametrize("shard, block", [(1 << 19, 1 << 20), (40, 12)])
def test_small_vocabulary_in_shards_and_blocks(spark, monkeypatch, shard, block):
    """Few different words make many overlapping hits; small limits force several indexes and passes."""
    monkeypatch.setattr(d, "SHARD_WORDS", shard)
    monkeypatch.setattr(d, "BLOCK_WORDS", block)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["A", "b", "Çe", "d1"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 9]) + 2)) for i in range(6)] + [(7, None), (8, " . "), (None, "x y z")]
    docs = [(i, text(rng.randrange(60)), "clash") for i in range(40)] + [(40, None, ""), (41, "X, y; z!", ""), (41, "X, y; z!", "")]
    docs.append((42, "b A " * 3000, ""))
    hits = d.benchmark_hits(spark.createDataFrame(docs, "doc_id int, text string, n_words string"),
                            spark.createDataFrame(items, "item_id int, text string"), ["doc_id", "text"], window=5)
    rows = hits.collect()
    assert len(rows) == len(docs)
    for row in rows:
        covered = sum(s.end - s.start for s in row.hit_spans)
        assert (row.n_words, covered, row.hit_items) == expected(row.text, items, 5)
    left = d.without_hits(hits, ["doc_id", "text"]).collect()
    for row, clean in zip(rows, left):
        kept = [w for i, w in enumerate(words(row.text)) if not any(s.start <= i < s.end for s in row.hit_spans)]
        assert words(clean.text) == kept
        assert row.hit_spans or clean.text == (row.text or "")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert d.benchmark_hits(docs, none, ["doc_id"]).first().hit_spans == []
    assert d.benchmark_hits(docs.limit(0), none, ["doc_id"]).count() == 0
