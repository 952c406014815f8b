import random
import tracemalloc

import numpy as np

from quotelake.llm import components, line_dedup, near_duplicates, similar_sets


def groups(n, linked):
    """The smallest member of each one's group."""
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def similar(a, b, per_cent):
    both = len(a & b)
    return bool(a and b) and 100 * both >= per_cent * (len(a) + len(b) - both)


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, **{i: 200 for i in (200, 201, 202)}}


def test_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 7)  # so that a group spans several blocks
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choices(words, k=n) for n in (12, 60, 300)]
    texts = [None, "", " \n ", "one", "ONE ", "one two", "é " * 4000]
    for _ in range(45):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(1 + len(text) // 20)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts += [" ".join(text)] * rng.choice([1, 1, 3])
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, root string"), words=3, per_cent=85)
    sets = []
    for text in texts:
        said = (text or "").lower().split()
        sets.append({tuple(said[i:i + 3]) for i in range(max(1, len(said) - 2))} if said else set())
    want = groups(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if similar(sets[i], sets[j], 85)])
    for row in got.collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)


def test_signatures_guarantee_a_shared_key():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 256, (300, near_duplicates.SYMBOLS), np.uint8)
    other = one.copy()
    for row in other:
        row[rng.choice(near_duplicates.SYMBOLS, 21, replace=False)] += 1
    a, b = near_duplicates.signature_keys(one), near_duplicates.signature_keys(other)
    assert ((a == b).sum(1) > 0).all() and (a != b[::-1]).all()


def test_pages_of_one_template_form_no_family(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SIGNATURE_BLOCK", 50)
    rng = random.Random(2)
    template = [f"menu{i}" for i in range(120)]
    texts = [" ".join(template + [f"w{rng.randrange(10 ** 9)}" for _ in range(80)]) for _ in range(300)]
    texts += [texts[7] + " more", texts[7] + " again"]  # near copies
    packed = near_duplicates.signatures(near_duplicates.shingle_sets(texts, 5))
    table = spark.createDataFrame([(i, row.tobytes()) for i, row in enumerate(packed)], "id bigint, signature binary")
    one = spark.range(len(texts)).selectExpr("id AS node", "0L AS root")
    left = similar_sets.closer_families(one, table, near_duplicates.most_errors(80)).collect()
    assert {(r.node, r.root) for r in left} == {(7, 7), (300, 7), (301, 7)}


def test_lines_that_share_keys_by_chance_form_no_chain(spark):
    # Each id shares one key with the next, ids 50 and 51 share both keys, and 7 comes twice.
    keys = {i: [i, i + 1] for i in range(50)} | {50: [900, 901], 51: [900, 901]}
    rows = [([i], np.array(pair, np.uint64).tobytes()) for i, pair in [*keys.items(), (7, keys[7])]]
    found = similar_sets.key_groups(spark.createDataFrame(rows, "ids array<bigint>, keys binary"), 2, len(rows)).collect()
    members = {}
    for row in found:
        members.setdefault(row.root, []).append(row.node)
    assert sorted(sorted(ids) for ids in members.values()) == [[i, i + 1] for i in range(49)] + [[50, 51]]


def test_long_texts_are_compared_in_little_memory():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 64, 100_000, np.uint64)
    near = [np.unique(np.concatenate([base[:95_000], rng.integers(0, 1 << 64, 5_000, np.uint64)])) for _ in range(40)]
    sets = [*near, np.unique(rng.integers(0, 1 << 64, 100_000, np.uint64))]
    tracemalloc.start()
    try:
        first = similar_sets.similar_rows(sets, 80)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert first.tolist() == [0] * 40 + [40]
    assert peak < 3 * sum(s.nbytes for s in sets), peak


def test_similar_sets_stay_within_the_allowed_errors():
    rng = np.random.default_rng(3)
    for per_cent in (80, 85):
        for _ in range(300):
            words = rng.integers(0, 1 << 63, 1000, np.uint64)
            both = 10 * per_cent
            half = both + (1000 - both) // 2
            pair = near_duplicates.signatures([np.unique(words[:half]), np.unique(np.concatenate([words[:both], words[half:]]))])
            assert (pair[0] != pair[1]).sum() <= near_duplicates.most_errors(per_cent)


def test_lines_equal_all_pairs(spark):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(30))
    pool = [line() for _ in range(12)]
    docs = []
    for i in range(30):
        lines = []
        for text in rng.choices(pool, k=4):
            cut = rng.randrange(len(text))
            lines.append(rng.choice([text, text[:cut] + "X" + text[cut:], line(), "short line", ""]))
        docs.append((i, "\n".join(lines)))
    docs += [(30, None), (31, ""), (None, pool[0])]
    table = spark.createDataFrame(docs, "doc_id int, text string")
    places = [(i, k, text) for i, body in docs if i is not None for k, text in enumerate((body or "").split("\n")) if text.strip()]
    sets = [{text[i:i + 8] for i in range(len(text) - 7)} for _, _, text in places]
    root = groups(len(places), [(a, b) for a in range(len(places)) for b in range(a) if similar(sets[a], sets[b], 80)])
    want = {(i, k) for n, (i, k, _) in enumerate(places) if root[n] != n}
    repeated = line_dedup.repeated_lines(table)
    rows = repeated.collect()
    assert len(rows) == len(docs) and {(r.doc_id, k) for r in rows for k in r.repeated} == want and len(want) > 20
    left = {r.doc_id: r.text for r in line_dedup.without_lines(table, repeated).collect()}
    for i, body in docs[:30]:
        kept = "\n".join(x for k, x in enumerate(body.split("\n")) if (i, k) not in want)
        assert left.get(i, "").strip() == kept.strip()
    assert left[30] is None and left[31] == "" and left[None] == pool[0]


def test_short_lines_and_lines_without_blanks(spark):
    again = ["All rights reserved.", "Menu", "}", "版权所有不得转载本网站的任何内容"]
    docs = [(1, "\n".join(again)), (2, "\n".join(["Mend", *again, " ", ""])), (3, " \n\nMenu")]
    rows = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id: r.repeated for r in rows} == {1: [], 2: [1, 2, 3, 4], 3: [2]}


def test_empty_and_odd_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == line_dedup.repeated_lines(none).count() == 0
    assert near_duplicates.near_duplicates(documents).count() == documents.count()
