import os
from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import bpe, packing, queries

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
ENCODING = packing.token_encoding(bpe.read_tokenizer())


def best_fit(lengths, room):
    """Number of sequences that best fit needs, longest pieces first."""
    gaps, n = [], 0
    for length in sorted(lengths, reverse=True):
        i = bisect_left(gaps, length)
        gap = gaps.pop(i) if i < len(gaps) else room
        n += i == len(gaps) and gap == room
        insort(gaps, gap - length)
    return n


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=200))
def test_plan_uses_every_piece_once_and_no_more_sequences_than_best_fit(lengths):
    counts = np.bincount(lengths, minlength=41).tolist()
    plan = packing.packing_plan(counts)
    used = np.zeros(41, int)
    for pattern, times in plan:
        assert times > 0 and sum(pattern) <= 40
        np.add.at(used, [*pattern], times)
    assert used.tolist() == counts
    assert sum(times for _, times in plan) <= best_fit(lengths, 40)


@given(st.text(max_size=60) | st.text(" \n\t'sx1²ǅ ́é<|endoftext|>", max_size=60))
def test_ids_equal_those_of_the_tokenizers_library(text):
    assert ENCODING.encode(text, allowed_special="all") == LIBRARY.encode(text, add_special_tokens=False).ids


def check(texts, rows, room):
    """Pieces in order give each document's ids, and sequences have neither gaps nor overlaps."""
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        pieces.sort(key=lambda r: r.piece)
        ids = np.array([*LIBRARY.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert [r.piece for r in pieces] == [*range(len(pieces))] and all(r.length == room for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids)
        assert [r.ids_crc32 for r in pieces] == [crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
    assert len(sequences) <= best_fit([r.length for r in rows], room)


def test_whole_table_is_packed(spark, documents, odd):
    check({r.doc_id: r.text for r in documents.collect()}, queries.packed_documents(spark, odd).collect(), 1024)


def test_small_sequences_carry_their_ids(spark):
    texts = {1: None, 2: "", 3: "one two three " * 50, 4: "a b c d e f g", 5: "a b c d e f g h", 6: "x" * 500, None: "odd id"}
    table = spark.createDataFrame([(*row, 0, "") for row in texts.items()], "doc_id int, text string, length int, task string").repartition(3)
    rows = packing.pack_documents(table, bpe.read_tokenizer(), ["doc_id"], room=8).collect()
    check(texts, rows, 8)
    assert all(crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    assert packing.pack_documents(table.limit(0), bpe.read_tokenizer(), ["doc_id"]).collect() == []
