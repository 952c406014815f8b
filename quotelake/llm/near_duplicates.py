"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has 128 symbols of 8 bits, one for each hash function. The first 66
are cut into 11 chunks of 6. Two signatures that differ in at most 21 of them have a chunk with at
most one error, so they share one of the keys made by leaving out one symbol of
a chunk. Documents of equal shingle sets share one signature. What shares a key
is first compared by its whole signatures, and what is near by whole shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import chunks, map_texts, stored
from quotelake.llm.components import connected_components
from quotelake.llm.similar_sets import candidate_families, closer_families, confirmed_links, family_blocks, mixed

CHUNKS, CHUNK_SYMBOLS = 11, 6
SYMBOLS, KEYS = CHUNKS * CHUNK_SYMBOLS, CHUNKS * CHUNK_SYMBOLS
#: Symbols of a whole signature; the first ``SYMBOLS`` make its keys.
LENGTH = 128
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of a fixed odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        inverse = pow(int(_POWER), -1, 1 << 64)
        steps = np.full((2, max(n, 1 << 19)), _POWER)
        steps[1] = np.uint64(inverse)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, 1, dtype=np.uint64)
    return _powers


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text the distinct 64-bit hashes of its runs of ``words`` words, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    out: list[np.ndarray] = []
    for first, last in chunks(texts):
        raw = [t.encode("utf-8", "replace") for t in texts[first:last]]
        codes = np.frombuffer(b" " + b" ".join(raw).lower() + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[codes]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        powers = _powers_to(len(codes))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * powers[0, :len(codes)], dtype=np.uint64)])
        each = mixed((sums[ends] - sums[starts]) * powers[1, starts])
        bounds = np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raw)]))
        runs = np.zeros(max(len(each) - words + 1, 0), np.uint64)
        for i in range(words):
            runs = runs * _ODD + each[i:i + len(runs)]
        runs = mixed(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                out.append(np.unique(runs[a:b - words + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for x in each[a:b]:
                    short = np.uint64((int(short) * int(_ODD) + int(x)) % (1 << 64))
                out.append(mixed(np.array([short])))
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``LENGTH`` bytes for each set; an empty set gets zeros."""
    out = np.zeros((len(sets), LENGTH), np.uint8)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, LENGTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, LENGTH).astype(np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    position = 0
    while position < len(full):
        some, total = [], 0
        while position < len(full) and (not some or total + len(sets[full[position]]) <= 1 << 15):
            some.append(full[position])
            total += len(sets[full[position]])
            position += 1
        hashes = (np.concatenate([sets[i] for i in some]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in some[:-1])])
        for k in range(LENGTH):
            least = np.minimum.reduceat((hashes ^ offsets[k]) * factors[k], starts)
            out[some, k] = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(24)
    return out


def signature_keys(symbols: np.ndarray) -> np.ndarray:
    """``KEYS`` 64-bit keys for each row: every chunk, leaving out every one of its symbols in turn."""
    parts = symbols.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    shifts = np.arange(CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(8)
    whole = (parts << shifts).sum(2, dtype=np.uint64)
    keys = whole[:, :, None] - (parts << shifts)
    place = np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS) + np.uint64(1)
    return (keys | place << np.uint64(48)).reshape(len(symbols), KEYS)


def most_errors(per_cent: int) -> int:
    """Symbols in which the signatures of two sets of that similarity may differ: five standard deviations above the mean."""
    differ = 1 - per_cent / 100
    return math.ceil(LENGTH * differ + 5 * math.sqrt(LENGTH * differ * (1 - differ)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    per_cent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles.

    Returns the id column, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for that document). A document without words
    or text is linked with nothing. Ids are integers and should be unique;
    rows that share one fall into one group.
    """

    def describe(texts: list[str]) -> list[list]:
        sets = shingle_sets(texts, words)
        same = [b"".join(x.tobytes() for x in (s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64))) for s in sets]
        return [[len(s) for s in sets], same, [row.tobytes() for row in signatures(sets)]]

    ids = docs.select(docs[id_column].cast("long").alias("id"), docs[id_column].alias("own_id"), docs[text_column].alias("text"))
    described = stored(map_texts(ids, ["id", "own_id"], "text", "n_shingles bigint, same binary, signature binary", describe), "signatures")
    first = stored(described.where("n_shingles > 0 and id is not null").groupBy("same")
                   .agg(F.min(F.struct("id", "signature")).alias("one")).select("same", "one.*"), "distinct-signatures")

    def keys(packed: bytes) -> np.ndarray:
        return signature_keys(np.frombuffer(packed, np.uint8).reshape(-1, LENGTH)[:, :SYMBOLS]).ravel()

    signed = first.select(F.array("id").alias("ids"), F.col("signature").alias("keys"))
    candidates = candidate_families(signed, KEYS, first.count(), keys)
    families = family_blocks(closer_families(candidates, first.select("id", "signature"), most_errors(per_cent)))
    # Families grow with the corpus, so they are never broadcast.
    members = ids.join(families.hint("merge"), ids.id == families.node).select("node", "root", "i", "j", "text")
    links = confirmed_links(members, lambda texts: shingle_sets(texts, words), per_cent)
    groups = connected_components(links)
    same = first.join(groups, first.id == groups.node, "left").select("same", F.coalesce("root", "id").alias("root"))
    group = F.coalesce("root", "id")
    return (described.join(same.withColumnRenamed("same", "_same"), F.col("same") == F.col("_same"), "left")
            .select(F.col("own_id").alias(id_column), "n_shingles", group.alias("component_id"),
                    F.coalesce(group == F.col("id"), F.lit(True)).alias("kept")))
