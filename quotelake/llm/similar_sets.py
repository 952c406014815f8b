"""Find all similar pairs of sets from the keys of their signatures.

Texts that share a key are candidates. A chain of candidates forms a family. Longer
signatures can split it, and then all pairs inside each family are compared by their whole sets. A large
family is compared in blocks, and only as many links as connect its similar
texts are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import split_batch, stored
from quotelake.llm.components import connected_components

#: Key and id pairs that one bucket should hold, and texts in one block of a family.
BUCKET_PAIRS, BLOCK = 200_000, 400
#: Signatures in one block of a family.
SIGNATURE_BLOCK = 1000
#: Hashes of all sets together that are counted at once.
RANGE_HASHES = 1 << 20
_COLUMNS = 1 << 14


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the smallest id of each, and that id for every pair."""
    order = np.lexsort((ids, keys))
    in_order = keys[order]
    first = np.concatenate([[True], in_order[1:] != in_order[:-1]]) if len(keys) else np.zeros(0, bool)
    least = np.empty_like(ids)
    least[order] = ids[order][first][np.cumsum(first) - 1]
    return in_order[first], ids[order][first], least


def _links(ids: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Distinct (id, smaller id) rows."""
    differ = ids != least
    return np.unique(np.stack([ids[differ], least[differ]], 1), axis=0)


def packed_keys(keys: bytes) -> np.ndarray:
    """64-bit keys that stand side by side."""
    return np.frombuffer(keys, np.uint64)


def candidate_families(signatures: DataFrame, n_keys: int, size: int,
                       read_keys: Callable[[bytes], np.ndarray] = packed_keys) -> DataFrame:
    """(node, root) for ids that share keys, directly or through others.

    ``signatures`` has ``ids`` (array of bigint) and ``keys``, from which
    ``read_keys`` makes ``n_keys`` 64-bit integers for each id, one id after
    the other; ``size`` is about the number of ids.
    Each task first joins the ids of one key among its own rows and passes on
    one of them, so a key that a third of all rows share costs no more than
    one pair for each batch.
    """
    buckets = max(64, -(-size * n_keys // BUCKET_PAIRS))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            packed = read_keys(b"".join(batch.column(1).to_pylist()))
            each = np.repeat(ids, n_keys)
            keys, least, nearest = stars(packed, each)
            links = _links(each, nearest)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, starts = np.unique(bucket[order], return_index=True)
            parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers, pa.int64()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                pa.array([least[p].tobytes() for p in parts], pa.binary()),
                pa.array([links.tobytes()] + [b""] * (len(parts) - 1), pa.binary())], names=["bucket", "keys", "ids", "links"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), np.int64)
            _, _, nearest = stars(np.frombuffer(b"".join(k for k, _ in held), np.uint64), ids)
            return edges(_links(ids, nearest))

        def edges(links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        held: list[tuple[bytes, bytes]] = []
        present = None
        for batch in batches:
            for bucket, keys, ids, links in zip(*(c.to_pylist() for c in batch.columns)):
                if links:
                    yield edges(np.frombuffer(links, np.int64).reshape(-1, 2))
                if bucket != present and held:
                    yield close()
                    held = []
                present = bucket
                held.append((keys, ids))
        if held:
            yield close()

    combined = signatures.select("ids", "keys").mapInArrow(combine, "bucket bigint, keys binary, ids binary, links binary")
    met = combined.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "a bigint, b bigint")
    return connected_components(met)


def key_groups(signatures: DataFrame, n_keys: int, size: int) -> DataFrame:
    """(node, root) for ids that share a key, with one root for each set of ids that have a key in common.

    ``signatures`` and ``size`` are those of :func:`candidate_families`. Groups may overlap and are not chained, so
    chance matches do not grow into ever larger families as more texts come. Keys of the same ids make one group.
    """
    buckets = max(64, -(-size * n_keys // BUCKET_PAIRS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in split_batch(whole, 1)):
            keys = packed_keys(b"".join(batch.column(1).to_pylist()))
            ids = np.repeat(batch.column(0).flatten().to_numpy(zero_copy_only=False), n_keys)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, starts = np.unique(bucket[order], return_index=True)
            parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers, pa.int64()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                pa.array([ids[p].tobytes() for p in parts], pa.binary())], names=["bucket", "keys", "ids"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, held in groupby(rows, lambda row: row[0]):
            _, keys, ids = zip(*held)
            keys, ids = packed_keys(b"".join(keys)), np.frombuffer(b"".join(ids), np.int64)
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
            keys, ids = keys[new], ids[new]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            members = np.diff(np.append(starts, len(keys)))
            root = np.repeat(np.add.reduceat(mixed(ids.view(np.uint64)), starts), members).view(np.int64)
            shared = np.repeat(members > 1, members)
            yield pa.RecordBatch.from_arrays([pa.array(ids[shared]), pa.array(root[shared])], names=["node", "root"])

    dealt = signatures.select("ids", "keys").mapInArrow(deal, "bucket bigint, keys binary, ids binary")
    met = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "node bigint, root bigint")
    return stored(met.distinct(), "key-groups")


def family_blocks(families: DataFrame, size: int | None = None) -> DataFrame:
    """(node, root, i, j): the pairs of blocks, of ``size`` or ``BLOCK`` members, in which each member of a family is compared."""
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / (size or BLOCK)).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), "blocks")
    return (families.join(sizes, "root").withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("node", "root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it reaches."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root, len(linked)).min(1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_rows(signatures: list[bytes], errors: int) -> np.ndarray:
    """For each signature, the first row that it reaches through signatures that differ in at most ``errors`` bytes."""
    symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return first_linked(np.stack([np.count_nonzero(symbols != row, axis=1) <= errors for row in symbols]))


def closer_families(families: DataFrame, signatures: DataFrame, errors: int) -> DataFrame:
    """Families split by the distance of their members' signatures; members without a near one are left out.

    ``signatures`` has ``id`` and ``signature``, of one length. So texts that only share a template are told apart
    without being sent to one another.
    """
    members = signatures.join(family_blocks(families, SIGNATURE_BLOCK), F.col("id") == F.col("node"))
    return connected_components(_block_links(members, "signature", lambda some: near_rows(some, errors)))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share."""
    n = len(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(shared > 1) - 1
    common = (shared > 1)[column]
    rows, column = rows[common], number[column[common]]
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((n, min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        both += part @ part.T
    return both.astype(np.int64)


def similar_rows(sets: list[np.ndarray], per_cent: int) -> np.ndarray:
    """For each set, a sorted array of hashes, the first row of those it is linked with through sets of at least that similarity.

    Large sets are counted by ranges of hashes, so that long texts need little more memory than their sets.
    """
    sizes = np.array([len(s) for s in sets])
    ranges = int(sizes.sum()) // RANGE_HASHES + 1
    bounds = np.array([i * (1 << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [[0, *np.searchsorted(s, bounds).tolist(), len(s)] for s in sets]
    both = sum(_shared([s[c[i]:c[i + 1]] for s, c in zip(sets, cuts)]) for i in range(ranges))
    linked = 100 * both >= per_cent * (sizes[:, None] + sizes - both)
    linked &= both > 0
    np.fill_diagonal(linked, True)
    return first_linked(linked)


def _block_links(members: DataFrame, column: str, first_rows: Callable[[list], np.ndarray]) -> DataFrame:
    """Links (a, b) between the members of each pair of blocks and the rows that ``first_rows`` finds for their ``column``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            nodes = np.array([node for node, _ in held], np.int64)
            first = first_rows([value for _, value in held])
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[first])], names=["a", "b"])

        held: list[tuple] = []
        present = None
        for batch in batches:
            for node, root, i, j, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (root, i, j) != present and held:
                    if len(held) > 1:
                        yield close()
                    held = []
                present = (root, i, j)
                held.append((node, value))
        if len(held) > 1:
            yield close()

    return (members.select("node", "root", "i", "j", column).repartition("root", "i", "j")
            .sortWithinPartitions("root", "i", "j").mapInArrow(compare, "a bigint, b bigint").where("a != b"))


def confirmed_links(members: DataFrame, make_sets: Callable[[list[str]], list[np.ndarray]], per_cent: int) -> DataFrame:
    """Links (a, b) that connect texts whose sets are similar enough.

    ``members`` has a row (node, root, i, j, text) for each pair of blocks.
    """
    return _block_links(members, "text", lambda texts: similar_rows(make_sets(texts), per_cent))
