"""Pack token sequences of one fixed length from whole documents, by exact-complement hashing.

Only documents longer than a sequence are cut. What remains is known by its length alone, so the
plan is made from the number of pieces of each length, which has as many entries as a
sequence has tokens. For the longest pieces first, an index of the sums of two lengths finds
one, two or three lengths that fill the gap exactly, and such a pattern is used as often as its
pieces last. Lengths without an exact complement are then packed by best fit. The
pieces of each length are numbered, and ranges of numbers go to the places of the plan.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quotelake.llm.batches import split_batch, stored
from quotelake.llm.bpe import PIECES, byte_characters


@lru_cache(1)
def token_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoder for a byte-level ``tokenizer.json`` text whose merges stand in the order of their ids."""
    spec = json.loads(tokenizer)
    char = byte_characters()
    ranks = {bytes(char[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    for content in special:
        ranks.pop(content.encode(), None)
    merged = [ranks["".join(m if isinstance(m, list) else m.split(" ")).translate({ord(c): chr(b) for c, b in char.items()}).encode("latin-1")]
              for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)


def packing_plan(counts: list[int]) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; ``counts[n]`` is the number of pieces of length ``n``.

    Exact complements of three lengths may use up small pieces that others need, so of the
    plans with complements of up to three, two, one and no lengths the shortest is taken.
    """
    return min((_plan(counts, most) for most in (3, 2, 1, 0)), key=lambda plan: sum(times for _, times in plan))


def _plan(counts: list[int], largest_complement: int) -> list[tuple[tuple[int, ...], int]]:
    room, left, plan = len(counts) - 1, [*map(int, counts)], []
    pair_of: dict[int, tuple[int, int] | None] = {}

    def there(*lengths: int) -> bool:
        return all(left[n] for n in lengths) and (len({*lengths}) == len(lengths) or all(left[n] >= lengths.count(n) for n in lengths))

    def pair(total: int) -> tuple[int, int] | None:
        """Two lengths of pieces left with this sum, the first as long as can be."""
        found = pair_of.get(total, (total - 1, 1))
        # Lengths only run out, so the search goes on where it stood.
        while found and not there(*found):
            found = (found[0] - 1, found[1] + 1) if found[0] - 1 > found[1] else None
        pair_of[total] = found
        return found

    def complement(used: tuple[int, ...], gap: int, longest: int, most: int) -> tuple[int, ...] | None:
        """One to ``most`` lengths up to ``longest`` that fill ``gap`` exactly beside those ``used``."""
        if gap <= longest and there(*used, gap):
            return (gap,)
        if most > 1 and gap <= 2 * longest and (two := pair(gap)) and there(*used, *two):
            return two
        if most > 2 and gap <= 3 * longest:
            for n in range(min(gap - 2, longest), (gap - 1) // 3, -1):
                if left[n] and (two := pair(gap - n)) and there(*used, n, *two):
                    return (n, *two)
        return None

    def use(pattern: tuple[int, ...]) -> None:
        times = min(left[n] // pattern.count(n) for n in {*pattern})
        for n in pattern:
            left[n] -= times
        plan.append((pattern, times))

    if left[room]:
        use((room,))
    for most in range(1, largest_complement + 1):
        for longest in range(room - 1, 0, -1):
            while left[longest] and (rest := complement((longest,), room - longest, longest, most)):
                use((longest, *rest))
    for longest in range(room - 1, 0, -1):
        while left[longest]:
            pattern, gap = (longest,), room - longest
            while gap:
                best = next((n for n in range(min(gap, longest), 0, -1) if there(*pattern, n)), None)
                if best is None:
                    break
                pattern, gap = (*pattern, best), gap - best
            use(pattern)
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each length its places: the first piece's number, the first sequence and the offset within it."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    given: Counter = Counter()
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            out.setdefault(n, []).append((given[n], sequence, offset))
            given[n] += times
            offset += n
        sequence += times
    return [*out.items()]


def document_pieces(docs: DataFrame, tokenizer: str, keep: list[str], room: int, end: int, with_ids: bool) -> DataFrame:
    """A row for each piece of a document, with its number among the pieces of its length in the same task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(*[docs[name] for name in keep], F.coalesce(docs["text"], F.lit("")).alias("_text"))
    made = "piece int, start bigint, length int, ids_crc32 bigint, task int, number bigint" + ", ids binary" * with_ids
    schema = StructType([*rows.schema.fields[:-1], *_parse_datatype_string(made)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encoding = TaskContext.get().partitionId(), [0] * (room + 1), token_encoding(shared.value)
        for batch in (part for whole in batches if whole.num_rows for part in split_batch(whole, len(keep))):
            at, out = [], []
            for i, text in enumerate(batch.column(len(keep)).to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all").astype("<u4"), np.uint32(end))
                # The first piece takes what does not fill a sequence.
                cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    packed = ids[start:stop].astype("<u4").tobytes()
                    at.append(i)
                    out.append((piece, start, stop - start, crc32(packed), task, seen[stop - start], packed))
                    seen[stop - start] += 1
            kept = batch.select(range(len(keep))).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                + [pa.array(values, field.type) for values, field in zip(zip(*out), [*arrow][len(keep):])], schema=arrow)

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, keep: list[str], room: int = 1024, end: int = 2, with_ids: bool = True) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most ``room`` tokens.

    ``docs`` has a column ``text``; a missing text is empty. Each document ends with the token ``end``. Returns the ``keep``
    columns, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, and with ``with_ids`` those ids as ``ids``.
    """
    pieces = stored(document_pieces(docs, tokenizer, keep, room, end, with_ids), "document-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    counts = [0] * (room + 1)
    # One row for each length.
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = docs.sparkSession.createDataFrame(
        _places(packing_plan(counts)), "length int, _places array<struct<first: bigint, sequence: bigint, offset: int>>")
    number = F.col("number") + F.col("_before")
    # The last place that begins at or before the piece's number.
    place = F.array_max(F.filter("_places", lambda p: p.first <= F.col("_number")))
    placed = (pieces.join(starts, ["task", "length"]).withColumn("_number", number).join(F.broadcast(places), "length")
              .withColumn("_place", place))
    return placed.select(*keep, "piece", "start", "length", "ids_crc32", (F.col("_place.sequence") + F.col("_number") - F.col("_place.first")).alias("sequence_id"),
                         F.col("_place.offset").alias("offset"), *["ids"] * with_ids)
