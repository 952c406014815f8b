"""Repair the structure of conversations with the fewest and cheapest edits, by weighted CYK parsing.

A repaired conversation is empty or has an optional system turn and then user
and assistant turns in pairs. The repair grammar has a symbol for each pair of
states before and after a span of turns, so every binary rule joins two
neighbouring spans that agree on the state between them, and every way to split
a span gives the same result. Spans are therefore joined bottom-up, two of one
length at a time. A cell holds the least (cost, audit) of its symbol, the audit
being the initials of the edits: Delete, Insert, Keep, Rerole. Insertions are
closed over once, in front of each turn and at the end.

Conversations meet no single task whole unless they are short. Rows are dealt in
ranges of (conversation, turn), long conversations in parts; the cells of a
part are small, and only these are joined for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quotelake.llm.batches import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Rows and characters of one part of a conversation, unless a single row is longer.
PART_ROWS, PART_CHARS = 4096, 1 << 22
#: Spans whose cells a Python worker remembers, and the longest such span.
REMEMBERED, LONGEST_REMEMBERED = 50_000, 64

_SPACE = " \t\n\v\f\r"

Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    out: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for (again, end), (more, rest) in right.items():
            if middle == again:
                key, best = (start, end), out.get((start, end))
                if best is None or cost + more < best[0] or cost + more == best[0] and audit + rest < best[1]:
                    out[key] = (cost + more, audit + rest)
    return out


def _insertions() -> Cells:
    """Any number of inserted turns."""
    once: Cells = {(state, state): (0, "") for state in range(4)}
    once |= {(before, after): (INSERT, "I") for (before, role), after in STEPS.items() if role != "s"}
    return joined(joined(once, once), joined(once, once))


INSERTIONS = _insertions()


def turn_cells(symbol: str) -> Cells:
    """One turn, with what is inserted before it.

    ``symbol`` is the role's initial, in upper case if the text is cut short, or ``-`` for a turn that must go.
    """
    edits: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if symbol != "-":
        cut = TRUNCATED if symbol.isupper() else 0
        for (before, role), after in STEPS.items():
            if role == symbol.lower():
                edits[before, after] = (cut, "K")
            elif role != "s":
                edits[before, after] = (cut + REROLE, "R")
    return joined(INSERTIONS, edits)


_known: dict[str, Cells] = {}


def span_cells(symbols: str) -> Cells:
    """The cells of a run of turns, joined bottom-up by span length; equal short spans are parsed once."""
    if len(_known) > REMEMBERED:
        _known.clear()
    spans = [(s, _known.get(s) or _known.setdefault(s, turn_cells(s))) for s in symbols]
    while len(spans) > 1:
        longer = []
        for (a, left), (b, right) in zip(spans[::2], spans[1::2]):
            cells = _known.get(a + b) or joined(left, right)
            if len(a + b) <= LONGEST_REMEMBERED:
                _known[a + b] = cells
            longer.append((a + b, cells))
        spans = longer + spans[len(longer) * 2:]
    return spans[0][1] if spans else {(state, state): (0, "") for state in range(4)}


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    ended = joined({key: cell for key, cell in cells.items() if key[0] == START}, INSERTIONS)
    return min(cell for (_, end), cell in ended.items() if end in (START, ASSISTANT))


def edited(turns: list[dict], audit: str, later: int = 0) -> list[dict]:
    """The turns after the edits of ``audit``; ``later`` turns follow them in the conversation.

    The last turn of a conversation is the assistant's, so the number of turns that follow gives a new role.
    """
    out, rows = [], iter(turns)
    left = len(audit) - audit.count("D") + later
    for edit in audit:
        row = {"turn": None, "role": "", "text": ""} if edit == "I" else next(rows)
        if edit != "D":
            out.append(row if edit == "K" else {**row, "role": "assistant" if left % 2 else "user"})
            left -= 1
    return out


def examined(turns: list[dict], fresh: set[int]) -> dict:
    """Symbols and counts of a run of turns; ``fresh`` are the places of turns that repeat no earlier one."""
    symbols, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for i, row in enumerate(turns):
        last = row["text"].rstrip(_SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if i not in fresh else "truncated" if last not in ".!?" else None
        if fault:
            counts[fault] += 1
        initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "x"
        symbols.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [row["role"][:1] for row in turns]
    numbers = [row["turn"] for row in turns if row["turn"] is not None]
    return {**counts, "symbols": "".join(symbols), "first": initials[0], "last": initials[-1],
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "low": min(numbers, default=None), "high": max(numbers, default=None), "numbers": len(set(numbers))}


def _gaps(low: int | None, high: int | None, numbers: int) -> int:
    return 0 if low is None else high - low + 1 - numbers


_TURNS = "turns array<struct<turn: bigint, role: string, text: string>>"
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TOTALS = ", ".join(f"{name} bigint" for name in _COUNTS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _mapped(df: DataFrame, function, columns: str) -> DataFrame:
    """``df`` through a function from an iterator of rows to one of rows, with the type of ``conv_id`` kept."""
    schema = StructType([df.schema["conv_id"], *_parse_datatype_string(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(_rows(batches)):
            held.append(row)
            size += 1 + sum(len(t["text"]) for t in row.get("turns") or ()) // 1000
            if size > 2000:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return df.mapInArrow(run, schema)


def _parts(rows: Iterator[dict], part_rows: int) -> Iterator[dict]:
    """Sorted turns as parts; a conversation that lies whole in the range, as one part, is repaired at once."""
    number = TaskContext.get().partitionId() << 33
    turns: list[dict] = []
    size, conversation, begins = 0, None, False

    def part(whole: bool) -> dict:
        out = {"conv_id": conversation, "part": number, "whole": whole, "turns": turns}
        if whole:
            places = {(row["role"], row["text"]): i for i, row in reversed([*enumerate(turns)])}
            seen = examined(turns, {*places.values()})
            out["cost"], out["audit"] = cheapest(span_cells(seen["symbols"]))
            out["turns"] = edited(turns, out["audit"])
            out |= {name: seen[name] for name in _COUNTS if name in seen}
            out["gaps"] = _gaps(seen["low"], seen["high"], seen["numbers"])
        return out

    for row in rows:
        # The first and the last conversation of a range may go on in another one.
        new = row["conv_id"] != conversation
        if turns and (new or len(turns) >= part_rows or size + len(row["text"]) > PART_CHARS):
            yield part(new and begins)
            number += 1
            turns, size, begins = [], 0, new
        conversation = row["conv_id"]
        turns.append(row)
        size += len(row["text"])
    if turns:
        yield part(False)


def _examined_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for row in parts:
        seen = examined(row["turns"], {*(row["fresh"] or ())})
        cells = [{"start": p, "end": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span_cells(seen["symbols"]).items()]
        yield {"conv_id": row["conv_id"], "part": row["part"], "cells": cells, **seen, "symbols": None}


def _decided(parts: Iterator[dict]) -> Iterator[dict]:
    """For each part its share of its conversation's cheapest edits, the number of later turns and the totals."""
    def finish() -> Iterator[dict]:
        total["cost"], audit = cheapest(cells)
        total["gaps"] = _gaps(total["low"], total["high"], total["numbers"])
        at, later = 0, len(audit) - audit.count("D")
        for i, (part, size) in enumerate(sizes):
            start = at
            while size or i == len(sizes) - 1 and at < len(audit):
                size -= audit[at] != "I"
                at += 1
            share = audit[start:at]
            later -= len(share) - share.count("D")
            yield {"conv_id": total["conv_id"], "part": part, "later": later, "audit": share, "parts": len(sizes),
                   **{name: total[name] for name in _COUNTS}}

    total: dict = {}
    for row in parts:
        own = {(c["start"], c["end"]): (c["cost"], c["audit"]) for c in row["cells"]}
        size = len(row["cells"][0]["audit"].replace("I", ""))
        if total and total["conv_id"] == row["conv_id"]:
            cells = joined(cells, own)
            sizes.append((row["part"], size))
            for name in ("blank", "duplicate", "truncated", "illegal"):
                total[name] += row[name]
            total["illegal"] += total["last"] + row["first"] not in LEGAL_PAIRS
            total["numbers"] += row["numbers"] - (row["low"] is not None and row["low"] == total["high"])
            total["low"] = row["low"] if total["low"] is None else total["low"]
            total["high"] = total["high"] if row["high"] is None else row["high"]
            total["last"] = row["last"]
        else:
            if total:
                yield from finish()
            cells, sizes, total = {k: c for k, c in own.items() if k[0] == START}, [(row["part"], size)], {**row, "cells": None}
    if total:
        yield from finish()


def repair_conversations(rows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Repaired conversations from the columns ``conv_id, turn, role, text`` of ``rows``.

    Returns ``conv_id``, ``part`` and ``parts``, the counts ``gaps, blank,
    duplicate, truncated, illegal``, the ``cost``, the ``audit`` and the repaired
    ``turns``. A conversation has one row, or a row for each part of some
    thousand turns; the counts and the cost are those of the conversation.

    Turns come in the order of ``turn`` (missing ones first), then role and text. A missing role or text is an empty
    one. Blank and repeated turns are always deleted. Other columns do not matter.
    """
    turns = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ranges = turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(100))).sortWithinPartitions(*turns.columns)
    parts = stored(_mapped(ranges, lambda found: _parts(found, part_rows), f"part bigint, whole boolean, {_TOTALS}, audit string, {_TURNS}"), "conversation-parts")
    whole = parts.where("whole").withColumn("parts", F.lit(1))
    cut = parts.where("NOT whole").select("conv_id", "part", "turns")

    # What a turn repeats may lie in another part, so the first of equal turns is found over all parts.
    said = cut.select("conv_id", "part", F.posexplode("turns").alias("place", "said"))
    first = said.groupBy("conv_id", "said.role", "said.text").agg(F.min(F.struct("part", "place")).alias("at"))
    fresh = first.groupBy(F.col("at.part").alias("part")).agg(F.collect_list("at.place").alias("fresh"))
    cells = _mapped(cut.join(fresh, "part", "left"), _examined_parts,
                    "part bigint, cells array<struct<start: int, end: int, cost: bigint, audit: string>>, blank bigint, duplicate bigint, "
                    "truncated bigint, illegal bigint, first string, last string, low bigint, high bigint, numbers bigint")
    shares = _mapped(cells.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _decided,
                     f"part bigint, later bigint, audit string, parts int, {_TOTALS}")
    columns = ["part", "parts", *_COUNTS, "audit", "turns"]
    mended = _mapped(cut.join(shares.drop("conv_id"), "part"),
                     lambda found: ({**row, "turns": edited(row["turns"], row["audit"], row["later"])} for row in found),
                     f"part bigint, parts int, {_TOTALS}, audit string, {_TURNS}")
    return whole.select("conv_id", *columns).unionByName(mended.select("conv_id", *columns))


def _digests(parts: Iterator[dict]) -> Iterator[dict]:
    last: dict = {}
    for row in parts:
        if last and last["conv_id"] == row["conv_id"]:
            audits.append(row["audit"])
        else:
            if last:
                yield {**last, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            last, audits, digest, between = {**row, "turns": None}, [row["audit"]], hashlib.sha256(), ""
        for turn in row["turns"]:
            digest.update(f"{between}{turn['role']}:{turn['text']}".encode())
            between = "\n"
    if last:
        yield {**last, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, with a digest in place of its turns.

    The digest is the SHA-256 of the lines ``role:text``. Parts of a long conversation are hashed one after another.
    """
    columns = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    short = repaired.where("parts = 1").withColumn("repaired_sha256", F.sha2(lines, 256))
    parts = repaired.where("parts > 1").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return short.select(*columns).unionByName(_mapped(parts, _digests, f"{_TOTALS}, audit string, repaired_sha256 string").select(*columns))
