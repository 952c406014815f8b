import hashlib
import random
import re
from itertools import product

from quotelake.llm.conversation_repair import repair_conversations, repair_digests

# The chat turns of this file are made up for the test.
TEXTS = ["Hello there.", "Is it so?", "cut off", "", " \n", None, "Yes!", "done. "]
ROLES = ["system", "user", "assistant", "tool", "", None]


def faults(turns):
    """The first fault of each turn, found turn by turn."""
    out = []
    for i, (role, text) in enumerate(turns):
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in turns[:i]
                   else "truncated" if solid[-1] not in ".!?" else None)
    return out


def every_repair(turns):
    """(cost, audit, repaired lines) of every way to repair a few turns, with two insertions at most at any place."""
    insertions = [[], *[[x] for x in "ua"], *map(list, product("ua", repeat=2))]
    found = faults(turns)

    def ways(i):
        for put in insertions:
            start = (5 * len(put), "I" * len(put), [({"u": "user", "a": "assistant"}[x], "") for x in put])
            if i == len(turns):
                yield start
                continue
            role, text = turns[i]
            edits = [(2, "D", [])]
            if found[i] not in ("blank", "duplicate"):
                cut = 5 * (found[i] == "truncated")
                edits += [(cut, "K", [(role, text)]), (cut + 1, "R", [("user", text)]), (cut + 1, "R", [("assistant", text)])]
            for cost, edit, said in edits:
                for more, rest, later in rest_of[i + 1]:
                    yield start[0] + cost + more, start[1] + edit + rest, start[2] + said + later

    rest_of = {}
    for i in range(len(turns), -1, -1):
        rest_of[i] = [way for way in ways(i) if way[0] <= 12]
    return [way for way in rest_of[0] if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in way[2]))]


def expected(rows):
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for turn, role, text in rows))
    turns, numbers = [(r, t) for _, _, r, t in rows], {n for known, n, _, _ in rows if known}
    found = faults(turns)
    cost, audit, said = min(every_repair(turns), key=lambda way: way[:2])
    initials = [role[:1] for role, _ in turns]
    return [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()]


def test_repairs_equal_the_best_of_all_edits_in_whole_and_cut_conversations(spark):
    pick = random.Random(5)
    held = {i: [(pick.choice([None, *range(9)]), pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(pick.randint(1, 4))]
            for i in range(200)} | {None: [(0, "assistant", "Fine."), (1, "user", "Good.")]}
    rows = [(key, *row, "clash") for key, turns in held.items() for row in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string").repartition(3)
    for part_rows in (4096, 2, 1):
        got = {r.conv_id: [*r[1:]] for r in repair_digests(repair_conversations(table, part_rows)).collect()}
        assert got == {key: expected(turns) for key, turns in held.items()}


def test_a_long_conversation_is_repaired_in_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(5000) if i != 2500]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(table, 100)
    assert repaired.count() > 10
    row = repair_digests(repaired).collect()[0]
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 4999)
    assert row.audit.count("D") == 1 and row.audit.count("K") == 4998


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(repair_conversations(table)).collect() == []
