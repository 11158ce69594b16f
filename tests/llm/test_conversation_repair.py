"""Repairs are compared with a search through all edits. The chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from courtline.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(codes):
    """Least cost and first edits of a conversation, by a search in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(codes) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in "ua":
            if (state, role) in AFTER:
                heapq.heappush(heap, (cost + 2, edits + "I", at, AFTER[state, role]))
        if at < len(codes):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            extra, own = codes[at].isupper(), codes[at].lower()
            for letter, role, price in (("K", own, 0), ("R", "u", 2), ("R", "a", 2)):
                if own != "x" and (state, role) in AFTER:
                    heapq.heappush(heap, (cost + price + extra, edits + letter, at + 1, AFTER[state, role]))


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_cheapest_edits_in_pieces_of_any_length(piece):
    pick = random.Random(piece)
    for _ in range(400):
        codes = "".join(pick.choice("uuaaxsoUASO") for _ in range(pick.randint(1, 14)))
        pieces = [repair.solve(codes[i : i + piece]) for i in range(0, len(codes), piece)]
        assert repair.join_pieces(pieces) == cheapest(codes), codes


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair.repair_plans(turns)
    lines = {}
    for row in repair.repaired_turns(turns, plans).orderBy("conv_id", "place").collect():
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    return {row.conv_id: row.asDict() for row in plans.collect()}, lines


def test_faults_costs_and_repaired_turns(spark):
    plans, lines = repaired(spark, [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 5, "assistant", "First?", "x"), (2, 2, "user", "cut off", "x"), (2, None, "user", " ", "x"), (2, 9, "user", "cut off", "x"),
        (3, 0, None, None, None), (4, 1, "tool", "Result.", "x"), (4, 2, "assistant", "Done.", "x"),
    ])
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(v[n] for n in names) for k, v in plans.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (5, 1, 1, 1, 1, 7, "DKKD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 1, 2, "RK"),
    }
    assert lines == {1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")], 2: [("user", "cut off"), ("assistant", "First?")], 4: [("user", "Result."), ("assistant", "Done.")]}


def test_long_conversations_are_split(spark):
    """One conversation over several pieces and partitions, with a turn repeated very often and one very long text."""
    pick = random.Random(2)
    rows = [(7, i // 2, pick.choice(["user", "assistant", "system"]), f"Text {pick.randint(0, 400)}" + pick.choice([".", ""]), None) for i in range(900)]
    rows += [(7, 300, "user", "Same.", None)] * 300 + [(8, 0, "user", "word " * 200000 + ".", None)]
    plans, lines = repaired(spark, rows)
    plan, seen, codes = plans[7], set(), ""
    ordered = sorted(rows[:-1], key=lambda r: (r[1], r[2], hashlib.sha256(r[3].encode()).digest()))
    for _, _, role, text, _ in ordered:
        code = role[0].upper() if text[-1] != "." else role[0]
        codes += "x" if (role, text) in seen else code
        seen.add((role, text))
    assert (plan["cost"], plan["audit"]) == cheapest(codes)
    assert plan["duplicate"] == codes.count("x") and plan["gaps"] == 0
    assert plan["illegal"] == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:]))
    assert len(lines[7]) == sum(letter != "D" for letter in plan["audit"])
    assert plans[8]["audit"] == "KI" and lines[8][1] == ("assistant", "")


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})
