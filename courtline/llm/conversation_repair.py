"""Repair conversations so that turns alternate, at the least cost of edits.

A repaired conversation is empty, or a system turn, if any, and then pairs of a user and an assistant turn. The possible repairs are
paths through a lattice: its nodes are the turns handled so far and the state of that pattern, its arcs are edits with
integer costs. An auction finds the shortest paths. Each node has a price. A path grows from a node along the arc with the
least cost plus price of its end; where that exceeds the price of the path's last node, this price rises and the path
shrinks by that node. Once it reaches the exit, the price is the distance. Nodes bid from the last turn to the first, so each finds
the prices behind it converged. Arcs whose cost is the difference of the prices are tight: they make up the shortest
paths, and taking the first letter of the alphabet at each node gives the first of them.

Conversations of any length are cut into pieces, and each piece is solved in parallel for every state at its ends. A conversation's
pieces then join through one small row each. Texts take no part in this; only their digests do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import write_through

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns of a piece.
PIECE_TURNS = 64
#: States of the pattern, and where a turn of a role leads: nothing yet, after the system turn, after a user turn, after a pair.
START, SYSTEM, USER, PAIR = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": PAIR}, {"u": USER}]
#: Cost and edits that complete the pattern after the last turn.
CLOSING = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40

_BLANKS = " \t\n\x0b\f\r"


def arcs(code: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before or at a turn: letter, cost, turns handled and next state, in order of the letter.

    ``code`` is ``x`` for a turn that must go, else the initial of its role, in upper case if the turn is truncated.
    """
    yield "D", DELETE, 1, state
    for role, after in NEXT[state].items():
        if role in ROLES:
            yield "I", INSERT, 0, after
    if code != "x":
        extra = TRUNCATED * code.isupper()
        if code.lower() in NEXT[state]:
            yield "K", KEEP + extra, 1, NEXT[state][code.lower()]
        for role, after in NEXT[state].items():
            if role in ROLES:
                yield "R", REROLE + extra, 1, after


def auction(codes: str, exit_state: int) -> list[list[int]]:
    """The price of each node (turns handled, state): its distance to the end of the piece in ``exit_state``."""
    n = len(codes)
    prices = [[0] * 4 for _ in range(n)] + [[0 if state == exit_state else NEVER for state in range(4)]]
    for first in reversed(range(n)):
        # A way to the exit costs no more than deleting all turns and inserting two.
        limit = DELETE * (n - first) + 2 * INSERT
        for origin in range(4):
            path = [(first, origin)]
            while path and path[-1][0] < n:
                at, state = path[-1]
                bid, *end = min((cost + prices[at + step][after], at + step, after) for _, cost, step, after in arcs(codes[at], state))
                if bid > limit:
                    bid = NEVER
                if prices[at][state] < bid:
                    prices[at][state] = bid
                    path.pop()
                    if not path and bid < NEVER:
                        path = [(first, origin)]
                elif bid == NEVER:
                    break
                else:
                    path.append(tuple(end))
    return prices


@lru_cache(maxsize=1 << 16)
def solve(codes: str) -> list[list[tuple[int, str]]]:
    """Least cost and first cheapest edits of a piece, by state before it and state after it."""
    ways = [[(NEVER, "")] * 4 for _ in range(4)]
    for exit_state in range(4):
        prices = auction(codes, exit_state)
        for entry in range(4):
            if prices[0][entry] < NEVER:
                at, state, letters = 0, entry, []
                while at < len(codes):
                    tight = (arc for arc in arcs(codes[at], state) if prices[at][state] == arc[1] + prices[at + arc[2]][arc[3]])
                    letter, _, step, state = next(tight)
                    letters.append(letter)
                    at += step
                ways[entry][exit_state] = prices[0][entry], "".join(letters)
    return ways


def join_pieces(pieces: list[list[list[tuple[int, str]]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the solutions of its pieces."""
    ahead = [[cost for cost, _ in CLOSING]]
    for ways in reversed(pieces):
        ahead.append([min(cost + rest for (cost, _), rest in zip(exits, ahead[-1], strict=True)) for exits in ways])
    total, state, edits = ahead[-1][START], START, []
    for ways, rest in zip(pieces, reversed(ahead[:-1]), strict=True):
        # Two ways with the same edits end in the same state, and no way's edits begin another's.
        _, letters, state = min((cost + rest[after], letters, after) for after, (cost, letters) in enumerate(ways[state]))
        edits.append(letters)
    return total, "".join([*edits, CLOSING[state][1]])


def _clean(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    cleaned = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return cleaned.withColumn("key", F.unhex(F.sha2("text", 256)))


def _in_order() -> list[Column]:
    return [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("key")]


def _judged(turns: DataFrame) -> DataFrame:
    """One row for equal turns, with their number, and whether the first of them is the first with this role and text."""
    end = F.rtrim("text", F.lit(_BLANKS))
    ending = F.when(end == "", "blank").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "closed").otherwise("open")
    counted = turns.select("conv_id", "turn", "role", "key", ending.alias("ending")).groupBy("conv_id", "turn", "role", "key", "ending").agg(F.count("*").alias("n"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    firsts = counted.groupBy("conv_id", "role", "key").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    firsts = firsts.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("key").alias("_key"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    return counted.join(firsts, same, "left").select("conv_id", "turn", "role", "key", "ending", "n", F.coalesce(place == F.col("first"), F.lit(True)).alias("is_first"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    while held := [row for _, row in zip(range(size), rows)]:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_LONG, _TEXT = pa.int64(), pa.string()
_PIECE = pa.schema([
    ("conv_id", _LONG), ("part", _LONG), ("piece", _LONG), ("initials", _TEXT), ("blank", _LONG), ("duplicate", _LONG), ("truncated", _LONG),
    ("numbers", _LONG), ("first_turn", _LONG), ("last_turn", _LONG), ("costs", pa.list_(_LONG)), ("edits", pa.list_(_TEXT)),
])
_PIECE_DDL = (
    "conv_id bigint, part bigint, piece bigint, initials string, blank bigint, duplicate bigint, truncated bigint, "
    "numbers bigint, first_turn bigint, last_turn bigint, costs array<bigint>, edits array<string>"
)
_PLAN = pa.schema([("conv_id", _LONG), *((name, _LONG) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", _TEXT)])
_PLAN_DDL = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _pieces(rows: Iterator[tuple], part: int) -> Iterator[tuple]:
    """Cut the judged turns of one partition into pieces and solve each."""

    def turns(equal: Iterator[tuple]) -> Iterator[tuple]:
        for _, turn, role, ending, n, is_first in equal:
            for copy in range(n):
                fault = "blank" if ending == "blank" else "duplicate" if copy or not is_first else "truncated" if ending == "open" else ""
                initial = role[:1] or " "
                code = "x" if fault in ("blank", "duplicate") else initial if initial in "sua" else "o"
                yield turn, initial, fault, code.upper() if fault == "truncated" else code

    number = 0
    for conv, equal in groupby(rows, key=lambda row: row[0]):
        left = turns(equal)
        while piece := [turn for _, turn in zip(range(PIECE_TURNS), left)]:
            numbers, initials, faults, codes = zip(*piece, strict=True)
            known = {x for x in numbers if x is not None}
            ways = [way for exits in solve("".join(codes)) for way in exits]
            counts = (faults.count(fault) for fault in ("blank", "duplicate", "truncated"))
            yield conv, part, number, "".join(initials), *counts, len(known), min(known, default=None), max(known, default=None), [c for c, _ in ways], [e for _, e in ways]
            number += 1


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Join the pieces of each conversation."""
    for conv, pieces in groupby(rows, key=lambda row: row[0]):
        faults, ways, illegal, before, numbers, first, last = [0, 0, 0], [], 0, "", 0, None, None
        for _, _, _, initials, *counts, known, low, high, costs, edits in pieces:
            faults = [a + b for a, b in zip(faults, counts, strict=True)]
            joined = before + initials
            illegal += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(joined, joined[1:])))
            before = joined[-1]
            if known:
                numbers += known - (last == low)
                first, last = low if first is None else first, high
            ways.append([list(zip(costs[i : i + 4], edits[i : i + 4], strict=True)) for i in range(0, 16, 4)])
        cost, audit = join_pieces(ways)
        yield conv, 0 if first is None else last - first + 1 - numbers, *faults, illegal, cost, audit


def repair_plans(turns: DataFrame) -> DataFrame:
    """How to repair each conversation of ``turns`` (conv_id, turn, role, text): a row of what is wrong, the cost and the edits.

    Turns are taken in order of ``turn``, null first, then role and text digest. A null role or text counts as one space. A turn
    is ``blank`` without a visible character, else ``duplicate`` if role and text came before, else ``truncated`` if its last
    visible character ends no sentence. ``gaps`` counts numbers missing between the first and last turn, ``illegal`` neighbours whose
    roles don't follow each other. ``audit`` has one letter for each edit in order: Keep, Rerole to user or assistant, Delete, or Insert
    an empty user or assistant turn. Blank and duplicate turns must go. Of the cheapest edits it is the first in alphabetical
    order. Other columns are ignored; an empty table gives an empty one.
    """
    judged = _judged(_clean(turns)).repartitionByRange(*_in_order()).sortWithinPartitions(*_in_order()).drop("key")
    solved = judged.mapInArrow(lambda batches: _batches(_pieces(_rows(batches), TaskContext.get().partitionId()), _PIECE), _PIECE_DDL)
    gathered = write_through(solved, "conversation-pieces").repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return gathered.mapInArrow(lambda batches: _batches(_plans(_rows(batches)), _PLAN), _PLAN_DDL)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply to each conversation's turns the edits, which come before them."""
    for conv, lines in groupby(rows, key=lambda row: row[0]):
        letters, state, place = iter(next(lines)[-1]), START, 0
        for letter in letters:
            role, text = ROLES["a" if state == USER else "u"], ""
            if letter != "I":
                _, _, own, text = next(lines)
                role = own if letter == "K" else role
            if letter != "D":
                state = NEXT[state][role[0]]
                yield conv, place, role, text
                place += 1


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``repair_plans``: conv_id, place (from 0), role and text.

    Each conversation lies in order within one partition. It is read as a stream, so its length doesn't matter.
    """
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("key"))
    lines = edits.union(_clean(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "key"))
    conv, *rest = _in_order()
    ordered = lines.repartition("conv_id").sortWithinPartitions(conv, "kind", *rest).select("conv_id", "kind", "role", "text")
    schema = pa.schema([("conv_id", _LONG), ("place", _LONG), ("role", _TEXT), ("text", _TEXT)])
    return ordered.mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), schema), "conv_id bigint, place bigint, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``: conv_id and sha256, none for an empty one."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, lines in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in lines:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    schema = pa.schema([("conv_id", _LONG), ("sha256", _TEXT)])
    return repaired.mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema), "conv_id bigint, sha256 string")
