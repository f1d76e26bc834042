"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  The cheapest edits come from dynamic
programming over a conversation's turns.  Costs are worked out from the last
turn back to the first, but kept only at checkpoints, about as many as the
square root of the turns.  Walking forward, each block between two
checkpoints is worked out again, and the edits are given out as they are
found.

Turns reach Python in order and pass through one at a time.  Of a long
conversation, a task holds one byte for each turn, as many as its result has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DELETE, INSERT, REROLE, TRUNCATED_KEPT = 3, 2, 2, 1

SPACE = " \t\n\x0b\x0c\r"

#: A turn in one byte: its role's initial, times four, and its fault.
INITIALS = ["", "s", "u", "a"]
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: What has been given out so far: nothing, or a turn of this role last.  The
#: next user or assistant turn is settled by that.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

#: The least cost of ending well after each of these.
AT_END = (0, 2 * INSERT, INSERT, 0)


def _kept(state: int, initial: str) -> int | None:
    """What comes last once a turn with this initial is kept, if it may be."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial and initial == "ua"[NEXT[state] - USER] else None


@cache
def _steps(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that deal with a turn: initial, cost and what comes last."""
    role, fault = divmod(code, 4)
    steps = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_KEPT if fault == TRUNCATED else 0
        kept = _kept(state, INITIALS[role])
        if kept is not None:
            steps.append(("K", more, kept))
        steps.append(("R", REROLE + more, NEXT[state]))
    return steps


@cache
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs before a turn, given those after it."""
    cost = [min(c + after[s] for _, c, s in _steps(code, state)) for state in range(4)]
    once = [min(cost[s], INSERT + cost[NEXT[s]]) for s in range(4)]
    return tuple(min(once[s], INSERT + once[NEXT[s]]) for s in range(4))


def _back(code: int, after: tuple[int, ...], base: int) -> tuple[tuple[int, ...], int]:
    """As ``_before``, with the costs kept small so that few of them differ."""
    costs = _before(code, after)
    low = min(costs)
    return tuple(c - low for c in costs), base + low


def least_edits(codes: bytes) -> tuple[int, Iterator[str]]:
    """The least cost, and for each turn the initials of its edits, inserts
    before it included; then those of the inserts at the end.  Of edits that
    cost the same, those come that are least in ASCII order."""
    size = max(isqrt(len(codes)), 1)
    costs, base = AT_END, 0
    marks = {len(codes): costs}
    for k in range(len(codes) - 1, -1, -1):
        costs, base = _back(codes[k], costs, base)
        if k % size == 0:
            marks[k] = costs

    def walk() -> Iterator[str]:
        state = START
        for low in range(0, len(codes), size):
            high = min(low + size, len(codes))
            after = [marks[high]]
            for k in range(high - 1, low, -1):
                after.append(_back(codes[k], after[-1], 0)[0])
            for k in range(low, high):
                edits, state = _edits(codes[k], after.pop(), state)
                yield edits
        yield "I" * (AT_END[state] // INSERT)

    return costs[START] + base, walk()


@cache
def _edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits that end with this turn dealt with, and what comes last."""
    costs, edits = _before(code, after), ""
    while True:
        ways = [w for w in _steps(code, state) if w[1] + after[w[2]] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            ways.append(("I", INSERT, None))
        letter, _, last = min(ways, key=itemgetter(0))
        edits += letter
        if last is not None:
            return edits, last
        state = NEXT[state]


class _Repaired:
    """The digest of a repaired conversation, turn by turn."""

    def __init__(self) -> None:
        self.state, self.digest, self.empty = START, hashlib.sha256(), True

    def add(self, edits: str, role: str = "", text: str = "") -> None:
        for edit in edits:
            if edit == "D":
                continue
            self.state = _kept(self.state, role[:1]) if edit == "K" else NEXT[self.state]
            name = role if edit == "K" else NAMES[self.state]
            turn = f"{name}:{'' if edit == 'I' else text}"
            self.digest.update((turn if self.empty else "\n" + turn).encode("utf-8", "replace"))
            self.empty = False


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _sent(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold few of the long ones."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size > 4_000_000:
            yield _batch(held, names, types)
            held, size = [], 0
    if held:
        yield _batch(held, names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _conversation_codes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One byte for each turn of every conversation, and the missing turns.

    Equal rows of one turn come together; ``kind`` 0 marks those whose role
    and text were not there before, and -1 names a conversation."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        codes, first, last, distinct, new, before = bytearray(), None, None, 0, None, None
        for _, turn, message, kind, code in turns:
            if kind == 0:
                new = (turn, message)
            if kind < 1:
                continue
            if code % 4 != BLANK and (new != (turn, message) or before == new):
                code = code // 4 * 4 + DUPLICATE
            before = (turn, message)
            codes.append(code)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        yield conversation, bytes(codes), 0 if first is None else last - first + 1 - distinct


def _repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The result row of each conversation, whose codes come before its turns."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        _, codes, gaps, _, _ = next(turns)
        cost, edits = least_edits(codes)
        repaired, audit = _Repaired(), []
        for _, _, _, role, text in turns:
            audit.append(next(edits))
            repaired.add(audit[-1], role, text)
        audit.append(next(edits))
        repaired.add(audit[-1])
        initials = [INITIALS[c >> 2] for c in codes]
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        faults = [sum(codes.count(r * 4 + fault) for r in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        yield conversation, gaps, *faults, illegal, cost, "".join(audit), repaired.digest.hexdigest()


def _turn_code() -> Column:
    """The byte of a turn, but for duplicates, which its row can't show."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    return (role * 4 + fault).cast("int")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    A turn's first fault counts: ``blank`` without any text, ``duplicate`` if
    the same role said the same before, ``truncated`` without a closing mark.
    Blank and duplicate turns must go (3); any other may stay, go (3) or get
    the role of a user or assistant (2), and costs 1 more if it stays
    truncated.  Empty user and assistant turns can be put in anywhere (2).

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of turns
    with each fault, ``illegal`` (neighbouring roles that must not follow each
    other), ``cost``, ``audit`` (the edits' initials: Delete, Insert, Keep,
    Rerole) and ``repaired_sha256`` of the repaired turns as ``role:text``
    lines.

    Null roles and texts count as one space; null turns come first.  Rows with
    the same turn are taken by role, then text; repeated rows are duplicates.
    Null ids form one conversation.  Those in ``conversations`` get a row even
    if they have no turn.  No turns at all give no rows.  Other columns are
    left out."""
    id_type = turns.schema["conv_id"].dataType
    order = ["known", "turn", "role", "start", "message"]
    said = turns.select(
        "conv_id",
        F.col("turn").isNotNull().alias("known"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # Texts are ordered by their first letters, and then by their hash.
    said = said.withColumns({"start": F.substring("text", 1, 64), "message": F.xxhash64("role", "text")})
    new = said.groupBy("conv_id", "message").agg(
        F.min(F.struct("known", "turn")).alias("_at"), F.min("role").alias("role"), F.min("start").alias("start")
    )
    marks = new.select(
        "conv_id", "_at.known", "_at.turn", "role", "start", "message", F.lit(0).alias("kind"), F.lit(0).alias("code")
    )
    coded = said.select("conv_id", *order, F.lit(1).alias("kind"), _turn_code().alias("code"))
    rows = coded.unionByName(marks)
    if conversations is not None:
        named = conversations.select("conv_id", F.lit(False).alias("known"), F.lit(-1).alias("kind")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order, "kind")

    def code_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa_id, pa.binary(), pa.int64()]
        yield from _sent(_conversation_codes(_rows(batches)), ["conv_id", "codes", "gaps"], types)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa_id, *[pa.int64()] * 6, pa.string(), pa.string()]
        yield from _sent(_repairs(_rows(batches)), names, types)

    pa_id, id_name = to_arrow_type(id_type), id_type.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    codes = rows.select("conv_id", "turn", "message", "kind", "code").mapInArrow(
        code_turns, f"conv_id {id_name}, codes binary, gaps long"
    )
    both = codes.withColumn("front", F.lit(0)).unionByName(
        said.withColumn("front", F.lit(1)), allowMissingColumns=True
    )
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "front", *order)
    counts = ", ".join(f"{n} long" for n in names[1:7])
    return both.select("conv_id", "codes", "gaps", "role", "text").mapInArrow(
        repair, f"conv_id {id_name}, {counts}, audit string, repaired_sha256 string"
    )
