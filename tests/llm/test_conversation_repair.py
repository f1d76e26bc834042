"""Conversation repair against a search through all edits.  The turns are
made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from skyledger.llm.conversation_repair import least_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, codes string, kind string, message string"
SOUND = re.compile(r"(s?(ua)+)?")
BLANKS = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else ""
        found.append(fault or ("" if said[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def could_go_on(initials):
    return any(SOUND.fullmatch(initials + end) for end in ("", "a", "ua"))


def searched(turns):
    """The cheapest edits, then the least in ASCII order, and their result."""
    marks, queue, done = faults(turns), [(0, "", 0, ())], set()
    while queue:
        cost, audit, k, out = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in out)
        if k == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        if (k, initials[-1:]) in done:
            continue
        done.add((k, initials[-1:]))
        ways = [(2, "I", k, (*out, (role, ""))) for role in ("user", "assistant")]
        if k < len(turns):
            role, text = turns[k]
            ways.append((3, "D", k + 1, out))
            if marks[k] not in ("blank", "duplicate"):
                more = marks[k] == "truncated"
                ways.append((more, "K", k + 1, (*out, (role, text))))
                ways += [(2 + more, "R", k + 1, (*out, (r, text))) for r in ("user", "assistant")]
        for more, letter, at, new in ways:
            if len(new) == len(out) or (new[-1][0][:1] and could_go_on("".join(r[:1] for r, _ in new))):
                heapq.heappush(queue, (cost + more, audit + letter, at, new))


def plain(turns):
    """The result row for turns ``(turn, role, text)`` of one conversation."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    said = [t[1:] for t in turns]
    marks, numbers = faults(said), {t[0] for t in turns} - {None}
    cost, audit, text = searched(said)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(marks.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def made_up(seed):
    draw = random.Random(seed)
    texts = ["Yes.", "No", "", " \n", "Why?", "Well. ", "é!", None, "a\x0b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    numbers = [None, *range(9)]
    return [
        (draw.choice(numbers) if draw.random() < 0.3 else k, draw.choice(roles), draw.choice(texts))
        for k in range(draw.randrange(9))
    ]


def test_equals_a_search_through_all_edits(spark):
    chats = {seed: made_up(seed) for seed in range(300)}
    rows = [(c, *turn, "x", "x", "x") for c, turns in chats.items() for turn in turns]
    every = spark.createDataFrame([(c,) for c in [*chats, *chats]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), every).collect()}
    assert found == {c: plain(turns) for c, turns in chats.items()}


def test_long_and_no_conversations(spark):
    long = [(None, k, "user" if k % 2 else "assistant", f"Turn {k}.", "x", "x", "x") for k in range(20_001)]
    (row,) = repair_conversations(spark.createDataFrame(long, SCHEMA)).collect()
    assert (row.conv_id, row.cost, row.gaps, row.illegal) == (None, 2, 0, 0)
    assert row.audit == "I" + "K" * 20_001
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 99, 100, 101])
def test_one_edit_group_for_each_turn_and_the_end(size):
    codes = bytes(random.Random(size).choices(range(16), k=size))
    cost, edits = least_edits(codes)
    edits = list(edits)
    assert len(edits) == size + 1
    assert all(e[-1] in "DKR" for e in edits[:-1])
    assert cost >= 2 * "".join(edits).count("I")
