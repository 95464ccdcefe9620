"""Conversation repairs against an exhaustive search. All conversations are made up."""

import hashlib
import heapq
import random
import re

import pytest

from ordermend.llm.structure_repair import describe_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place long"


def fault_of(turns, i):
    role, text = turns[i]
    if not text.strip(" \t\n\x0b\x0c\r"):
        return "blank"
    if (role, text) in turns[:i]:
        return "duplicate"
    return None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated"


def cheapest(turns):
    """Edits and turns after them: all edit sequences in order of cost, then of letters."""
    faults = [fault_of(turns, i) for i in range(len(turns))]
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, initials, out = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, out
        state = (at, initials[-1:])
        if state in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, initials + role[0], (*out, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, initials, out))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, initials + (role[:1] or "x"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, initials + new[0], (*out, (new, text))))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = [(role or "", text or "") for _, role, text in rows]
    faults = [fault_of(turns, i) for i in range(len(turns))]
    known = [t for t, _, _ in rows if t is not None]
    cost, edits, out = cheapest(turns)
    initials = [r[:1] for r, _ in turns]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def made_conversations():
    """Broken on purpose: roles, gaps, blanks, repeats and cut texts at random."""
    draw = random.Random(4)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["Yes.", "No!", "So?", "Well", "Then \n", "", " \t", None, "Ünd.", "😀."]
    out = {c: [(draw.choice([t, t, t, t + 1, None]), draw.choice(roles), draw.choice(texts) and draw.choice(texts + [f"{t}.", f"{t}!"]))
               for t in range(draw.randint(1, 9))] for c in range(150)}
    out[500] = [(t, draw.choice(["user", "assistant", "system"]), f"{t}" + draw.choice([".", ".", ""])) for t in range(140)]
    out[501] = [(t, ("user", "assistant")[t % 2], f"{t} " + "long " * 40_000 + ".") for t in range(6)]
    out[502] = [(None, "user", "Hi.")] * 3
    return out


@pytest.mark.parametrize("block_turns", [4096, 4])
def test_repairs_equal_exhaustive_search(spark, block_turns):
    made = made_conversations()
    turns = spark.createDataFrame([(c, *row, "x", 1) for c, rows in made.items() for row in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(0,), (900,), (900,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in describe_repairs(repair_conversations(turns, ids, block_turns)).collect()}
    want = {c: expected(rows) for c, rows in made.items()} | {900: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert got.keys() == want.keys()
    assert {c: (got[c], want[c]) for c in want if got[c] != want[c]} == {}


def test_no_conversations(spark):
    assert describe_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
