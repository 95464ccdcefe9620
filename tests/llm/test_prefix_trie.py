"""The prefix trie against one built turn by turn in plain Python. All conversations are made up."""

import hashlib
import random

import pytest

from ordermend.llm.prefix_trie import build_trie, describe_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def plain_trie(conversations):
    """``conversations``: id to list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    inside = {n: [m for m in members if m[:len(n)] == n] for n in members}
    children = {n: [m for m in inside[n] if len(m) == len(n) + 1] for n in members}
    out = set()
    for n, cs in members.items():
        ends = ",".join(str(c) for c in sorted(cs) if len(conversations[c]) == len(n))
        out.add((min(cs), len(n), min(members[n[:-1]]) if n else None, len(cs), len(children[n]), sum(not children[m] for m in inside[n]),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in inside[n] if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def ordered(rows):
    """Conversations as the operator reads them from rows (conv_id, turn, role, text)."""
    out = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(c, []).append((role or "", text or ""))
    return out


def made_rows():
    draw = random.Random(7)
    rows, kept = [], []
    for c in range(-3, 60):
        turns = list(draw.choice(kept)) if kept and draw.random() < 0.7 else []
        turns = turns[:draw.randint(0, len(turns))] + [(draw.choice("ua"), draw.choice(["", "x", "yes", "é😀", "long " * 9])) for _ in range(draw.randint(0, 9))]
        kept.append(turns)
        rows += [(c, t - 2, role, text) for t, (role, text) in enumerate(turns)]
    rows += [(100, None, None, None), (100, None, "u", None), (100, 5, "u", "x"), (100, 5, "u", "x"), (100, -9, None, "b"), (100, -9, None, "a")]
    return rows + [(200, t, "u", "x" * 100_000) for t in range(3)] + [(201, t, "u", "x" * 100_000) for t in range(40)]


@pytest.mark.parametrize("settings", [{}, {"block_turns": 4, "counters": 1 << 10}, {"counters": 8}])
def test_trie_equals_plain_one(spark, settings):
    """Also with turns cut into short pieces and with a sketch so small that all prefixes look shared."""
    rows = made_rows()
    turns = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*range(-3, 62), 61, None]], "conv_id long")
    got = describe_trie(build_trie(turns, ids, **settings)).collect()
    want = plain_trie(ordered(rows) | {c: [] for c in range(-3, 62) if c not in ordered(rows)})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversations_and_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).nodes.collect() == []
    assert set(map(tuple, describe_trie(build_trie(none, spark.range(2, 4).toDF("conv_id"))).collect())) == plain_trie({2: [], 3: []})
