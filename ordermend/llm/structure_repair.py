"""Finding broken conversations and the cheapest edits that give them a regular structure again.

A regular conversation is empty, or an optional system turn and then user and assistant turns in
pairs. Each conversation shrinks to one letter per turn for its role and one for its fault. On
these, iterative deepening A* looks for the edits: depth first in the order of the edits' letters,
within a cost bound that grows until a path gets through, remembering states that failed. So the
first path found is the cheapest, and the first in ASCII order among equally cheap ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermend.execution import materialize as stored
from ordermend.llm.common import SPACES
from ordermend.llm.turns import BLOCK_TURNS, digests_in_order, place_turns

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# The last role so far ("-": none yet), and the role other than system that may follow it.
FOLLOWING = {"-": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What completes a conversation after its last turn.
ENDINGS = {"-": "", "s": "II", "u": "I", "a": ""}
# Turns searched at once. The search starts with the last stretch, whose costs are then the goals
# of the one before it, so the work grows with the length of a conversation only.
STRETCH = 24


def moves(role: str, fault: str, last: str) -> Iterator[tuple[str, int, int, str]]:
    """The possible edits at a turn: letter, cost, turns consumed and the last role after it."""
    yield "D", DELETE, 1, last
    yield "I", INSERT, 0, FOLLOWING[last]
    if fault in " t":
        extra = TRUNCATED if fault == "t" else 0
        if role == FOLLOWING[last] or role == "s" and last == "-":
            yield "K", extra, 1, role
        yield "R", REROLE + extra, 1, FOLLOWING[last]


@lru_cache(1 << 15)
def search(roles: str, faults: str, last: str, goals: tuple[tuple[str, int], ...]) -> tuple[int, str, str]:
    """The cost, edits and last role of the best way through some turns; ``goals`` has the cost that
    follows for each last role."""
    follows = dict(goals)
    least = [min(follows.values())]  # what the turns from each place on cost at least
    for fault in reversed(faults):
        least.append(least[-1] + (DELETE if fault != " " else 0))
    least.reverse()
    bound = least[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        beyond = []

        def descend(at: int, last: str, left: int) -> tuple[str, str] | None:
            if at == len(roles) and follows[last] <= left:
                return "", last
            short = (follows[last] if at == len(roles) else least[at]) - left
            if short > 0:
                beyond.append(short)
                return None
            if failed.get((at, last), -1) >= left:
                return None
            for edit, cost, consumed, role in moves(roles[at], faults[at], last):
                rest = descend(at + consumed, role, left - cost)
                if rest is not None:
                    return edit + rest[0], rest[1]
            failed[at, last] = left
            return None

        if (found := descend(0, last, bound)) is not None:
            return bound, *found
        bound += min(beyond)


def plan(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation, given as two letters per turn."""
    goals = {last: INSERT * len(edits) for last, edits in ENDINGS.items()}
    found = []
    for start in reversed(range(0, len(roles), STRETCH)):
        part = slice(start, start + STRETCH)
        found.append({last: search(roles[part], faults[part], last, tuple(goals.items())) for last in (FOLLOWING if start else "-")})
        goals = {last: cost for last, (cost, _, _) in found[-1].items()}
    edits, last = [], "-"
    for ways in reversed(found):
        edits.append(ways[last][1])
        last = ways[last][2]
    return goals["-"], "".join(edits) + ENDINGS[last]


def outline(roles: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after the edits: their place before (None: inserted), and their role if it is new."""
    at, last = 0, "-"
    for edit in edits:
        at += edit != "I"
        if edit != "D":
            last = roles[at - 1] if edit == "K" else FOLLOWING[last]
            yield (None if edit == "I" else at), (None if edit == "K" else ROLES[last])


@dataclass(frozen=True)
class Repairs:
    """``report``: one row per conversation. ``turns``: the repaired ones, as ``conv_id``, ``place``
    (from 1), ``role`` and ``text``."""

    report: DataFrame
    turns: DataFrame


def letters(placed: DataFrame, block_turns: int) -> DataFrame:
    """For each conversation one letter per turn for its role (s, u, a, or x for others) and its first
    fault (b: blank, d: repeats an earlier turn, t: cut off, or a space), and the faults' numbers."""
    end = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    # Texts stay behind here; equal turns are told by a 128-bit hash.
    turns = placed.select("conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                          (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                          F.xxhash64("role", "text").alias("_a"), F.xxhash64("text", F.length("role"), "role").alias("_b"))
    firsts = turns.groupBy("conv_id", "_a", "_b").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("_first"))
    fault = F.when(F.col("blank"), "b").when(F.col("_first").isNull(), "d").when(F.col("cut"), "t").otherwise(" ")
    marked = turns.join(firsts, ["conv_id", "place"], "left").select("conv_id", "place", "role", fault.alias("fault"))
    pieces = marked.groupBy("conv_id", F.expr(f"(place - 1) div {block_turns}").alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "fault"))).alias("_turns"),
        *[F.count_if(F.col("fault") == letter).alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    ).withColumns({"roles": F.array_join("_turns.role", ""), "faults": F.array_join("_turns.fault", "")})
    return pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "roles", "faults"))).alias("_pieces"), *[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")]
    ).select("conv_id", F.array_join("_pieces.roles", "").alias("roles"), F.array_join("_pieces.faults", "").alias("faults"), "blank", "duplicate", "truncated")


def with_plans(letters: DataFrame) -> DataFrame:
    """Add ``illegal``, ``cost`` and ``audit`` to conversations given as letters."""
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])

    @F.arrow_udf("illegal bigint, cost bigint, audit string")
    def planned(roles: pa.Array, faults: pa.Array) -> pa.Array:
        rows = []
        for own, fault in zip(roles.to_pylist(), faults.to_pylist()):
            cost, edits = plan(own, fault)
            rows.append({"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(own, own[1:])), "cost": cost, "audit": edits})
        return pa.array(rows, kind)

    return letters.withColumn("_plan", planned("roles", "faults")).select("*", "_plan.*").drop("_plan", "faults")


def outlines(plans: DataFrame) -> DataFrame:
    """One row for each turn after the edits: ``conv_id``, ``place``, ``source`` and ``new_role``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (roles, edits) in enumerate(zip(batch.column("roles").to_pylist(), batch.column("audit").to_pylist())):
                turns = list(outline(roles, edits))
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(batch.column("conv_id")[i], len(turns)), pa.array(range(1, len(turns) + 1), pa.int64()),
                    pa.array([s for s, _ in turns], pa.int64()), pa.array([r for _, r in turns], pa.string())], ["conv_id", "place", "source", "new_role"])

    return plans.select("conv_id", "roles", "audit").mapInArrow(run, T.StructType([
        plans.schema["conv_id"], *[T.StructField(n, T.LongType()) for n in ("place", "source")], T.StructField("new_role", T.StringType())]))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> Repairs:
    """Faults and cheapest repair of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Keeping a turn is free, giving it the role user or assistant costs 1, deleting it 2, inserting an
    empty turn 5, and leaving one that is cut off 5 more. Blank turns and repeats of an earlier role
    and text have to go. ``audit`` has a letter for each edit: K, R, D, I. ``gaps`` counts the turn
    numbers missing between the first and the last, and ``illegal`` the neighbours whose roles do not
    follow each other. See ``place_turns`` for the order and for NULLs. ``conversations`` may list more
    ``conv_id``, without turns: their numbers are 0 and their ``audit`` is empty.
    """
    placed = stored(place_turns(turns, block_turns))
    plans = stored(with_plans(letters(placed, block_turns)))
    gaps = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    report = gaps.join(plans.drop("roles"), "conv_id")
    if conversations is not None:
        report = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(report, "conv_id", "full")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    edited = outlines(plans)
    kept = edited.where("source IS NOT NULL").join(
        placed.select("conv_id", F.col("place").alias("source"), "role", "text"), ["conv_id", "source"])
    added = edited.where("source IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repairs(
        report.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit")),
        kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(added))


def describe_repairs(repairs: Repairs) -> DataFrame:
    """The report with ``repaired_sha256``, a digest of the repaired turns as lines ``role:text``."""
    lines = repairs.turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = digests_in_order(lines, "conv_id", "place", "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return repairs.report.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
