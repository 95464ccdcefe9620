"""Turns of conversations in order, also where one conversation holds a large part of all turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Turns of one conversation that one task puts in order at a time.
BLOCK_TURNS = 4096


def running(rows: DataFrame, block: str, order: list[Column], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running totals over each conversation's rows, and ``last``, which marks its last row.

    ``totals`` names the totals: an aggregate, ``sum`` or ``bit_xor``, and what it takes. ``block``
    is a column of numbers from 0 that never fall in the wanted order. It cuts long conversations
    into pieces for different tasks; only one row for each piece of these meets in one task.
    """
    own = {name: f"_{name}_part" for name in totals}
    rows_in = rows.withColumns({own[name]: value for name, (_, value) in totals.items()})
    piece = Window.partitionBy("conv_id", block).orderBy(*order)
    pieces = Window.partitionBy("conv_id").orderBy(block)

    def total(name: str, window=None) -> Column:
        found = getattr(F, totals[name][0])(own[name])
        return (found.over(window) if window else found).alias(own[name])

    long = rows_in.where(F.col(block) > 0).select("conv_id").distinct()
    sums = rows_in.join(long, "conv_id", "left_semi").groupBy("conv_id", block).agg(*map(total, totals))
    before = sums.select("conv_id", block, F.lead(F.lit(True), 1, False).over(pieces).alias("_more"), F.struct(
        *[total(name, pieces.rowsBetween(Window.unboundedPreceding, -1)) for name in totals]).alias("_before"))
    inside = rows_in.select(*rows.columns, F.lead(F.lit(False), 1, True).over(piece).alias("_end"), *[
        total(name, piece.rowsBetween(Window.unboundedPreceding, 0)) for name in totals])

    def whole(name: str) -> Column:
        earlier = F.coalesce(F.col("_before")[own[name]], F.lit(0))
        return F.col(own[name]) + earlier if totals[name][0] == "sum" else F.col(own[name]).bitwiseXOR(earlier)

    return inside.join(before, ["conv_id", block], "left").select(
        *rows.columns, *[whole(name).alias(name) for name in totals], (F.col("_end") & ~F.coalesce("_more", F.lit(False))).alias("last"))


def place_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``turn``, ``role``, ``text`` and ``last`` of every turn.

    A conversation's rows are ordered by ``turn``, NULL first, then by role and text. NULL roles
    and texts count as empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.greatest(F.lit(0), F.expr(f"turn div {block_turns}")).alias("_block"))
    return running(rows, "_block", [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], {"place": ("sum", F.lit(1))}).drop("_block")


def digests_in_order(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``, in lower-case hex, of its rows' texts in order, joined by ``separator``.

    SHA-256 has to read a key's texts one after another, so one task reads them; it holds one
    batch of rows at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = digest = kind = None

        def made(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [key, "sha256"])

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and name == at:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = name, hashlib.sha256()
                digest.update(part.encode("utf-8", "surrogatepass"))
            yield made(done)
        if digest is not None:
            yield made([(at, digest.hexdigest())])

    placed = rows.repartition(key).sortWithinPartitions(key, order).select(key, text)
    return placed.mapInArrow(run, T.StructType([rows.schema[key], T.StructField("sha256", T.StringType())]))
