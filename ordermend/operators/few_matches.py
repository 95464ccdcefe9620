"""Joins in which few rows have a match: the others stay where they are.

Tasks get a small table of bits in which the hash of each wanted key marks one. A row whose bit isn't
set has no match for certain, so only the others have to meet the wanted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for all keys together. Tasks get them in words of 64, without those that are empty, so at most half
# a million short rows. With more keys than bits more rows move, but none is lost.
MARK_BITS = 1 << 25


def _word(h: Column) -> Column:
    return F.pmod(F.shiftright(h, 6), F.lit(MARK_BITS // 64))


def _bit(h: Column) -> Column:
    return F.pmod(h, F.lit(64)).cast("int")


def with_marks(rows: DataFrame, h: Column, wanted: DataFrame, wanted_h: Column, out: str = "_marked") -> DataFrame:
    """Add ``out``: false only where the hash ``h`` of a row equals ``wanted_h`` of no row of ``wanted``."""
    bits = wanted.groupBy(_word(wanted_h).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(wanted_h))).alias("_bits"))
    marked = F.coalesce(F.getbit("_bits", _bit(h)) == 1, F.lit(False))
    return rows.withColumn("_at", _word(h)).join(F.broadcast(bits), F.col("_at") == F.col("_word"), "left").withColumn(
        out, marked).drop("_at", "_word", "_bits")
