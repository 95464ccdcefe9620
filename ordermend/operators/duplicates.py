"""Exact-repeat detection and first-row-per-key selection.

Rows are copies of each other when they agree byte for byte on a set of key columns, with NULL
equal to NULL. Each copy gets its 1-based rank by an order column (``src_row``), so the first
copy keeps rank 1 and every later copy can be rejected.

At scale a single group of copies can be very large (a feed that repeats one line millions of
times). ``number_copies`` therefore never puts a whole group into one task: it ranks rows
inside fixed-size ranges of the order column and adds, for the few groups that span several
ranges, the sizes of their earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import rules
from ordermend.operators.few_matches import with_marks

DEFAULT_BUCKET_ROWS = 1 << 20

# A row's key columns in two independent 64-bit hashes.
ROW_HASHES = ("_row_h1", "_row_h2")


def with_row_hashes(df: DataFrame, keys: Sequence[str] = rules.EXPORT_COLUMNS) -> DataFrame:
    """Add ``ROW_HASHES``, equal for rows that agree on ``keys``. ``xxhash64`` skips NULLs, so the
    hashes also take in which keys are NULL; a value that moved into a neighbouring column makes
    another row."""
    hashed = [*keys, *[F.col(k).isNull() for k in keys]]
    return df.withColumns({ROW_HASHES[0]: F.xxhash64(*hashed), ROW_HASHES[1]: F.xxhash64(F.lit(1), *hashed)})


def repeated_rows(hashed: DataFrame, order_col: str = "src_row") -> DataFrame:
    """The hashes that several rows share, with the lowest ``order_col`` among them (``_first``).
    Only hashes move, and the result is small unless most rows are repeated."""
    return hashed.groupBy(*ROW_HASHES).agg(F.min(order_col).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")


def maybe_repeated(hashed: DataFrame) -> DataFrame:
    """The rows that may have an equal: each shares 40 bits of its first hash with another row, or a mark
    with such a row. Every repeated row is among them. Finding them moves only these bits, but reads
    ``hashed`` twice."""
    bits = F.shiftrightunsigned(ROW_HASHES[0], 24)
    shared = hashed.groupBy(bits.alias("_shared")).count().where("count > 1")
    return with_marks(hashed, bits, shared, F.col("_shared")).where("_marked").drop("_marked")


def mark_copies(hashed: DataFrame, repeated: DataFrame, order_col: str = "src_row", out: str = "is_copy") -> DataFrame:
    """Add ``out``: whether an equal row with a lower ``order_col`` exists. ``repeated`` comes from
    ``repeated_rows``. While it is small, Spark sends it to the rows, and these stay where they are."""
    later = F.coalesce(F.col(order_col) > F.col("_first"), F.lit(False))
    return hashed.join(repeated, list(ROW_HASHES), "left").withColumn(out, later).drop(*ROW_HASHES, "_first")


def without_copies(hashed: DataFrame, repeated: DataFrame, order_col: str = "src_row") -> DataFrame:
    """The rows that ``mark_copies`` does not mark. Rows that have no equal stay where they are."""
    first_hash = F.col(ROW_HASHES[0])
    rows = with_marks(hashed, first_hash, repeated, first_hash)
    firsts = mark_copies(rows.where("_marked"), repeated, order_col).where("NOT is_copy").drop("is_copy")
    return firsts.unionByName(rows.where("NOT _marked").drop(*ROW_HASHES)).drop("_marked")


def number_copies(df: DataFrame, keys: Sequence[str] = rules.EXPORT_COLUMNS,
                  order_col: str = "src_row", out: str = "copy_no",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the 1-based rank of each row among the rows equal to it on ``keys``.

    ``order_col`` must be unique and not NULL. Ranks are exact for any group size:

    1. rows are split into buckets of ``bucket_rows`` consecutive ``order_col`` values, and
       ranked within (keys, bucket), so a task never holds more than ``bucket_rows`` rows of a
       group. This is the only time that whole rows move;
    2. a second, narrow read counts the rows of each (keys, bucket) and adds up the counts of
       a group's earlier buckets. Only groups that span buckets have such an offset, so the
       table of offsets is empty for typical data;
    3. the offsets are added to the ranks in a join on the columns that the rows already lie
       by.

    Keys are compared by their hashes (``with_row_hashes``).
    """
    group, bucket = ROW_HASHES, "_copy_bucket"
    keyed = with_row_hashes(df, keys).withColumn(bucket, F.call_function("div", F.col(order_col), F.lit(bucket_rows)))
    ranked = keyed.withColumn(
        "_copy_local", F.row_number().over(Window.partitionBy(*group, bucket).orderBy(order_col)))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_copy_offset", F.sum("_n").over(earlier))
        .where(F.col("_copy_offset").isNotNull()).drop("_n")
    )
    return ranked.join(offsets, [*group, bucket], "left").withColumn(
        out, (F.col("_copy_local") + F.coalesce(F.col("_copy_offset"), F.lit(0))).cast("int")
    ).drop(*group, bucket, "_copy_local", "_copy_offset")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (ascending, NULLs first).

    Written as ``row_number() == 1`` so that Spark plans a partial per-partition top-1 before
    the shuffle; a hot key is reduced on the map side instead of in one task.
    """
    w = Window.partitionBy(*keys).orderBy(
        *[(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order_by]
    )
    return df.withColumn("_first_rank", F.row_number().over(w)).where(F.col("_first_rank") == 1).drop("_first_rank")


def drop_exact_duplicates(raw: DataFrame, keys: Sequence[str] = rules.EXPORT_COLUMNS,
                          order_col: str = "src_row") -> DataFrame:
    """Keep the first copy (lowest ``order_col``) of every group of exactly equal rows. Only rows that
    may have an equal are sorted; all others stay where they are."""
    hashed, first_hash = with_row_hashes(raw, keys), F.col(ROW_HASHES[0])
    rows = with_marks(hashed, first_hash, materialize(repeated_rows(hashed, order_col)), first_hash)
    several = first_per_key(rows.where("_marked").select(*raw.columns), keys, [order_col])
    return several.unionByName(rows.where("NOT _marked").select(*raw.columns))


def mark_duplicates(raw: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """(src_row, copy_no) for every raw export row."""
    # Hashed beforehand, so that no text moves.
    keys = {f"_key{i}": F.col(h) for i, h in enumerate(ROW_HASHES)}
    narrow = with_row_hashes(raw).select("src_row", *[c.alias(name) for name, c in keys.items()])
    return number_copies(narrow, list(keys), bucket_rows=bucket_rows).select("src_row", "copy_no")
