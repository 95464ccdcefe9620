"""Which cells differ between two stored runs of one table, without reading all of both.

Each run gets a small table of digests, one for every range of row numbers. It is stored with the
first comparison and serves all later ones. Only ranges whose digests differ are read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.operators.duplicates import ROW_HASHES, with_row_hashes
from ordermend.operators.few_matches import with_marks
from ordermend.sources.store import TableStore

RANGE_ROWS = 1 << 12

# Changed ranges are read as at most this many stretches, by which Spark skips files and row groups.
STRETCHES = 64


def _range_of(key: str) -> Column:
    return F.call_function("div", F.col(key), F.lit(RANGE_ROWS))


def range_digests(df: DataFrame, key: str) -> DataFrame:
    """``range`` and ``digest`` of all rows in it, in any order."""
    digest = F.struct(*[F.bit_xor(h).alias(h) for h in ROW_HASHES], F.count("*").alias("rows"))
    return with_row_hashes(df, df.columns).groupBy(_range_of(key).alias("range")).agg(digest.alias("digest"))


def stored_digests(store: TableStore, table: str, run_id: str, key: str) -> DataFrame:
    name = f"{table}_digests_{run_id}"
    if store.latest_run(name) is None:
        digest_run = store.new_run()
        store.write(digest_run, name, range_digests(store.read(table, run_id), key))
        store.commit(digest_run, [name])
    return store.read(name)


def changed_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ``range`` of every digest that only one side has."""
    return old.withColumnRenamed("digest", "_old").join(new, "range", "full_outer").where(
        ~F.col("_old").eqNullSafe(F.col("digest"))).select("range")


def _stretches(ranges: DataFrame, key: str) -> Column:
    """Whether a row lies in one of a few stretches that cover all ``ranges``."""
    low, high = ranges.agg(F.min("range"), F.max("range")).first()
    if low is None:
        return F.lit(False)
    part = F.floor((F.col("range") - low) * STRETCHES / (high - low + 1))
    ends = ranges.groupBy(part).agg(F.min("range").alias("first"), F.max("range").alias("last")).collect()
    # Division rounds towards zero, so the range 0 also holds the negative numbers next to it.
    return reduce(Column.__or__, [F.col(key).between(
        r["first"] * RANGE_ROWS - (RANGE_ROWS - 1) * (r["first"] <= 0), r["last"] * RANGE_ROWS + (RANGE_ROWS - 1) * (r["last"] >= 0)) for r in ends])


def compare_runs(store: TableStore, table: str, old_run: str, new_run: str, key: str = "src_row") -> DataFrame:
    """Every difference between two runs of ``table``, whose rows ``key`` numbers.

    Returns ``key``, ``change`` ('changed', 'added' or 'removed'), ``column_name``, ``old_value`` and
    ``new_value`` as text. An added or removed row has one entry, without column and values. Both runs
    must have the same columns.
    """
    ranges = materialize(changed_ranges(*[stored_digests(store, table, run, key) for run in (old_run, new_run)]))
    within = _stretches(ranges, key)

    def rows(run_id: str) -> DataFrame:
        df = store.read(table, run_id).where(within)
        texts = [F.col(c).cast("string").alias(c) for c in df.columns if c != key]
        return df.join(ranges, _range_of(key) == F.col("range"), "left_semi").select(key, *texts)

    old, new = rows(old_run), rows(new_run)
    names = [c for c in old.columns if c != key]

    # Rows first meet as hashes. Only those that changed meet again with their texts.
    def hashes(df: DataFrame, side: str) -> DataFrame:
        return with_row_hashes(df, names).select(key, F.struct(*ROW_HASHES).alias(side))

    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differing = materialize(hashes(old, "_old").join(hashes(new, "_new"), key, "full_outer").where(
        ~F.col("_old").eqNullSafe(F.col("_new"))).select(key, change.alias("change")))
    changed = differing.where("change = 'changed'").select(F.xxhash64(key).alias("_changed"))

    def texts(df: DataFrame, side: str) -> DataFrame:
        return with_marks(df, F.xxhash64(key), changed, F.col("_changed")).where("_marked").select(key, F.struct(*names).alias(side))

    cells = F.filter(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value"))
                               for c in names]), lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    within_rows = texts(old, "_old").join(texts(new, "_new"), key).select(key, F.lit("changed").alias("change"), F.inline(cells))
    nothing = [F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")]
    return within_rows.unionByName(differing.where("change <> 'changed'").select(key, "change", *nothing))
