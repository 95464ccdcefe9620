"""Gap-free numbering of rows in a global order, without sorting all rows in one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a single task.
Instead, rows are numbered inside ordered buckets (for example a file and a range of its line
numbers), and each bucket gets an offset: the number of rows in all earlier buckets. The
bucket table is small compared with the data; its prefix sums are computed in range-ordered
blocks, and only one total per block ever meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermend.execution import materialize


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_offsets(counts: DataFrame, bucket_cols: Sequence[str], count_col: str = "_n",
                   blocks: int | None = None) -> DataFrame:
    """Add ``_offset``: the sum of ``count_col`` over all buckets ordered before each bucket.

    ``counts`` holds one row per bucket. It is range-partitioned into ``blocks`` ordered
    blocks and materialized once, so the block each bucket falls into is fixed; prefix sums
    are taken within blocks and the (tiny) table of block totals supplies the rest.
    """
    spark = counts.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        counts.repartitionByRange(blocks, *bucket_cols).withColumn("_block", F.spark_partition_id())
    )
    within = Window.partitionBy("_block").orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum(count_col).over(within), F.lit(0)))
    totals = ranged.groupBy("_block").agg(F.sum(count_col).alias("_block_rows"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = totals.select("_block", F.coalesce(F.sum("_block_rows").over(earlier_blocks), F.lit(0))
                                .alias("_block_start"))
    # One row per block: its size is bounded by the block count, so it is safe to broadcast.
    return local.join(F.broadcast(block_start), "_block").select(
        *bucket_cols, count_col, (F.col("_block_start") + F.col("_before")).alias("_offset"))


def number_in_order(df: DataFrame, order_cols: Sequence[Column | str], bucket_exprs: dict[str, Column],
                    out: str, late: dict[str, Column] | None = None) -> DataFrame:
    """Add ``out``: 1-based, gap-free row numbers in ``order_cols`` order.

    ``bucket_exprs`` name the columns that split rows into ordered buckets; ordering by them
    and then by ``order_cols`` must equal ordering by ``order_cols`` alone (for example the
    file name and ``line_no div 65536`` for rows ordered by file name and line number).
    ``order_cols`` must be unique and the bucket columns never NULL. The result does not
    depend on partitioning. The columns ``late`` are added once the rows lie in their buckets, so
    that ``order_cols`` can name what need not be shuffled.
    """
    names = list(bucket_exprs)
    keyed = df.withColumns(bucket_exprs)
    dealt = keyed.repartition(*names).withColumns(late) if late else keyed
    local = dealt.withColumn("_local", F.row_number().over(Window.partitionBy(*names).orderBy(*map(_c, order_cols))))
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = bucket_offsets(counts, names).select(*names, "_offset")
    # Joining on the window's own partition columns keeps the rows where the window left them.
    return local.join(offsets, names).withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_local", "_offset", *names)
