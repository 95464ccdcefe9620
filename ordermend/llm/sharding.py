"""Assigning documents to shards by jump consistent hashing.

A document's shard depends on its id and the number of shards alone. The hash draws a sequence
of pseudo-random jumps from the id; the last jump that lands below the number of shards is the
shard. Growing from n to n + 1 shards therefore moves about 1 / (n + 1) of the rows, all of
them into the new shard, and no table of ring positions is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored

# Rows that one task numbers at a time within a shard.
BLOCK_ROWS = 100_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of ``key``.

    From shard b the next jump goes to floor((b + 1) / u), with u drawn uniformly from (0, 1]
    by hashing the key and b. A jump of at least ``shards`` isn't taken. Each jump moves
    ahead, so ``shards`` steps are enough for every key.
    """
    def step(at: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + F.lit(1)) / F.lit(float(1 << 53))
        target = F.floor((at + 1) / u)
        return F.when(target < shards, target.cast("int")).otherwise(at)

    return F.aggregate(F.sequence(F.lit(2), F.lit(max(2, shards))), F.lit(0), step) if shards > 1 else F.lit(0)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a shard and give it a place there.

    Returns the id, ``size`` (bytes of the text in UTF-8 plus one; NULL has none),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... within the shard, without gaps) and
    ``grown_shard``, the shard if there were one more. Rows that share an id share a shard. A
    NULL id is a key like any other. An empty table gives no rows; other columns are ignored.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(data).cast("bigint") + 1).alias("size"),
        F.crc32(data).alias("text_crc32")))
    # Blocks split a shard into pieces that one task can number; a window over a whole shard
    # would put a sixteenth of the corpus into one task.
    blocks = rows.count() // (shards * BLOCK_ROWS) + 1
    placed = rows.withColumns({
        "shard": jump_shard(F.col("_id"), shards), "grown_shard": jump_shard(F.col("_id"), shards + 1),
        "_block": F.pmod(F.xxhash64(F.lit("block"), "_id"), F.lit(blocks))})
    within = Window.partitionBy("shard", "_block").orderBy("_id", "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        "shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_place", F.row_number().over(within) - 1).join(starts, ["shard", "_block"]).select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("_start") + F.col("_place")).alias("slot"), "grown_shard")
