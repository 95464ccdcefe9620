"""Exact deduplication against a persistent digest index.

The index is a Parquet table of one row per distinct text, bucketed and sorted by the text's
SHA-256 digest. A new batch is reduced to one row per digest, anti-joined with the index in a
sort-merge join that reads the index's buckets as they lie, and the digests left over are
appended. Texts count as equal when they agree after all white space is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored, shared_folder
from ordermend.llm.common import SPACES, attach


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text without its white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, "").cast("binary"), 256)


class DigestIndex:
    """Digests of all texts accepted so far, with the id of the document that holds each.

    ``location`` is a folder that all executors reach. Opening a folder that already holds an
    index continues it, in any session; ``buckets`` must then be the number it was made with.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest STRING, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, firsts: DataFrame) -> None:
        """Add the rows of ``firsts`` (digest, keep_id) whose digest the index lacks.

        Running a batch again adds nothing, so a job that failed after this step can restart.
        """
        fresh = firsts.select("digest", "keep_id").join(self.table().hint("merge"), "digest", "left_anti")
        # Stored first: a table can't be read and appended to in one statement.
        fresh = stored(fresh).repartition(self.buckets, "digest")
        fresh.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add the new texts to ``index``.

    Returns the id, ``keep_id`` (the document that holds the text), ``group_size`` (rows of
    this batch with the text), ``kept`` and ``text_sha256``. Of equal texts within a batch the
    longest original in code points stays, then the smallest id; a text that the index already
    knows stays with its earlier document. NULL texts equal empty ones and texts of only white
    space. Rows repeated under one id share one decision. An empty table gives no rows. Other
    columns are ignored.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_length")))
    groups = stored(rows.groupBy("digest").agg(
        F.min_by("_id", F.struct(-F.col("_length"), F.col("_id"))).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")))
    index.append_new(groups)
    holders = stored(groups.drop("keep_id").join(index.table().hint("merge"), "digest"))
    return attach(rows, holders, "digest", "group_size", rows.count()).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def new_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in the session's shared folder, for one run over a whole table."""
    spark = docs.sparkSession
    return DigestIndex(spark, shared_folder(spark), id_type=docs.schema[id_col].dataType.simpleString())
