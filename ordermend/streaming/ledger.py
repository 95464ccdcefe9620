"""Exactly-once bookkeeping for ``foreachBatch`` jobs.

Structured Streaming replays a micro-batch with the same id and the same rows after a failure.
Each batch's outputs are written under a fresh directory and then recorded in a manifest
keyed by the batch id; a batch whose id is already recorded is skipped, and readers only see
recorded directories. A crash between the data write and the manifest leaves an unreferenced
directory and nothing else, so no file ever has to be deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordermend.execution import write_rows


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.option("mergeSchema", True).parquet(f"{self.root}/_batches")
        except AnalysisException:
            return None

    def committed(self, batch_id: int) -> bool:
        e = self._entries()
        return bool(e is not None and e.where(F.col("batch_id") == batch_id).limit(1).count())

    def path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch={batch_id:012d}-{attempt}"

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:12]

    def write(self, name: str, batch_id: int, attempt: str, df: DataFrame) -> None:
        write_rows(df, self.path(name, batch_id, attempt))

    def write_buckets(self, name: str, batch_id: int, attempt: str, df: DataFrame, bucket_col: str) -> dict[int, int]:
        """Write ``df`` split by ``bucket_col`` (kept in the files too); return rows per bucket."""
        path = self.path(name, batch_id, attempt)
        df.withColumn("_bucket", F.col(bucket_col)).write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        # Counted in the files, so that the rows are computed once.
        written = self.spark.read.schema(f"{bucket_col} int").parquet(path)
        return {r[bucket_col]: r["n"] for r in written.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("n")).collect()}

    def commit(self, batch_id: int, attempt: str, tables: list[str], info: dict[str, int] | None = None,
               buckets: dict[str, dict[int, int]] | None = None) -> None:
        """Record the batch as done. ``buckets`` lists, per bucketed table, the buckets this
        batch wrote and their row counts (0 records that a bucket became empty)."""
        rows = [(batch_id, attempt, t, None, None) for t in tables]
        for t, per_bucket in (buckets or {}).items():
            rows += [(batch_id, attempt, t, int(b), int(n)) for b, n in per_bucket.items()]
        df = self.spark.createDataFrame(
            rows, "batch_id long, attempt string, table_name string, bucket int, bucket_rows long")
        for k, v in (info or {}).items():
            df = df.withColumn(k, F.lit(v).cast("bigint"))
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_batches/batch={batch_id:012d}-{attempt}")

    def entries(self, table: str) -> list:
        e = self._entries()
        if e is None:
            return []
        return e.where(F.col("table_name") == table).orderBy("batch_id").collect()

    def last(self, table: str):
        rows = self.entries(table)
        return rows[-1] if rows else None

    def read_all(self, table: str, schema: str, also: tuple[int, str] | None = None) -> DataFrame:
        """The union of every committed batch's output of ``table``, and of that of the batch and attempt
        ``also``, which is not committed yet."""
        paths = [self.path(table, r["batch_id"], r["attempt"]) for r in self.entries(table)]
        if also:
            paths.append(self.path(table, *also))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _bucket_paths(self, table: str, buckets: list[int] | None, latest: bool) -> list[str]:
        e = self._entries()
        if e is None:
            return []
        e = e.where((F.col("table_name") == F.lit(table)) & F.col("bucket").isNotNull())
        if buckets is not None:
            e = e.where(F.col("bucket").isin(*buckets))
        if latest:
            # The newest version of each bucket, chosen by Spark: one row per bucket returns.
            newest = e.groupBy("bucket").agg(
                F.max_by(F.struct("batch_id", "attempt", "bucket_rows"), "batch_id").alias("v"))
            e = newest.select("bucket", "v.batch_id", "v.attempt", "v.bucket_rows")
        rows = e.select("batch_id", "attempt", "bucket", "bucket_rows").collect()
        return [f"{self.path(table, r['batch_id'], r['attempt'])}/_bucket={r['bucket']}" for r in rows
                if r["bucket_rows"]]

    def read_buckets(self, table: str, schema: str, buckets: list[int] | None = None,
                     latest: bool = True) -> DataFrame:
        """Rows of a bucketed table: the newest committed version of each bucket (or, with
        ``latest=False``, every committed batch's rows), optionally only for ``buckets``."""
        paths = self._bucket_paths(table, buckets, latest)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_written(self, table: str, batch_id: int, attempt: str, counts: dict[int, int],
                     schema: str) -> DataFrame:
        """The buckets just written by a batch that is not committed yet."""
        paths = [f"{self.path(table, batch_id, attempt)}/_bucket={b}" for b, n in sorted(counts.items()) if n]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_last(self, table: str, schema: str) -> DataFrame:
        """The output of ``table`` written by the latest committed batch."""
        r = self.last(table)
        if r is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, r["batch_id"], r["attempt"]))
