"""A versioned store for the tables a job writes.

Every job run writes its tables under a fresh run id (``<root>/<table>/run=<id>``) and, only
after all of them are complete, records a small manifest under ``<root>/_runs``. Readers take
the tables of the latest committed run. This gives the three cleanup outputs an all-or-nothing
publication that plain Parquet lacks: a run that fails half way is never seen, a rerun
replaces the previous result for every reader, and no file of an earlier run is ever deleted
or rewritten in place (old runs can be expired by the storage's own retention rules).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordermend.execution import write_rows

OUTPUT_DIR_CONF = "spark.ordermend.outputDir"


def default_root(spark: SparkSession) -> str:
    """The output root: the ``spark.ordermend.outputDir`` setting, else a folder in the
    session's warehouse directory."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ordermend"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def new_run(self) -> str:
        """A run id that sorts after every earlier one."""
        now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def write(self, run_id: str, name: str, df: DataFrame) -> None:
        write_rows(df, self.path(name, run_id))

    def commit(self, run_id: str, tables: list[str]) -> dict[str, int]:
        """Record the run as complete once all ``tables`` are written; return their row counts."""
        counts = {t: self.read(t, run_id).count() for t in tables}
        rows = [(run_id, t, n) for t, n in counts.items()]
        manifest = self.spark.createDataFrame(rows, "run_id string, table_name string, rows bigint")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_runs/run={run_id}")
        return counts

    def publish(self, run_id: str, tables: list[str]) -> None:
        """Make ``tables`` readable by name in the session's catalog, with the rows of this run only."""
        for name in tables:
            path = self.path(name, run_id).replace("`", "``")
            self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")

    def latest_run(self, table: str) -> str | None:
        """The newest committed run that wrote ``table``."""
        try:
            runs = self.spark.read.parquet(f"{self.root}/_runs")
        except AnalysisException:
            return None
        row = runs.where(F.col("table_name") == F.lit(table)).agg(F.max("run_id").alias("r")).first()
        return row["r"] if row else None

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.latest_run(name)
        if run_id is None:
            raise FileNotFoundError(f"no committed run has written table {name!r} under {self.root}")
        return self.spark.read.parquet(self.path(name, run_id))

    def manifest(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_runs/run={run_id}").select("table_name", "rows")
