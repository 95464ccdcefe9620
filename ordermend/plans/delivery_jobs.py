"""Jobs over delivered CSV export files (the ``export_text`` table: one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.operators import audit as A
from ordermend.operators import cleanup as CL
from ordermend.operators import diagnostics as D
from ordermend.operators import reports as R
from ordermend.execution import materialize
from ordermend.plans.cleanup_jobs import lazy_cleanup, run_cleanup, run_cleanup_job
from ordermend.plans.report_jobs import publish
from ordermend.plans.runtime import read_master, read_raw, read_table
from ordermend.sources import export_files as X
from ordermend.sources.run_comparison import compare_runs
from ordermend.sources.store import TableStore

RAW_TABLE = "export_raw"
QUARANTINE_TABLE = "export_quarantine"


def _loaded(spark: SparkSession, data_dir: str) -> X.LoadedFiles:
    return X.load_export_files(read_table(spark, data_dir, "export_text"))


def load_and_store(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> tuple[TableStore, str]:
    """Parse the delivered files and publish the raw table and the quarantine as one run."""
    store = store or TableStore(spark)
    loaded = _loaded(spark, data_dir)
    run_id = store.new_run()
    store.write(run_id, RAW_TABLE, loaded.raw)
    store.write(run_id, QUARANTINE_TABLE, loaded.quarantine)
    store.commit(run_id, [RAW_TABLE, QUARANTINE_TABLE])
    return store, run_id


def load_export_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stored raw export parsed from the delivered files."""
    store, run_id = load_and_store(spark, data_dir, store)
    return store.read(RAW_TABLE, run_id)


def quarantine_export_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stored quarantine: malformed records with file, first line, text and reason."""
    store, run_id = load_and_store(spark, data_dir, store)
    return store.read(QUARANTINE_TABLE, run_id)


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, blanks, rows loaded, quarantined, CR and BOM."""
    return X.export_file_profile(_loaded(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line numbered 1..n by file name, then line number."""
    return X.assign_row_ids(read_table(spark, data_dir, "export_text"))


def audit_export_files(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The fifteen audit checks over the rows loaded from the delivered files."""
    return A.audit_report(_loaded(spark, data_dir).raw, read_master(spark, data_dir), as_of)


def cleanup_export_files(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Whole delivery job: load and quarantine, clean, publish, and summarize."""
    store, load_run = load_and_store(spark, data_dir, store)
    raw = store.read(RAW_TABLE, load_run)
    run = run_cleanup(raw, read_master(spark, data_dir), as_of, store)
    summary = CL.cleanup_summary(raw, run.table("sales_lines"), run.table("rejects"), run.table("change_log"))
    quarantined = store.read(QUARANTINE_TABLE, load_run).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("quarantined records").alias("metric"), "value")
    return summary.unionByName(quarantined)


def quarantine_by_reason_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per delivered file and reason."""
    return D.quarantine_by_reason_file(_loaded(spark, data_dir).quarantine)


def merge_delivery(spark: SparkSession, data_dir: str, as_of: str | None = None,
                   store: TableStore | None = None, clean_before: DataFrame | None = None) -> DataFrame:
    """Add the delivered files to the export, clean both together, publish the result and the
    monthly KPIs, and return how each month changed. The input tables stay as they are.

    ``clean_before`` may hold the clean lines of the export alone, which are computed otherwise."""
    store, load_run = load_and_store(spark, data_dir, store)
    raw = read_raw(spark, data_dir)
    last = raw.agg(F.max("src_row")).first()[0] or 0
    delivered = store.read(RAW_TABLE, load_run).withColumn("src_row", F.col("src_row") + last)
    run = run_cleanup(raw.unionByName(delivered), read_master(spark, data_dir), as_of, store)
    if clean_before is None:
        clean_before = lazy_cleanup(spark, data_dir, as_of).clean
    before = R.monthly_kpis(R.valid_sales(clean_before))
    after = publish(materialize(R.monthly_kpis(R.valid_sales(run.table("sales_lines")))), "monthly_kpis")
    return R.monthly_changes(before, after)


def compare_cleanup_runs(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """What a delivery changes in the clean lines: the export is cleaned alone, then together with the
    delivered files, and the two stored runs are compared cell by cell."""
    store = store or TableStore(spark)
    before = run_cleanup_job(spark, data_dir, as_of, store)
    merge_delivery(spark, data_dir, as_of, store, before.table("sales_lines"))
    return compare_runs(store, "sales_lines", before.run_id, store.latest_run("sales_lines"))
