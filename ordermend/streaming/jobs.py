"""Structured Streaming versions of the audit, file loading, cleanup and monthly KPI jobs.

Each job reads a streaming DataFrame, keeps its progress in a Spark checkpoint folder and its
results in a ``BatchLedger``, so it can be stopped and restarted at any point without losing
or repeating work. After the whole input has arrived the results equal the batch jobs'.

* Audit: each micro-batch adds its flagged rows to a stored table and writes a new report of all
  rows so far. Copies are found in a stored index of row hashes, which no row leaves, so a copy is
  recognized however late it comes. Input must arrive in the order of ``src_row``.
* File loading: whole files per micro-batch; kept rows are numbered after those already
  loaded, so a file never straddles two ``src_row`` ranges.
* Cleanup and monthly KPIs: each micro-batch is appended to the accumulated raw rows and only
  the orders it touches are recomputed. Copies of a row always share its order id and e-mail
  votes are per order, so recomputing those orders is exact; a later line can thereby supply
  or withdraw an earlier line's recovered e-mail. Outputs only grow: a list of revised rows tells
  which earlier results no longer hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermend.execution import materialize
from ordermend.functions import rules
from ordermend.operators import audit as A
from ordermend.operators import cleanup as CL
from ordermend.operators import reports as R
from ordermend.operators.duplicates import ROW_HASHES, mark_copies
from ordermend.operators.few_matches import with_marks
from ordermend.sources import export_files as X
from ordermend.sources.master import ProductMaster
from ordermend.sources.row_index import RowIndex
from ordermend.streaming.ledger import BatchLedger

RAW_DDL = "src_row bigint, " + ", ".join(f"{c} string" for c in rules.EXPORT_COLUMNS)
CLEAN_DDL = ("src_row bigint, order_id string, ordered_at timestamp_ntz, status string, customer_email string, "
             "customer_name string, country string, city string, sku string, product_name string, "
             "category string, quantity int, unit_price decimal(10,2), line_total decimal(12,2)")
REJECTS_DDL = "src_row bigint, reason string"
LOG_DDL = "src_row bigint, column_name string, old_value string, new_value string, rule string"
QUARANTINE_DDL = "file_name string, line_no bigint, line string, reason string"
MONTHLY_DDL = ("month date, revenue decimal(22,2), orders bigint, units bigint, customers bigint, "
               "avg_order_value decimal(22,2), mom_growth_pct decimal(22,1)")


# ----------------------------------------------------------------------------- audit

REPORT_DDL = "check_no int, check_name string, rows_affected bigint, pct_of_rows decimal(5,2)"
FLAGGED_DDL = "src_row bigint, check_no int"
INDEX_BUCKETS = 64
# Every so many micro-batches the index is written anew, which joins the files added since.
BATCHES_PER_INDEX = 64


def start_stream_audit(raw_stream: DataFrame, master: ProductMaster, state_dir: str, as_of: str | None = None,
                       trigger: dict | None = None, buckets: int = INDEX_BUCKETS,
                       batches_per_index: int = BATCHES_PER_INDEX) -> StreamingQuery:
    """Start the streaming query that keeps the audit counts and the rows behind them current.

    ``state_dir`` holds its checkpoint and results; restarting with the same folder resumes
    where it stopped. A row's flags are final once its micro-batch is done.
    """
    spark = raw_stream.sparkSession
    ledger = BatchLedger(spark, f"{state_dir}/results")

    def audit(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        attempt, tables = ledger.new_attempt(), ["flagged", "report"]
        last = ledger.last("index")
        index = RowIndex(spark, ledger.path("index", last["batch_id"], last["attempt"]) if last else
                         ledger.path("index", batch_id, attempt), buckets)
        rows = materialize(A.row_flags(batch, master, as_of))
        seen = materialize(index.first_seen(rows))
        repeated = seen.where("repeated").select(*ROW_HASHES, "_first")
        ledger.write("flagged", batch_id, attempt, A.flagged_rows(mark_copies(rows, repeated)))

        # A batch that is repeated after a failure finds its own rows in the index, at their own src_row.
        new = seen.where("NOT known")
        if last and batch_id - last["batch_id"] >= batches_per_index:
            known, index = index.table(), RowIndex(spark, ledger.path("index", batch_id, attempt), buckets)
            new = new.select(*ROW_HASHES, "_first").unionByName(known)
            last = None
        index.add(new)
        if not last:
            tables.append("index")

        flagged = spark.read.schema(FLAGGED_DDL).parquet(ledger.path("flagged", batch_id, attempt))
        counts = (flagged.groupBy("check_no").agg(F.count("*").alias("rows_affected"))
                  .unionByName(rows.agg(F.lit(1).alias("check_no"), F.count("*").alias("rows_affected")))
                  .unionByName(ledger.read_last("report", REPORT_DDL).select("check_no", "rows_affected")))
        total = counts.agg(*[F.coalesce(F.sum(F.when(F.col("check_no") == c.number, F.col("rows_affected"))), F.lit(0)).alias(f"c{c.number}")
                             for c in A.audit_checks()])
        ledger.write("report", batch_id, attempt, A.as_report(total))
        ledger.commit(batch_id, attempt, tables)

    return (raw_stream.writeStream.foreachBatch(audit).option("checkpointLocation", f"{state_dir}/checkpoints/audit")
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_audit_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fifteen audit rows over everything that has arrived."""
    return BatchLedger(spark, f"{state_dir}/results").read_last("report", REPORT_DDL)


def stream_flagged_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """(src_row, check_no) for every row that has arrived and every check that counts it."""
    return BatchLedger(spark, f"{state_dir}/results").read_all("flagged", FLAGGED_DDL)


# ----------------------------------------------------------------------------- file loading

def start_stream_load_files(text_stream: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading delivered files as they arrive; each micro-batch holds whole files."""
    spark = text_stream.sparkSession
    ledger = BatchLedger(spark, f"{state_dir}/results")

    def load(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        last = ledger.last("raw")
        loaded_before = last["rows_total"] if last is not None else 0
        loaded = X.load_export_files(batch, first_src_row=loaded_before + 1)
        raw = materialize(loaded.raw)
        attempt = ledger.new_attempt()
        ledger.write("raw", batch_id, attempt, raw)
        ledger.write("quarantine", batch_id, attempt, loaded.quarantine)
        ledger.commit(batch_id, attempt, ["raw", "quarantine"], {"rows_total": loaded_before + raw.count()})

    return (text_stream.writeStream.foreachBatch(load)
            .option("checkpointLocation", f"{state_dir}/checkpoints/load").trigger(**(trigger or {"availableNow": True}))
            .start())


def stream_loaded_raw(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchLedger(spark, f"{state_dir}/results").read_all("raw", RAW_DDL)


def stream_loaded_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchLedger(spark, f"{state_dir}/results").read_all("quarantine", QUARANTINE_DDL)


# ----------------------------------------------------------------------------- cleanup

OUTPUT_DDL = {"clean": CLEAN_DDL, "rejects": REJECTS_DDL, "log": LOG_DDL}


def _affected(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The ``rows`` of ``orders``. Most others stay where they are."""
    o = orders.select(F.col("order_id").alias("_a_order"))
    key = lambda c: F.xxhash64(c, F.col(c).isNull())
    near = with_marks(rows, key("order_id"), o, key("_a_order")).where("_marked").drop("_marked")
    return near.join(o, F.col("order_id").eqNullSafe(F.col("_a_order")), "left_semi")


def _current(rows: DataFrame, revised: DataFrame) -> DataFrame:
    """``rows`` without those of an earlier micro-batch than the last that revised their ``src_row``. Most
    rows were never revised and stay where they are."""
    last = revised.groupBy("src_row").agg(F.max("_batch").alias("_last"))
    marked = with_marks(rows, F.xxhash64("src_row"), revised, F.xxhash64("src_row"))
    old = marked.where("_marked").join(last, "src_row", "left").where("_last IS NULL OR _batch >= _last").drop("_last")
    return old.unionByName(marked.where("NOT _marked")).drop("_marked", "_batch")


def _output(ledger: BatchLedger, name: str, also: tuple[int, str] | None = None) -> DataFrame:
    """The rows of one output that hold after all committed micro-batches and ``also``."""
    return _current(ledger.read_all(name, f"{OUTPUT_DDL[name]}, _batch bigint", also),
                    ledger.read_all("revised", "src_row bigint, _batch bigint", also))


def start_stream_cleanup(raw_stream: DataFrame, master: ProductMaster, state_dir: str, as_of: str | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the incremental cleanup; clean lines, rejects, change log and monthly KPIs are current
    after every micro-batch.

    A micro-batch recomputes the orders that it touches. It adds the results to the three outputs and
    the numbers of earlier rows among them to the list of revised rows, by which readers leave out what
    held before. Nothing else is written again, so the work on disk follows what arrives.
    """
    spark = raw_stream.sparkSession
    ledger = BatchLedger(spark, f"{state_dir}/results")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        attempt = ledger.new_attempt()
        write = lambda name, df: ledger.write(name, batch_id, attempt, df.withColumn("_batch", F.lit(batch_id).cast("bigint")))
        history = ledger.read_all("raw", RAW_DDL)
        ledger.write("raw", batch_id, attempt, batch.select("src_row", *rules.EXPORT_COLUMNS))
        new = spark.read.schema(RAW_DDL).parquet(ledger.path("raw", batch_id, attempt))
        if new.isEmpty():
            return
        revised = materialize(_affected(history, new.select("order_id").distinct()))
        write("revised", revised.select("src_row"))
        result = CL.outputs(CL.stored_stage(CL.build_stage(revised.unionByName(new), master, as_of, materialize)))
        write("clean", result.clean)
        write("rejects", result.rejects)
        write("log", result.log)
        ledger.write("monthly", batch_id, attempt, R.monthly_kpis(R.valid_sales(_output(ledger, "clean", (batch_id, attempt)))))
        ledger.commit(batch_id, attempt, ["raw", "revised", *OUTPUT_DDL, "monthly"])

    return (raw_stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{state_dir}/checkpoints/cleanup")
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_cleanup_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    ledger = BatchLedger(spark, f"{state_dir}/results")
    return ledger.read_last("monthly", MONTHLY_DDL) if name == "monthly" else _output(ledger, name)
