"""Jobs over the raw export: standardization steps, cleanup, audit, verification and
diagnostics. Each takes the folder that holds ``sales_export`` and ``product_master``.

Jobs that publish tables (the cleanup and everything said to read "stored outputs") write
through ``TableStore``; the rest return lazy DataFrames that Spark plans as one query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermend.operators import audit as A
from ordermend.operators import cleanup as CL
from ordermend.operators import column_rules as P
from ordermend.operators import diagnostics as D
from ordermend.operators import duplicates as DU
from ordermend.operators import matching as M
from ordermend.operators import standardize as N
from ordermend.operators import baskets as B
from ordermend.operators.recovery import recover_rejects as recover
from ordermend.operators.reports import valid_sales
from ordermend.operators.similar_sales import similar_sales as find_similar_sales
from ordermend.operators.verify import verification_report
from ordermend.execution import materialize
from ordermend.plans.runtime import read_master, read_raw
from ordermend.sources.export import export_counts as count_export
from ordermend.sources.master import ProductMaster
from ordermend.sources.store import TableStore

ORDER_TABLES = ["sales_customers", "sales_orders", "sales_order_lines"]
CLEANUP_TABLES = ["sales_lines", "rejects", "change_log"]


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, copy_no): the rank of each raw row among its exact copies."""
    return DU.mark_duplicates(read_raw(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with only the first copy of every exactly repeated row."""
    return DU.drop_exact_duplicates(read_raw(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, order_date, ordered_at) with the wall-clock order time or NULL."""
    return N.parse_order_dates(read_raw(spark, data_dir)).select("src_row", "order_date", "ordered_at")


def standardize_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, status_n, email_n, country_n) candidate values."""
    return N.standardize_order_fields(read_raw(spark, data_dir)).select("src_row", "status_n", "email_n", "country_n")


def standardize_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, city_n, qty_n, price_n, name_n) candidate values."""
    return N.standardize_line_fields(read_raw(spark, data_dir)).select(
        "src_row", "city_n", "qty_n", "price_n", "name_n")


def enrich_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, sku_known, master_name, master_category) by exact sku lookup."""
    return N.enrich_from_master(read_raw(spark, data_dir), read_master(spark, data_dir)).select(
        "src_row", "sku_known", "master_name", "master_category")


def recover_order_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src_row, email_final, email_recovered) after filling e-mails from agreeing orders."""
    return N.recover_order_email(N.standardize_order_fields(read_raw(spark, data_dir))).select("src_row", "email_final", "email_recovered")


def lazy_cleanup(spark: SparkSession, data_dir: str, as_of: str | None = None) -> CL.CleanupResult:
    """The cleanup of the export in ``data_dir`` for a single reader, which computes only the columns
    that it needs."""
    return CL.outputs(CL.build_stage(read_raw(spark, data_dir), read_master(spark, data_dir), as_of, materialize))


def cleanup_result(spark: SparkSession, data_dir: str, as_of: str | None = None,
                   master: ProductMaster | None = None) -> CL.CleanupResult:
    """The cleanup of the export in ``data_dir``, computed once for several readers."""
    master = master or read_master(spark, data_dir)
    return CL.outputs(CL.stored_stage(CL.build_stage(read_raw(spark, data_dir), master, as_of, materialize)))


def route_rejects(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """(src_row, reason) for every raw row that cannot be repaired."""
    return lazy_cleanup(spark, data_dir, as_of).rejects


def validate_clean_contract(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """(constraint, violations) of the cleanup outputs against the table contract; any violation
    fails the job."""
    master = read_master(spark, data_dir)
    r = cleanup_result(spark, data_dir, as_of, master)
    return CL.assert_clean_contract(r.clean, r.rejects, master)


@dataclass(frozen=True)
class CleanupRun:
    """A committed cleanup run: where its three tables live and what it read."""

    store: TableStore
    run_id: str
    raw: DataFrame
    master: ProductMaster
    counts: dict[str, int]

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, self.run_id)


def run_cleanup(raw: DataFrame, master: ProductMaster, as_of: str | None = None,
                store: TableStore | None = None) -> CleanupRun:
    """Clean ``raw``, check the outputs against their contract and publish all three tables.

    The stage is computed once and shared by the three writes. One ``as_of`` holds for the
    whole run. Nothing is written when the contract check fails, and the raw input is only
    read. The tables become visible together when the run is committed, and their names then
    lead to this run alone.
    """
    spark = raw.sparkSession
    store = store or TableStore(spark)
    result = CL.outputs(CL.stored_stage(CL.build_stage(raw, master, as_of, materialize)))
    clean, rejects, log = result.clean, result.rejects, result.log
    CL.assert_clean_contract(clean, rejects, master)
    run_id = store.new_run()
    store.write(run_id, "sales_lines", clean)
    store.write(run_id, "rejects", rejects)
    store.write(run_id, "change_log", log)
    counts = store.commit(run_id, CLEANUP_TABLES)
    store.publish(run_id, CLEANUP_TABLES)
    return CleanupRun(store, run_id, raw, master, counts)


def run_cleanup_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                    store: TableStore | None = None) -> CleanupRun:
    return run_cleanup(read_raw(spark, data_dir), read_master(spark, data_dir), as_of, store)


def clean_sales_lines(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      store: TableStore | None = None) -> DataFrame:
    """The stored clean lines of a fresh cleanup run."""
    return run_cleanup_job(spark, data_dir, as_of, store).table("sales_lines")


def cell_change_log(spark: SparkSession, data_dir: str, as_of: str | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """The stored change log of a fresh cleanup run."""
    return run_cleanup_job(spark, data_dir, as_of, store).table("change_log")


def cleanup_export(spark: SparkSession, data_dir: str, as_of: str | None = None,
                   store: TableStore | None = None) -> DataFrame:
    """Run and publish the cleanup, then summarize it from the stored tables."""
    run = run_cleanup_job(spark, data_dir, as_of, store)
    return CL.cleanup_summary(run.raw, run.table("sales_lines"), run.table("rejects"), run.table("change_log"))


def write_results(spark: SparkSession, data_dir: str, as_of: str | None = None,
                  store: TableStore | None = None) -> DataFrame:
    """Run and publish the cleanup; (table_name, rows) now stored in each table."""
    run = run_cleanup_job(spark, data_dir, as_of, store)
    return run.store.manifest(run.run_id)


def verify_cleanup(spark: SparkSession, data_dir: str, as_of: str | None = None,
                   store: TableStore | None = None) -> DataFrame:
    """Run and publish the cleanup, then prove it with the eleven checks over stored tables."""
    run = run_cleanup_job(spark, data_dir, as_of, store)
    return verification_report(run.raw, run.master, run.table("sales_lines"), run.table("rejects"),
                               run.table("change_log"), as_of)


def load_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master after validation (fails on NULLs or repeated skus)."""
    return read_master(spark, data_dir).df


def export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(products, export_rows, orders) of the export."""
    return count_export(read_raw(spark, data_dir), read_master(spark, data_dir).df)


def audit_export(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The fifteen audit checks of the raw export."""
    return A.audit_report(read_raw(spark, data_dir), read_master(spark, data_dir), as_of)


def audit_flagged_rows(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """(src_row, check_no) behind every audit count."""
    return A.audit_flagged_rows(read_raw(spark, data_dir), read_master(spark, data_dir), as_of)


def unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export skus unknown to the master, with rows, orders and first row."""
    return D.unknown_skus(read_raw(spark, data_dir), read_master(spark, data_dir))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statuses and countries that standardization cannot map."""
    return D.unmapped_values(read_raw(spark, data_dir))


def order_consistency_violations(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Orders whose clean lines disagree on e-mail, status or time."""
    return D.order_consistency_violations(lazy_cleanup(spark, data_dir, as_of).clean)


def control_total_differences(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean lines whose total differs from the one recomputed from raw text."""
    return D.control_total_differences(lazy_cleanup(spark, data_dir, as_of).clean, read_raw(spark, data_dir))


def respelled_duplicates(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Groups of clean lines describing the same sale twice."""
    return D.respelled_duplicates(lazy_cleanup(spark, data_dir, as_of).clean)


def similar_sales(spark: SparkSession, data_dir: str, as_of: str | None = None, percent: int = 70) -> DataFrame:
    """Pairs of valid lines that look like one sale entered twice with small differences."""
    return find_similar_sales(valid_sales(lazy_cleanup(spark, data_dir, as_of).clean), percent)


def partially_rejected_orders(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Orders that lost lines to rejection."""
    return D.partially_rejected_orders(lazy_cleanup(spark, data_dir, as_of).stage)


def rejection_impact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Orders partly and fully rejected, and clean rows without a city."""
    r = cleanup_result(spark, data_dir, as_of)
    return D.rejection_impact(r.stage, r.clean)


def changes_by_rule(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Changed cells per column and rule, with a total."""
    return D.changes_by_rule(lazy_cleanup(spark, data_dir, as_of).log)


def row_outcomes(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every raw row with its outcome, reason and number of changed cells."""
    return D.row_outcomes(lazy_cleanup(spark, data_dir, as_of).stage)


def replay_change_log(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The eight logged columns rebuilt from raw text plus the change log."""
    r = cleanup_result(spark, data_dir, as_of)
    return D.replay_change_log(read_raw(spark, data_dir), r.clean, r.log)


def quality_by_month(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows, duplicates, rejects and changed cells per order month."""
    return D.quality_by_month(lazy_cleanup(spark, data_dir, as_of).stage)


def rejects_by_reason_month(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rejected rows per order month and reason."""
    return D.rejects_by_reason_month(lazy_cleanup(spark, data_dir, as_of).stage)


def implausible_quantities(spark: SparkSession, data_dir: str, as_of: str | None = None, factor: int = 100) -> DataFrame:
    """Valid lines whose quantity is far beyond what their product normally sells."""
    return D.implausible_quantities(valid_sales(cleanup_result(spark, data_dir, as_of).clean), factor)


def revenue_bridge(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The value of the raw export, step by step down to the reported revenue."""
    return D.revenue_bridge(lazy_cleanup(spark, data_dir, as_of).stage)


def profile_text_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text formats in each column of the raw export."""
    return D.profile_text_formats(read_raw(spark, data_dir))


def suggest_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest standard value for each unknown status, country and product code."""
    return M.suggest_mappings(read_raw(spark, data_dir), read_master(spark, data_dir))


def find_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the export determines each other one."""
    return P.find_column_rules(read_raw(spark, data_dir))


def recover_rejects(spark: SparkSession, data_dir: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Win back rejected lines whose product, country or order the rest of the data reveals, and store
    them for review as ``recovered_lines``. Stored clean lines and rejects stay as they are."""
    store, master = store or TableStore(spark), read_master(spark, data_dir)
    run_id = store.new_run()
    store.write(run_id, "recovered_lines", recover(cleanup_result(spark, data_dir, as_of, master).stage, master, as_of))
    store.commit(run_id, ["recovered_lines"])
    store.publish(run_id, ["recovered_lines"])
    return store.read("recovered_lines", run_id)


def normalize_export(spark: SparkSession, data_dir: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Store the clean export as linked tables of customers, orders and order lines, and return the
    orders. A rerun replaces all three."""
    store, result = store or TableStore(spark), cleanup_result(spark, data_dir, as_of)
    run_id = store.new_run()
    store.write(run_id, "sales_orders", B.normalized_orders(result.clean, result.stage))
    orders = store.read("sales_orders", run_id)
    store.write(run_id, "sales_customers", B.order_customers(orders, result.clean))
    store.write(run_id, "sales_order_lines", result.clean.select("src_row", "order_id", "sku", "city", "quantity", "unit_price", "line_total"))
    store.commit(run_id, ORDER_TABLES)
    store.publish(run_id, ORDER_TABLES)
    return orders
