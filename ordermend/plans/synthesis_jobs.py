"""Jobs that generate messy exports from order, line, customer and part tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.operators import synth as G
from ordermend.operators.audit import audit_report
from ordermend.plans.runtime import read_table
from ordermend.sources.master import validate_master
from ordermend.sources.store import TableStore

SAMPLE_TABLES = ["sample_export", "sample_master"]
# The audit checks whose counts follow from the number of lines in a sample.
SAMPLE_CHECKS = (1, 2, 3, 4, 11, 12, 13, 14, 15)


def gen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated customer per customer row (numbered by its key + 1)."""
    ids = read_table(spark, data_dir, "customer").select((F.col("c_custkey") + 1).alias("customer_id"))
    return G.gen_customers(ids)


def gen_orders(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One generated order per order row, with customers drawn over the customer range seen."""
    orders = read_table(spark, data_dir, "orders")
    n = orders.agg((F.max("o_custkey") + 1).alias("_n_customers"))
    ids = orders.select((F.col("o_orderkey") + 1).alias("order_no")).crossJoin(n)
    return G.gen_orders(ids, F.col("_n_customers"), seed)


def expand_lines(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generated orders fanned out into lines with a product position drawn over the parts."""
    orders = gen_orders(spark, data_dir, seed)
    n = read_table(spark, data_dir, "part").agg(F.count(F.lit(1)).alias("_n_products"))
    return G.expand_lines(orders.crossJoin(n), F.col("_n_products"), seed).drop("_n_products")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lineitem row per order and part, chosen by a stated order."""
    return G.first_lineitem_per_product(read_table(spark, data_dir, "lineitem"))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced product lines from lineitem and part."""
    return G.price_lines(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, copy): every priced line once, every 83rd twice."""
    return G.inject_duplicates(price_lines(spark, data_dir).select("line_no")).select("line_no", "copy")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, copy, src_row) numbered by the MD5 order of line number and copy."""
    return G.shuffle_rows(inject_duplicates(spark, data_dir)).select("line_no", "copy", "src_row")


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    lineitem, orders, part = (read_table(spark, data_dir, n) for n in ("lineitem", "orders", "part"))
    return lineitem, orders, part, max(1, read_table(spark, data_dir, "customer").count())


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced line once, in its own order, as twelve text columns of which some are corrupted."""
    lineitem, orders, part, customers = _sources(spark, data_dir)
    lines = G.lines_of_orders(lineitem, orders, part).withColumn("src_row", F.col("line_no"))
    return G.inject_faults(G.render_lines(G.add_products(lines, part), customers))


def synthesize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A messy export with repeats, in shuffled order, of ``src_row`` plus twelve text columns."""
    lineitem, orders, part, customers = _sources(spark, data_dir)
    return G.synthesize_export(lineitem, orders, part, customers)


def write_sample(spark: SparkSession, data_dir: str, lines: int | None = None, seed: int = 42,
                 store: TableStore | None = None) -> tuple[TableStore, str]:
    """Generate an export with known faults and its product master, and store both as tables of one
    run, also readable by name. The same size and seed give the same data.

    Without ``lines`` there is a line for every order and part in ``lineitem``. Nothing is stored
    if the master breaks its contract.
    """
    store = store or TableStore(spark)
    if lines is None:
        lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey").distinct().count()
    run_id = store.new_run()
    store.write(run_id, "sample_master", validate_master(G.sample_master(read_table(spark, data_dir, "part"))).df)
    customers = read_table(spark, data_dir, "customer").count()
    store.write(run_id, "sample_export", G.sample_export(spark, lines, store.read("sample_master", run_id), customers, seed))
    store.commit(run_id, SAMPLE_TABLES)
    store.publish(run_id, SAMPLE_TABLES)
    return store, run_id


def audit_generated_export(spark: SparkSession, data_dir: str, lines: int | None = None, seed: int = 42,
                           store: TableStore | None = None) -> DataFrame:
    """Prove the audit on data with known faults: nine counts of a generated, stored export."""
    store, run_id = write_sample(spark, data_dir, lines, seed, store)
    report = audit_report(store.read("sample_export", run_id), store.read("sample_master", run_id))
    return report.where(F.col("check_no").isin(*SAMPLE_CHECKS)).select("check_no", "rows_affected", "pct_of_rows")
