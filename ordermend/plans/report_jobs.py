"""Report jobs: publish the revenue reports over clean lines under their names.

Single-report jobs plan the cleanup and the report as one lazy query. ``build_reports`` stores
the clean lines once and publishes all seven reports over them, then returns the headline
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermend.operators import reports as R
from ordermend.operators.baskets import bought_together as pair_products
from ordermend.operators.cleanup import cleanup
from ordermend.operators.column_rules import price_level_shifts as price_shifts
from ordermend.operators.matching import linked_customers as link_customers
from ordermend.plans.cleanup_jobs import lazy_cleanup
from ordermend.plans.runtime import read_master, read_raw
from ordermend.sources.sales_cube import SalesCube, with_all_periods
from ordermend.sources.store import TableStore
from ordermend.execution import materialize

REPORT_NAMES = ("valid_sales", "monthly_kpis", "category_sales", "product_ranking", "country_sales",
                "customer_summary", "customer_segments")


def _clean(spark: SparkSession, data_dir: str, as_of: str | None) -> DataFrame:
    return lazy_cleanup(spark, data_dir, as_of).clean


def publish(df: DataFrame, name: str) -> DataFrame:
    """Make a report queryable by name; publishing again replaces the earlier report."""
    df.createOrReplaceTempView(name)
    return df


def publish_reports(clean: DataFrame, keep: bool = False) -> dict[str, DataFrame]:
    """Publish the seven reports over ``clean`` and return them by name.

    With ``keep`` the six aggregated reports (small next to the lines) are kept in memory
    and on local disk after their first use, so the headline numbers and readers of the
    published names reuse them instead of aggregating the lines again.
    """
    valid = R.valid_sales(clean)
    summary = R.customer_summary(valid)
    if keep:
        summary = materialize(summary)
    reports = {
        "valid_sales": valid,
        "monthly_kpis": R.monthly_kpis(valid),
        "category_sales": R.category_sales(valid),
        "product_ranking": R.product_ranking(valid),
        "country_sales": R.country_sales(valid),
        "customer_summary": summary,
        "customer_segments": R.customer_segments(summary),
    }
    if keep:
        reports = {n: (df if n in ("valid_sales", "customer_summary") else materialize(df)) for n, df in reports.items()}
    for name, df in reports.items():
        publish(df, name)
    return reports


def build_reports(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publish all reports and return the headline metrics with report reconciliations."""
    clean = materialize(_clean(spark, data_dir, as_of))
    return R.headline_metrics(clean, publish_reports(clean, keep=True))


def valid_sales(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean lines except cancelled ones, published as ``valid_sales``."""
    return publish(R.valid_sales(_clean(spark, data_dir, as_of)), "valid_sales")


def monthly_kpis(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Monthly revenue, orders, units, customers, average order value and growth."""
    return publish(R.monthly_kpis(R.valid_sales(_clean(spark, data_dir, as_of))), "monthly_kpis")


def clean_monthly_revenue(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Monthly KPIs straight from the raw export, cleaned in memory; nothing is written."""
    clean = cleanup(read_raw(spark, data_dir), read_master(spark, data_dir), as_of).clean
    return R.monthly_kpis(R.valid_sales(clean))


def category_sales(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Revenue, units, orders and revenue share per category."""
    return publish(R.category_sales(R.valid_sales(_clean(spark, data_dir, as_of))), "category_sales")


def product_ranking(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every product ranked by revenue within its category."""
    return publish(R.product_ranking(R.valid_sales(_clean(spark, data_dir, as_of))), "product_ranking")


def country_sales(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers, orders, revenue, average order value and share per country."""
    return publish(R.country_sales(R.valid_sales(_clean(spark, data_dir, as_of))), "country_sales")


def customer_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """One row per customer e-mail with orders, revenue, dates and segment."""
    return publish(R.customer_summary(R.valid_sales(_clean(spark, data_dir, as_of))), "customer_summary")


def customer_segments(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers rolled up by order-count segment."""
    summary = R.customer_summary(R.valid_sales(_clean(spark, data_dir, as_of)))
    return publish(R.customer_segments(summary), "customer_segments")


def customer_retention(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How many customers of each first month come back in later months, and what they spend."""
    return R.customer_retention(R.valid_sales(_clean(spark, data_dir, as_of)))


def report_highlights(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """First and last month and the largest category and country by revenue share."""
    valid = R.valid_sales(materialize(_clean(spark, data_dir, as_of)))
    return R.report_highlights(R.monthly_kpis(valid), R.category_sales(valid), R.country_sales(valid))


def approx_monthly_kpis(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Monthly exact revenue with approximate distinct orders and customers."""
    return R.approx_monthly_kpis(R.valid_sales(_clean(spark, data_dir, as_of)))


def approx_country_customers(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per-country exact revenue with approximate distinct customers and orders."""
    return R.approx_country_customers(R.valid_sales(_clean(spark, data_dir, as_of)))


def store_reports(spark: SparkSession, data_dir: str, as_of: str | None = None,
                  store: TableStore | None = None) -> DataFrame:
    """Write the seven reports and the headline numbers as tables of one run, so that any
    tool can read them; returns (table_name, rows) of the stored tables."""
    store = store or TableStore(spark)
    clean = materialize(_clean(spark, data_dir, as_of))
    reports = publish_reports(clean, keep=True)
    run_id = store.new_run()
    for name, df in reports.items():
        store.write(run_id, name, df)
    store.write(run_id, "headline_metrics", R.headline_metrics(clean, reports))
    store.commit(run_id, [*reports, "headline_metrics"])
    return store.manifest(run_id)


def sales_by_period(spark: SparkSession, data_dir: str, as_of: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Revenue, units and exact numbers of orders and customers per month, quarter, year and in all, by
    country and for all countries (``area``). The lines are read once, for all periods together."""
    store = store or TableStore(spark)
    cube = SalesCube(spark, f"{store.root}/sales_cube/run={store.new_run()}")
    cube.add(R.valid_sales(_clean(spark, data_dir, as_of)), 0)
    return cube.totals(["period", "period_start", "area"], with_all_periods)


def linked_customers(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers who appear under several spellings of their e-mail address."""
    return link_customers(materialize(R.valid_sales(_clean(spark, data_dir, as_of)).select("customer_email", "customer_name", "order_id")))


def price_level_shifts(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How far the prices of each month and country depart from their usual level."""
    return price_shifts(R.valid_sales(_clean(spark, data_dir, as_of)), read_master(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance they occur."""
    return pair_products(materialize(R.valid_sales(_clean(spark, data_dir, as_of)).select("order_id", "sku")))
