"""Revenue reports over clean lines.

Revenue is the sum of ``line_total``, units the sum of ``quantity``, orders the distinct
``order_id`` values and customers the distinct e-mails; distinct counts are exact unless a
function says otherwise. Ratios are rounded half away from zero with exact integer arithmetic
(``div_round``). Windows without a partition run only over aggregated rows (months,
categories, countries, segments), never over line-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermend.functions import columns as C
from ordermend.functions import rules


def valid_sales(clean: DataFrame) -> DataFrame:
    """Revenue-bearing clean lines: every clean line except cancelled ones ('new' counts)."""
    return clean.where(F.col("status") != F.lit("cancelled"))


def monthly_kpis(valid: DataFrame) -> DataFrame:
    """Per calendar month with a valid line: revenue, orders, units, customers, average order
    value and growth against the previous month present (NULL for the first)."""
    m = valid.groupBy(C.month_start("ordered_at").alias("month")).agg(
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("customer_email").alias("customers"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return m.select(
        "month", "revenue", "orders", "units", "customers",
        C.div_round("revenue", "orders", 2, in_scale=2).alias("avg_order_value"),
        C.div_round(F.col("revenue") - prev, prev, 1, factor=100).alias("mom_growth_pct"),
    )


def category_sales(valid: DataFrame) -> DataFrame:
    """Revenue, units and orders per category, with each category's share of revenue."""
    c = valid.groupBy("category").agg(
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return c.select("category", "revenue", "units", "orders",
                    C.div_round("revenue", total, 2, factor=100, precision=5).alias("revenue_share_pct"))


def product_ranking(valid: DataFrame) -> DataFrame:
    """Every product sold, dense-ranked by revenue within its category, with its share."""
    p = valid.groupBy("category", "sku", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
    )
    in_cat = Window.partitionBy("category")
    return p.select(
        "category", "sku", "product_name", "units", "revenue",
        F.dense_rank().over(in_cat.orderBy(F.col("revenue").desc())).cast("int").alias("rank_in_category"),
        C.div_round("revenue", F.sum("revenue").over(in_cat), 2, factor=100, precision=5)
        .alias("share_of_category_pct"),
    )


def country_sales(valid: DataFrame) -> DataFrame:
    """Customers, orders, revenue, average order value and revenue share per country."""
    c = valid.groupBy("country").agg(
        F.count_distinct("customer_email").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return c.select(
        "country", "customers", "orders", "revenue",
        C.div_round("revenue", "orders", 2).alias("avg_order_value"),
        C.div_round("revenue", total, 2, factor=100, precision=5).alias("revenue_share_pct"),
    )


def segment_of(orders: str = "orders"):
    o = F.col(orders)
    return (F.when(o == 1, F.lit(rules.SEGMENT_ONE_TIME))
            .when(o.between(2, 5), F.lit(rules.SEGMENT_REPEAT))
            .otherwise(F.lit(rules.SEGMENT_LOYAL)))


def customer_summary(valid: DataFrame) -> DataFrame:
    """One row per customer e-mail: greatest name and country (each chosen separately),
    distinct orders, revenue, first and last order dates and order-count segment."""
    return valid.groupBy("customer_email").agg(
        F.max("customer_name").alias("customer_name"),
        F.max("country").alias("country"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.to_date(F.min("ordered_at")).alias("first_order"),
        F.to_date(F.max("ordered_at")).alias("last_order"),
    ).withColumn("segment", segment_of())


def customer_segments(summary: DataFrame) -> DataFrame:
    """Customers rolled up by segment, with customer and revenue shares."""
    s = summary.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    everyone = Window.partitionBy()
    return s.select(
        "segment", "customers", "orders", "revenue",
        C.div_round("customers", F.sum("customers").over(everyone), 2, factor=100, in_scale=0, precision=5)
        .alias("customers_share_pct"),
        C.div_round("revenue", F.sum("revenue").over(everyone), 2, factor=100, precision=5)
        .alias("revenue_share_pct"),
    )


def customer_retention(valid: DataFrame) -> DataFrame:
    """Per month of first purchase (``cohort``) and calendar months since then: customers with a
    valid line, their revenue, and their share of the cohort. Months without a line are absent."""
    months = valid.groupBy("customer_email", C.month_start("ordered_at").alias("month")).agg(F.sum("line_total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_email"))
    r = months.withColumn("cohort", first).groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return r.select("cohort", "months_since", "customers", "revenue",
                    C.div_round("customers", everyone, 2, factor=100, in_scale=0, precision=5).alias("retention_pct"))


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue, orders and customers of each month in two monthly KPI tables, 0 where a month is absent."""
    def figures(monthly: DataFrame, suffix: str) -> DataFrame:
        return monthly.select("month", *[F.col(c).alias(f"{c}_{suffix}") for c in ("revenue", "orders", "customers")])

    both = figures(before, "before").join(figures(after, "after"), "month", "full").na.fill(0)
    change = (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(22,2)")
    return both.select("month", "revenue_before", "revenue_after", change.alias("revenue_change"),
                       "orders_before", "orders_after", "customers_before", "customers_after")


def approx_monthly_kpis(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly exact revenue with HyperLogLog++ estimates of distinct orders and customers.

    The sketches merge map-side, so no distinct values are shuffled; ``rsd`` is the target
    relative standard deviation.
    """
    return valid.groupBy(C.month_start("ordered_at").alias("month")).agg(
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers"),
    )


def approx_country_customers(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact revenue with estimated distinct customers and orders."""
    return valid.groupBy("country").agg(
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
    )


def headline_metrics(clean: DataFrame, reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """Eleven (metric, value) rows: seven headline numbers and four report reconciliations,
    each the report's revenue total minus the revenue of all valid lines (must be 0).

    ``reports`` may hold already computed ``monthly_kpis``, ``category_sales``,
    ``country_sales``, ``customer_summary`` and ``customer_segments``; the rest comes from one
    pass over the clean lines.
    """
    reports = dict(reports or {})
    valid = valid_sales(clean)
    if "customer_summary" not in reports:
        reports["customer_summary"] = customer_summary(valid)
    builders = {"monthly_kpis": monthly_kpis, "category_sales": category_sales, "country_sales": country_sales}
    for name, build in builders.items():
        if name not in reports:
            reports[name] = build(valid)
    if "customer_segments" not in reports:
        reports["customer_segments"] = customer_segments(reports["customer_summary"])
    is_valid = F.col("status") != F.lit("cancelled")
    totals = clean.agg(
        F.sum(F.when(is_valid, F.col("line_total"))).alias("revenue"),
        F.count_distinct(F.when(is_valid, F.col("order_id"))).alias("orders"),
        F.count_distinct(F.when(~is_valid, F.col("order_id"))).alias("cancelled_orders"),
        F.count_distinct("order_id").alias("all_orders"),
    )
    customers = reports["customer_summary"].agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeaters"),
    )
    monthly = reports["monthly_kpis"].agg(F.count(F.lit(1)).alias("months"), F.sum("revenue").alias("m_rev"))
    category = reports["category_sales"].agg(F.sum("revenue").alias("c_rev"))
    country = reports["country_sales"].agg(F.sum("revenue").alias("n_rev"))
    segment = reports["customer_segments"].agg(F.sum("revenue").alias("s_rev"))
    one = totals.crossJoin(customers).crossJoin(monthly).crossJoin(category).crossJoin(country).crossJoin(segment)
    rev = F.col("revenue")
    rows = [
        ("revenue (excl. cancelled)", rev),
        ("orders", F.col("orders")),
        ("customers", F.col("customers")),
        ("average order value", C.div_round("revenue", "orders", 2)),
        ("repeat customers, % of customers", C.div_round("repeaters", "customers", 2, factor=100, in_scale=0)),
        ("cancelled orders, % of all orders",
         C.div_round("cancelled_orders", "all_orders", 2, factor=100, in_scale=0)),
        ("months covered", F.col("months")),
        ("check: monthly total - revenue (must be 0)", F.col("m_rev") - rev),
        ("check: category total - revenue (must be 0)", F.col("c_rev") - rev),
        ("check: country total - revenue (must be 0)", F.col("n_rev") - rev),
        ("check: segment total - revenue (must be 0)", F.col("s_rev") - rev),
    ]
    return one.select(C.unpivot_rows([(name, value.cast("decimal(38,2)")) for name, value in rows],
                                     ["metric", "value"]))


def _largest(df: DataFrame, name_col: str) -> DataFrame:
    """The row of highest revenue (ties: smallest name) as a one-row frame; NULLs when empty."""
    key = F.struct((-F.col("revenue")).alias("neg_revenue"), F.col(name_col).alias("name"))
    return df.agg(F.min_by(F.struct(F.col(name_col).alias("label"), F.col("revenue_share_pct").alias("value")), key)
                  .alias("top"))


def report_highlights(monthly: DataFrame, categories: DataFrame, countries: DataFrame) -> DataFrame:
    """First and last month covered and the largest category and country by revenue share.
    Ties go to the name first in byte order; without valid lines labels and values are NULL."""
    months = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    cat = _largest(categories, "category").select(F.col("top").alias("cat"))
    cty = _largest(countries, "country").select(F.col("top").alias("cty"))
    one = months.crossJoin(cat).crossJoin(cty)
    null_value = F.lit(None).cast("decimal(5,2)")
    return one.select(C.unpivot_rows([
        ("first month", C.month_text("first"), null_value),
        ("last month", C.month_text("last"), null_value),
        ("largest category", F.col("cat.label"), F.col("cat.value").cast("decimal(5,2)")),
        ("largest country", F.col("cty.label"), F.col("cty.value").cast("decimal(5,2)")),
    ], ["metric", "label", "value"]))
