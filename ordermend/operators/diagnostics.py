"""Diagnostics that explain the audit, cleanup and verification numbers row by row.

Each of these lists the cases behind a count, so that a person can fix the feed, extend a
mapping or follow up an order. All are grouped aggregations or joins on keys; none collects a
group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import columns as C
from ordermend.functions import rules
from ordermend.operators.cleanup import LOGGED_COLUMNS, changed_cells
from ordermend.operators.few_matches import with_marks
from ordermend.operators.verify import inconsistent_orders, raw_line_total, repeated_clean_groups
from ordermend.sources.master import ProductMaster, as_master


def unknown_skus(raw: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """Raw sku values (byte-exact, NULL is one value) that match no master sku, with counts."""
    m = as_master(master)
    known = m.df.where(F.col("sku") != F.lit("")).select(F.col("sku").alias("_m_sku"))
    unmatched = raw.join(known, F.col("sku") == F.col("_m_sku"), "left").where(F.col("_m_sku").isNull())
    return unmatched.groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("src_row").alias("first_src_row"),
    )


def unmapped_values(raw: DataFrame, statuses: Sequence[str] = rules.STATUSES) -> DataFrame:
    """Raw status and country values that standardization cannot map, with row counts."""
    status_n = C.normalize_status("status")
    bad_status = raw.where(status_n.isNull() | ~status_n.isin(*statuses)).groupBy(
        F.col("status").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("status").alias("column_name"), "raw_value", "rows")
    bad_country = raw.where(C.map_country("country").isNull()).groupBy(
        F.col("country").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("country").alias("column_name"), "raw_value", "rows")
    return bad_status.unionByName(bad_country)


def order_consistency_violations(clean: DataFrame) -> DataFrame:
    """Orders whose clean lines hold several e-mails, statuses or order times, with the
    distinct counts. Candidates are found with a partial min/max aggregate; exact distinct
    counts are computed for those orders only."""
    bad = inconsistent_orders(clean).select("order_id", "lines")
    lines = clean.select("order_id", "customer_email", "status", "ordered_at").join(bad.select("order_id"),
                                                                                      "order_id", "left_semi")
    counts = lines.groupBy("order_id").agg(
        F.count_distinct("customer_email").alias("emails"),
        F.count_distinct("status").alias("statuses"),
        F.count_distinct("ordered_at").alias("times"),
    )
    return bad.join(counts, "order_id").select("order_id", "lines", "emails", "statuses", "times")


def control_total_differences(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean lines whose stored total differs from the total recomputed from raw text."""
    joined = clean.select("src_row", "quantity", "line_total").join(
        raw.select("src_row", F.col("quantity").alias("_q"), F.col("unit_price").alias("unit_price_raw")),
        "src_row",
    ).withColumn("raw_total", raw_line_total("_q", "unit_price_raw"))
    return joined.where(~F.col("raw_total").eqNullSafe(F.col("line_total").cast("decimal(38,10)"))).select(
        "src_row", "unit_price_raw", "quantity", "line_total", "raw_total",
        (F.col("line_total") - F.col("raw_total")).cast("decimal(38,10)").alias("difference"),
    )


def respelled_duplicates(clean: DataFrame) -> DataFrame:
    """Groups of clean lines that describe the same sale twice (equal on the seven keys)."""
    return repeated_clean_groups(clean).select(
        "order_id", "ordered_at", "status", "customer_email", "sku", "quantity", "unit_price", "lines",
        "first_src_row", "last_src_row")


def _order_outcomes(stage: DataFrame, duplicates_are_lost: bool = False) -> DataFrame:
    """Per non-NULL order: first copies, clean lines and lost lines. A dropped exact repeat
    loses no information, so it is not a lost line unless ``duplicates_are_lost``."""
    lost = F.col("reason").isNotNull()
    if not duplicates_are_lost:
        lost = lost & (F.col("reason") != F.lit(rules.REASON_DUPLICATE))
    return stage.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(~F.col("is_copy")).alias("raw_lines"),
        F.count_if(F.col("reason").isNull()).alias("clean_lines"),
        F.count_if(lost).alias("lost_lines"),
    )


def partially_rejected_orders(stage: DataFrame, duplicates_are_lost: bool = False) -> DataFrame:
    """Orders that lost lines to rejection, with kept and lost line counts."""
    return _order_outcomes(stage, duplicates_are_lost).where(F.col("lost_lines") > 0).select(
        "order_id", "raw_lines", "clean_lines", "lost_lines",
        (F.col("clean_lines") == 0).alias("fully_rejected"))


def rejection_impact(stage: DataFrame, clean: DataFrame, duplicates_are_lost: bool = False) -> DataFrame:
    """Orders partly and fully rejected, and clean lines without a city."""
    orders = _order_outcomes(stage, duplicates_are_lost).agg(
        F.count_if((F.col("lost_lines") > 0) & (F.col("clean_lines") > 0)).alias("partly"),
        F.count_if((F.col("lost_lines") > 0) & (F.col("clean_lines") == 0)).alias("fully"),
    )
    cities = clean.agg(F.count_if(F.col("city").isNull()).alias("no_city"))
    return orders.crossJoin(cities).select(C.unpivot_rows([
        ("orders partly rejected", F.col("partly").cast("bigint")),
        ("orders fully rejected", F.col("fully").cast("bigint")),
        ("clean rows without city", F.col("no_city").cast("bigint")),
    ], ["metric", "value"]))


def changes_by_rule(log: DataFrame) -> DataFrame:
    """Changed cells per (column, rule), plus a total row with both keys NULL."""
    per_pair = log.groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("cells"))
    total = log.agg(F.count(F.lit(1)).alias("cells")).select(
        F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("rule"), "cells")
    return per_pair.unionByName(total)


def row_outcomes(stage: DataFrame) -> DataFrame:
    """Every raw row: clean or rejected, the reason, and how many of its cells were changed."""
    return stage.select(
        "src_row",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        changed_cells().alias("changed_cells"),
    )


def replay_change_log(raw: DataFrame, clean: DataFrame, log: DataFrame) -> DataFrame:
    """Rebuild the cleaned text of the logged columns from raw text plus the log.

    The log is pivoted per row (at most eight entries a row) and joined to the clean rows'
    raw text by ``src_row``; a column without an entry keeps its raw text.
    """
    pivoted = log.groupBy("src_row").agg(*[
        F.max(F.when(F.col("column_name") == F.lit(c), F.struct(F.col("new_value").alias("v")))).alias(f"_n_{c}")
        for c in LOGGED_COLUMNS
    ])
    base = clean.select("src_row").join(raw.select("src_row", *LOGGED_COLUMNS), "src_row")
    joined = base.join(pivoted, "src_row", "left")
    return joined.select("src_row", *[
        F.when(F.col(f"_n_{c}").isNotNull(), F.col(f"_n_{c}.v")).otherwise(F.col(c)).alias(c)
        for c in LOGGED_COLUMNS
    ])


def quality_by_month(stage: DataFrame) -> DataFrame:
    """Per order month (NULL month for unparseable times): rows, duplicates, rejects, changed
    cells and the share of rejected rows."""
    agg = stage.groupBy(C.month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_copy").alias("duplicates"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.sum(changed_cells()).cast("bigint").alias("changed_cells"),
    )
    return agg.select("month", "rows", "duplicates", "rejected", "changed_cells",
                      C.div_round("rejected", "rows", 2, factor=100, in_scale=0, precision=5).alias("rejected_pct"))


def rejects_by_reason_month(stage: DataFrame) -> DataFrame:
    """Rejected rows per order month (NULL when the time is unparseable) and reason, to see
    when a feed started producing a kind of fault."""
    return stage.where(F.col("reason").isNotNull()).groupBy(
        C.month_start("ordered_at").alias("month"), "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_by_reason_file(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per delivered file and reason, with the first affected line, so a
    bad file can be returned to its sender."""
    return quarantine.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line_no"))


def implausible_quantities(valid: DataFrame, factor: int = 100) -> DataFrame:
    """Valid lines with more than ``factor`` times the typical quantity of their product, and the
    share of their month's revenue that each makes up. Typical is the median, the lower of two
    middle values."""
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY quantity)").cast("int")
    typical = valid.groupBy("sku").agg(median.alias("typical_quantity"))
    month = C.month_start("ordered_at").alias("month")
    revenue = valid.groupBy(month).agg(F.sum("line_total").alias("_revenue"))
    large = valid.join(typical, "sku").where(F.col("quantity") > F.col("typical_quantity").cast("bigint") * factor)
    return large.withColumn("month", month).join(revenue, "month").select(
        "src_row", "order_id", "sku", "quantity", "typical_quantity", "line_total",
        C.div_round("line_total", "_revenue", 2, factor=100, precision=5).alias("month_share_pct"))


def revenue_bridge(stage: DataFrame) -> DataFrame:
    """Rows and value of the raw export, split into reported revenue, cancelled lines and each
    reason for rejection. A row without a readable quantity or price has no value."""
    value = F.col("qty_n") * F.col("price_n")
    kept = F.when(F.col("status_n") == "cancelled", "cancelled").otherwise("reported revenue")
    steps = stage.groupBy(F.coalesce("reason", kept).alias("step")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("unvalued_rows"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    total = steps.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(steps.schema[c].dataType).alias(c) for c in ("rows", "unvalued_rows", "amount")])
    return steps.union(total.select(F.lit("raw export"), "rows", "unvalued_rows", "amount"))


def _cells(rows: DataFrame) -> DataFrame:
    """``src_row``, ``column_name``, ``text`` and ``format`` of every text cell."""
    shape = F.col("text")
    for pattern, sign in (("[0-9]", "9"), ("[A-Z]+", "A"), ("[a-z]+", "a")):
        shape = F.regexp_replace(shape, pattern, sign)
    return rows.select("src_row", C.unpivot_rows([(c, F.col(c)) for c in rules.EXPORT_COLUMNS], ["column_name", "text"])).withColumn("format", shape)


def count_formats(raw: DataFrame) -> DataFrame:
    """Each column's formats with their rows and the first of these. Nothing but numbers is aggregated, which
    needs no sorting of cells."""
    first = F.when(~F.max(F.col("src_row").isNull()), F.min("src_row"))
    return _cells(raw).groupBy("column_name", "format").agg(F.count(F.lit(1)).alias("rows"), first.alias("first_src_row"))


def profile_text_formats(raw: DataFrame) -> DataFrame:
    """The formats of each text column with row counts and the first row as an example.

    A format is the text with each digit written as 9, each run of A-Z as A and each run of a-z
    as a. NULL is a format of its own.
    """
    formats = materialize(count_formats(raw))
    wanted = formats.select(F.col("first_src_row").alias("_first")).distinct()
    near = with_marks(raw, F.xxhash64("src_row"), wanted, F.xxhash64("_first")).where("_marked")
    firsts = near.join(wanted, F.col("src_row").eqNullSafe(F.col("_first")), "left_semi")
    examples = _cells(firsts).groupBy("src_row", "column_name", "format").agg(F.min("text").alias("example"))
    f, e = formats.alias("f"), examples.alias("e")
    same = [F.col(f"f.{a}").eqNullSafe(F.col(f"e.{b}")) for a, b in (("column_name", "column_name"), ("format", "format"), ("first_src_row", "src_row"))]
    return f.join(e, same).select("f.column_name", "f.format", "rows", "first_src_row", "example")
