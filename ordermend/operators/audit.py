"""Read-only audit of the raw export: fifteen independent checks on raw text.

One row can count in several checks, repeats included. Each check is a named predicate. All but
the one for repeated rows need a single row only, so the export is read where it lies; for
repeats only hashes of the rows are compared. ``audit_flagged_rows`` exposes the rows behind
every count with exactly the same predicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend.functions import columns as C
from ordermend.functions import rules
from ordermend.operators.duplicates import ROW_HASHES, mark_copies, repeated_rows, with_row_hashes
from ordermend.sources.master import ProductMaster, as_master


@dataclass(frozen=True)
class Check:
    number: int
    name: str
    predicate: Column


def with_master_name(rows: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """Add ``sku_known`` and, where it is true, ``master_name``."""
    lookup = as_master(master).df.where(F.col("sku") != F.lit("")).select(
        F.col("sku").alias("_m_sku"), F.col("product_name").alias("master_name"))
    return rows.join(lookup, F.col("sku") == F.col("_m_sku"), "left").withColumn("sku_known", F.col("_m_sku").isNotNull()).drop("_m_sku")


def row_facts(raw: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """Raw rows with the master name (when the sku is known) and the parsed time."""
    return with_master_name(raw.select("src_row", *rules.EXPORT_COLUMNS), master).withColumn(
        "ordered_at", C.parse_order_time("order_date"))


COPY_CHECK = 2
# What these checks count depends on a row's sku and product name alone.
PRODUCT_CHECKS = (13, 14)


def audit_checks(as_of: str | None = None, countries: Sequence[str] = rules.COUNTRIES,
                 statuses: Sequence[str] = rules.STATUSES) -> list[Check]:
    """The fifteen checks, by number. NULL handling differs on purpose between checks."""
    t = C.as_of_literal(as_of)
    email = F.col("customer_email")
    return [
        Check(1, "total rows in export", F.lit(True)),
        Check(2, "exact duplicate rows (extra copies)", F.col("is_copy")),
        Check(3, "customer email missing", C.is_blank(email)),
        Check(4, "customer email not normalized", (F.trim(email) != F.lit("")) & (email != F.lower(F.trim(email)))),
        Check(5, "country not in standard list", F.col("country").isNull() | ~F.col("country").isin(*countries)),
        Check(6, "city missing", C.is_blank("city")),
        Check(7, "status not in standard list", F.col("status").isNull() | ~F.col("status").isin(*statuses)),
        Check(8, "order date not parseable", F.col("ordered_at").isNull()),
        Check(9, "order date not in ISO format", ~F.col("order_date").rlike(rules.ISO_TIME_PATTERN)),
        Check(10, "order date in the future", F.col("ordered_at") > t),
        Check(11, "unit price not a plain number",
              F.col("unit_price").isNull() | ~F.col("unit_price").rlike(rules.PLAIN_PRICE_PATTERN)),
        Check(12, "quantity missing or not positive",
              F.col("quantity").isNull() | ~F.col("quantity").rlike(rules.QUANTITY_PATTERN)),
        Check(13, "SKU not in product master", ~F.col("sku_known")),
        Check(14, "product name differs from master",
              F.col("sku_known") & (F.col("product_name") != F.col("master_name"))),
        Check(15, "category missing", C.is_blank("category")),
    ]


def _holds(check: Check) -> Column:
    return F.coalesce(check.predicate, F.lit(False))


def as_report(wide: DataFrame) -> DataFrame:
    """The fifteen audit rows from one row of counts, ``c1`` to ``c15``."""
    checks = audit_checks()
    rows = wide.select(
        C.unpivot_rows([(c.number, c.name, F.col(f"c{c.number}")) for c in checks], ["check_no", "check_name", "rows_affected"]),
        F.col("c1").alias("_total"))
    return rows.select(
        F.col("check_no").cast("int"), "check_name", F.col("rows_affected").cast("bigint"),
        C.div_round("rows_affected", "_total", 2, factor=100, in_scale=0, precision=5).alias("pct_of_rows"))


def audit_report(raw: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None) -> DataFrame:
    """The fifteen audit rows of a raw export. Reads only; changes nothing."""
    checks = audit_checks(as_of)
    counts = raw.withColumn("ordered_at", C.parse_order_time("order_date")).agg(*[
        F.count_if(_holds(c)).alias(f"c{c.number}") for c in checks if c.number not in (COPY_CHECK, *PRODUCT_CHECKS)])
    # Only different products meet the master, however large it is.
    products = with_master_name(raw.groupBy("sku", "product_name").agg(F.count("*").alias("_rows")), master).agg(*[
        F.coalesce(F.sum(F.when(_holds(c), F.col("_rows"))), F.lit(0)).alias(f"c{c.number}") for c in checks if c.number in PRODUCT_CHECKS])
    different = with_row_hashes(raw).agg(F.count_distinct(*ROW_HASHES).alias("_different"))
    return as_report(counts.crossJoin(products).crossJoin(different).withColumn(f"c{COPY_CHECK}", F.col("c1") - F.col("_different")))


def row_flags(raw: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None) -> DataFrame:
    """``src_row``, the row's hashes and ``flags``: the numbers of all checks that count the row, but for
    the first and the one for copies."""
    checks = [c for c in audit_checks(as_of) if c.number not in (1, COPY_CHECK)]
    flags = F.array_compact(F.array(*[F.when(_holds(c), F.lit(c.number)) for c in checks]))
    return with_row_hashes(row_facts(raw, master)).select("src_row", *ROW_HASHES, flags.alias("flags"))


def flagged_rows(marked: DataFrame) -> DataFrame:
    """(src_row, check_no) from rows with ``flags`` and ``is_copy``."""
    copy = F.when(F.col("is_copy"), F.array(F.lit(COPY_CHECK))).otherwise(F.array().cast("array<int>"))
    return marked.select("src_row", F.explode(F.concat(copy, "flags")).alias("check_no"))


def audit_flagged_rows(raw: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None) -> DataFrame:
    """(src_row, check_no) for every raw row and every check 2 to 15 that counts it."""
    return flagged_rows(mark_copies(row_flags(raw, master, as_of), repeated_rows(with_row_hashes(raw))))
