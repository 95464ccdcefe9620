"""Reject, load and log: turn standardized rows into clean lines, rejects and a change log.

``build_stage`` computes every candidate value of every raw row in one pass over the export,
beside two narrow ones for what rows have to know of each other: repeated rows and the e-mails
of orders. Clean lines, rejects and the change log are three projections of that stage, so they
always agree with one another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend import schemas
from ordermend.execution import materialize
from ordermend.functions import columns as C
from ordermend.functions import rules
from ordermend.operators.duplicates import ROW_HASHES, mark_copies, maybe_repeated, repeated_rows, with_row_hashes
from ordermend.operators.few_matches import with_marks
from ordermend.operators.standardize import (
    enrich_from_master,
    order_votes,
    parse_order_dates,
    recover_order_email,
    standardize_line_fields,
    standardize_order_fields,
)
from ordermend.sources.master import ProductMaster

STAGE_COLUMNS = (
    "src_row", *rules.EXPORT_COLUMNS, "is_copy", "ordered_at", "status_n", "email_n", "country_n",
    "city_n", "qty_n", "price_n", "name_n", "sku_known", "master_name", "master_category",
    "email_final", "email_recovered",
)


def candidates(rows: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """Parsed, normalized and looked-up candidate values (narrow)."""
    return (
        rows.transform(parse_order_dates)
        .transform(standardize_order_fields)
        .transform(standardize_line_fields)
        .transform(lambda d: enrich_from_master(d, master))
    )


def reject_reason(as_of: Column, statuses: Sequence[str] = rules.STATUSES) -> Column:
    """The first reason that applies to a staged row, in priority order; NULL when none."""
    line_total = F.col("qty_n") * F.col("price_n")
    checks = [
        (F.col("is_copy"), rules.REASON_DUPLICATE),
        (F.col("ordered_at").isNull(), rules.REASON_DATE_UNPARSEABLE),
        (F.col("ordered_at") > as_of, rules.REASON_DATE_FUTURE),
        (~F.col("sku_known"), rules.REASON_SKU_UNKNOWN),
        (F.col("qty_n").isNull(), rules.REASON_QUANTITY),
        (F.col("price_n").isNull(), rules.REASON_PRICE),
        (F.col("status_n").isNull() | ~F.col("status_n").isin(*statuses), rules.REASON_STATUS),
        (F.col("country_n").isNull(), rules.REASON_COUNTRY),
        (F.col("email_final").isNull(), rules.REASON_EMAIL),
        (F.col("order_id").isNull(), rules.REASON_ORDER_ID),
        (line_total >= F.lit(rules.LINE_TOTAL_LIMIT), rules.REASON_LINE_TOTAL),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def build_stage(raw: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None,
                settle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """All candidate values, whether it is a copy, and the reject reason of every raw row.

    ``settle`` is applied to the two tables of repeated rows and of e-mails by order, which
    ``materialize`` computes once. Without it nothing is written, and the export is read once less while
    more is shuffled. Only rows that may be repeated or lack an e-mail meet these tables; all others stay
    where they are.
    """
    raw = raw.select("src_row", *rules.EXPORT_COLUMNS)
    repeated, votes = with_row_hashes(raw), order_votes(standardize_order_fields(raw))
    if settle:
        repeated, votes = settle(repeated_rows(maybe_repeated(repeated))), settle(votes)
    else:
        repeated = repeated_rows(repeated)
    first_hash = F.col(ROW_HASHES[0])
    rows = with_marks(with_row_hashes(raw), first_hash, repeated, first_hash).withColumn("email_n", C.normalize_email("customer_email"))
    asks = F.col("_marked") | (F.col("order_id").isNotNull() & F.col("email_n").isNull())
    answered = recover_order_email(mark_copies(rows.where(asks), repeated), votes=votes)
    others = rows.where(~asks).drop(*ROW_HASHES).withColumns({
        "is_copy": F.lit(False), "email_final": F.col("email_n"), "email_recovered": F.lit(False)})
    staged = candidates(answered.unionByName(others), master)
    return staged.select(*STAGE_COLUMNS).withColumn("reason", reject_reason(C.as_of_literal(as_of)))


def stored_stage(stage: DataFrame) -> DataFrame:
    """``stage``, computed once for several readers. E-mails, times and prices fill much of it, so each is
    stored as in the raw row alone, beside the few recovered e-mails."""
    recovered = F.when(F.col("email_recovered"), F.col("email_final")).alias("_recovered")
    email = C.normalize_email("customer_email")
    again = {"email_n": email, "email_final": F.coalesce(email, "_recovered"),
             "ordered_at": C.parse_order_time("order_date"), "price_n": C.parse_price("unit_price")}
    stored = materialize(stage.select(*[c for c in stage.columns if c not in again], recovered))
    return stored.withColumns(again).select(*stage.columns)


def route_rejects(stage: DataFrame) -> DataFrame:
    """(src_row, reason) of every row that cannot be repaired."""
    return stage.where(F.col("reason").isNotNull()).select("src_row", "reason")


def clean_values() -> list[Column]:
    """The columns of a clean line, from those of a staged row; line_total is exact."""
    return [
        F.col("src_row"),
        F.col("order_id"),
        F.col("ordered_at"),
        F.col("status_n").alias("status"),
        F.col("email_final").alias("customer_email"),
        F.col("name_n").alias("customer_name"),
        F.col("country_n").alias("country"),
        F.col("city_n").alias("city"),
        F.col("sku"),
        F.col("master_name").alias("product_name"),
        F.col("master_category").alias("category"),
        F.col("qty_n").alias("quantity"),
        F.col("price_n").alias("unit_price"),
        (F.col("qty_n") * F.col("price_n")).cast("decimal(12,2)").alias("line_total"),
    ]


def clean_lines(stage: DataFrame) -> DataFrame:
    """The typed clean lines of every row without a reason."""
    return stage.where(F.col("reason").isNull()).select(*clean_values())


def _log_entry(name: str, old: Column, new: Column, rule: Column) -> Column:
    return F.struct(F.lit(name).alias("column_name"), old.alias("old_value"), new.alias("new_value"),
                    rule.alias("rule"))


LOGGED_COLUMNS = ("status", "customer_email", "country", "city", "order_date", "unit_price",
                  "product_name", "category")


def _log_entries() -> Column:
    """All logged columns of a staged row, changed or not."""
    return F.array(
        _log_entry("status", F.col("status"), F.col("status_n"), F.lit(rules.RULE_STATUS)),
        _log_entry("customer_email", F.col("customer_email"), F.col("email_final"),
                   F.when(F.col("email_recovered"), F.lit(rules.RULE_EMAIL_RECOVERED))
                   .otherwise(F.lit(rules.RULE_EMAIL))),
        _log_entry("country", F.col("country"), F.col("country_n"), F.lit(rules.RULE_COUNTRY)),
        _log_entry("city", F.col("city"), F.col("city_n"), F.lit(rules.RULE_CITY)),
        _log_entry("order_date", F.col("order_date"), C.iso_text("ordered_at"), F.lit(rules.RULE_DATE)),
        _log_entry("unit_price", F.col("unit_price"), C.money_text("price_n"), F.lit(rules.RULE_PRICE)),
        _log_entry("product_name", F.col("product_name"), F.col("master_name"), F.lit(rules.RULE_PRODUCT)),
        _log_entry("category", F.col("category"), F.col("master_category"), F.lit(rules.RULE_CATEGORY)),
    )


def change_log(stage: DataFrame) -> DataFrame:
    """One row per changed cell of an accepted row: raw text against new text, NULL-safe."""
    return (
        stage.where(F.col("reason").isNull()).select("src_row", F.inline(_log_entries()))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("src_row", "column_name", "old_value", "new_value", "rule")
    )


def changed_cells() -> Column:
    """How many entries a staged row has in the change log."""
    changed = F.filter(_log_entries(), lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    return F.when(F.col("reason").isNull(), F.size(changed)).otherwise(0)


@dataclass(frozen=True)
class CleanupResult:
    """The three outputs of one cleanup run, all projections of the same stage."""

    stage: DataFrame
    clean: DataFrame
    rejects: DataFrame
    log: DataFrame


def outputs(stage: DataFrame) -> CleanupResult:
    return CleanupResult(stage, clean_lines(stage), route_rejects(stage), change_log(stage))


def cleanup(raw: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None) -> CleanupResult:
    """The cleanup as lazy plans; nothing is written."""
    return outputs(build_stage(raw, master, as_of))


def validate_clean_contract(clean: DataFrame, rejects: DataFrame, master: ProductMaster | DataFrame,
                            statuses: Sequence[str] = rules.STATUSES) -> DataFrame:
    """(constraint, violations) for the output table contract; every count must be 0."""
    m = master.df if isinstance(master, ProductMaster) else master
    required = [c for c in schemas.CLEAN_COLUMNS if c not in ("customer_name", "city")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    row_checks = clean.agg(
        F.count_if(any_null).alias("clean required columns"),
        F.count_if(~F.col("status").isin(*statuses)).alias("clean status domain"),
        F.count_if(F.col("quantity") <= 0).alias("clean quantity positive"),
        F.count_if(F.col("unit_price") < 0).alias("clean unit_price not negative"),
        F.count_if(F.col("line_total") != F.col("quantity") * F.col("unit_price")).alias("clean line_total"),
    )
    clean_dups = (
        clean.groupBy("src_row").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("clean src_row unique"))
    )
    unknown = (
        clean.select("sku").join(m.select("sku"), "sku", "left_anti")
        .agg(F.count(F.lit(1)).alias("clean sku in master"))
    )
    reject_dups = (
        rejects.groupBy("src_row").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("rejects src_row unique"))
    )
    reject_null = rejects.agg(F.count_if(F.col("reason").isNull()).alias("rejects reason filled"))
    wide = clean_dups.crossJoin(row_checks).crossJoin(unknown).crossJoin(reject_dups).crossJoin(reject_null)
    names = ["clean src_row unique", "clean required columns", "clean status domain",
             "clean quantity positive", "clean unit_price not negative", "clean sku in master",
             "clean line_total", "rejects src_row unique", "rejects reason filled"]
    entries = F.array(*[F.struct(F.lit(n).alias("constraint"), F.col(f"`{n}`").cast("bigint").alias("violations"))
                        for n in names])
    return wide.select(F.inline(entries))


class ContractViolation(RuntimeError):
    """Clean lines or rejects break the output contract; nothing may be written."""


def assert_clean_contract(clean: DataFrame, rejects: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """The result of ``validate_clean_contract``, or ContractViolation if a count isn't 0."""
    checks = materialize(validate_clean_contract(clean, rejects, master))
    bad = [(r["constraint"], r["violations"]) for r in checks.where("violations > 0").collect()]
    if bad:
        raise ContractViolation("output contract violated: " + ", ".join(f"{c}={v}" for c, v in bad))
    return checks


def cleanup_summary(raw_rows: DataFrame, clean: DataFrame, rejects: DataFrame, log: DataFrame) -> DataFrame:
    """(metric, value): counts, their balance, log size, per-reason and per-column counts and
    the number of recovered e-mails. Reasons and columns that never occur get no row."""
    counts = (
        raw_rows.agg(F.count(F.lit(1)).alias("raw"))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("clean")))
        .crossJoin(rejects.agg(F.count(F.lit(1)).alias("rejected")))
        .crossJoin(log.agg(F.count(F.lit(1)).alias("log"),
                           F.count_if(F.col("rule") == F.lit(rules.RULE_EMAIL_RECOVERED)).alias("recovered")))
    )
    head = counts.select(C.unpivot_rows([
        ("raw rows", F.col("raw")),
        ("clean rows", F.col("clean")),
        ("rejected rows", F.col("rejected")),
        ("raw - clean - rejected (must be 0)", F.col("raw") - F.col("clean") - F.col("rejected")),
        ("change log entries", F.col("log")),
        ("emails recovered from same order", F.col("recovered")),
    ], ["metric", "value"]))
    by_reason = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("rejected: "), F.col("reason")).alias("metric"), "value")
    by_column = log.groupBy("column_name").agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("changed: "), F.col("column_name")).alias("metric"), "value")
    return head.unionByName(by_reason).unionByName(by_column).select("metric", F.col("value").cast("bigint"))
