"""The hand-checkable export: every outcome, log entry, audit count and report figure is
derived by hand from the rules."""

from datetime import date
from decimal import Decimal

import pytest

from fixtures import AS_OF, HAND_ROWS, hand_raw, master
from ordermend.operators import audit as A
from ordermend.operators import cleanup as CL
from ordermend.operators import reports as R


@pytest.fixture(scope="module")
def result(spark):
    return CL.cleanup(hand_raw(spark), master(spark), AS_OF)


def test_outcomes_match_hand_derivation(result):
    rejects = {r["src_row"]: r["reason"] for r in result.rejects.collect()}
    clean = {r["src_row"] for r in result.clean.collect()}
    for n, (_, reason, _) in HAND_ROWS.items():
        if reason is None:
            assert n in clean and n not in rejects, n
        else:
            assert rejects.get(n) == reason, n
    assert len(clean) == 15 and len(rejects) == 11


def test_change_log_columns(result):
    logged = {}
    for r in result.log.collect():
        logged.setdefault(r["src_row"], set()).add(r["column_name"])
    for n, (_, _, columns) in HAND_ROWS.items():
        assert logged.get(n, set()) == columns, n
    assert sum(len(v) for v in logged.values()) == 13


def test_recovered_email_and_values(result):
    clean = {r["src_row"]: r for r in result.clean.collect()}
    assert clean[22]["customer_email"] == "a@example.com"
    assert clean[7]["status"] == "cancelled"
    assert clean[11]["city"] is None and clean[12]["city"] == "Warsaw"
    assert clean[18]["unit_price"] == Decimal("10.50")
    assert clean[20]["unit_price"] == Decimal("0.00")
    assert clean[25]["customer_name"] == "Ann Lee"
    assert clean[15]["product_name"] == "Desk lamp" and clean[15]["category"] == "Home"
    rules = {r["rule"] for r in result.log.where("src_row = 22").collect()}
    assert rules == {"filled from another line of the same order"}
    assert result.log.where("rule = 'filled from another line of the same order'").count() == 1


def test_audit_counts(spark):
    audit = A.audit_report(hand_raw(spark), master(spark), AS_OF).orderBy("check_no").collect()
    assert [r["rows_affected"] for r in audit] == [26, 1, 2, 1, 2, 2, 2, 1, 2, 1, 2, 2, 3, 1, 1]
    assert audit[0]["pct_of_rows"] == Decimal("100.00")
    assert audit[1]["pct_of_rows"] == Decimal("3.85")


def test_reports(result):
    head = {r["metric"]: r["value"] for r in R.headline_metrics(result.clean).collect()}
    assert head["revenue (excl. cancelled)"] == Decimal("261.00")
    assert head["orders"] == 14 and head["customers"] == 1
    assert head["average order value"] == Decimal("18.64")
    assert head["cancelled orders, % of all orders"] == Decimal("6.67")
    assert all(head[k] == 0 for k in head if k.startswith("check:"))
    monthly = {r["month"]: r for r in R.monthly_kpis(R.valid_sales(result.clean)).collect()}
    assert monthly[date(2024, 3, 1)]["revenue"] == Decimal("241.00")
    assert monthly[date(2024, 3, 1)]["mom_growth_pct"] is None
    assert monthly[date(2026, 10, 1)]["revenue"] == Decimal("20.00")
    assert monthly[date(2026, 10, 1)]["mom_growth_pct"] == Decimal("-91.7")


def test_contract_holds(spark, result):
    assert all(r["violations"] == 0 for r in CL.validate_clean_contract(result.clean, result.rejects,
                                                                        master(spark)).collect())


def test_results_ignore_session_time_zone(spark, result):
    before = sorted(result.clean.collect())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        after = sorted(CL.cleanup(hand_raw(spark), master(spark), AS_OF).clean.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
