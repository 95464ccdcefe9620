"""Publishing semantics, contract enforcement, master validation and generator properties."""

import collections
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import AS_OF, hand_raw, master
from ordermend.operators import cleanup as CL
from ordermend.operators import reports as R
from ordermend.plans import cleanup_jobs, report_jobs
from ordermend.sources.master import MasterValidationError, validate_master
from ordermend.sources.store import TableStore


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_rerun_replaces_and_keeps_earlier_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = cleanup_jobs.run_cleanup(hand_raw(spark), validate_master(master(spark)), AS_OF, store)
    second = cleanup_jobs.run_cleanup(hand_raw(spark), validate_master(master(spark)), AS_OF, store)
    assert second.run_id > first.run_id
    assert store.latest_run("sales_lines") == second.run_id
    for t in ("sales_lines", "rejects", "change_log"):
        assert rows(store.read(t)) == rows(first.table(t))
    assert first.counts == second.counts == {"sales_lines": 15, "rejects": 11, "change_log": 13}


def test_contract_violation_writes_nothing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    original = CL.clean_lines
    monkeypatch.setattr(CL, "clean_lines", lambda stage: original(stage).withColumn("status", F.lit("lost")))
    with pytest.raises(CL.ContractViolation):
        cleanup_jobs.run_cleanup(hand_raw(spark), validate_master(master(spark)), AS_OF, store)
    assert store.latest_run("sales_lines") is None
    assert not (tmp_path / "store").exists()


def test_master_validation(spark):
    good = master(spark)
    assert validate_master(good).rows == 1
    with pytest.raises(MasterValidationError):
        validate_master(good.unionByName(good))
    with pytest.raises(MasterValidationError):
        validate_master(good.withColumn("category", F.lit(None).cast("string")))


def test_approximate_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["month"]: r for r in report_jobs.monthly_kpis(spark, folder).collect()}
    approx = {r["month"]: r for r in report_jobs.approx_monthly_kpis(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for m, e in exact.items():
        assert approx[m]["revenue"] == e["revenue"]
        assert abs(approx[m]["approx_orders"] - e["orders"]) <= 0.05 * e["orders"]
        assert abs(approx[m]["approx_customers"] - e["customers"]) <= 0.05 * e["customers"]


def test_highlights_break_ties_by_name(spark):
    cats = spark.createDataFrame([("Tablets", Decimal("50.00"), Decimal("50.00")),
                                  ("Phones", Decimal("50.00"), Decimal("50.00"))],
                                 "category string, revenue decimal(22,2), revenue_share_pct decimal(5,2)")
    countries = spark.createDataFrame([("Spain", Decimal("10.00"), Decimal("10.00")),
                                       ("Poland", Decimal("90.00"), Decimal("90.00"))],
                                      "country string, revenue decimal(22,2), revenue_share_pct decimal(5,2)")
    months = spark.createDataFrame([("2024-03-01",), ("2025-01-01",)], "month string").select(
        F.col("month").cast("date").alias("month"))
    got = {r["metric"]: (r["label"], r["value"]) for r in R.report_highlights(months, cats, countries).collect()}
    assert got["largest category"] == ("Phones", Decimal("50.00"))
    assert got["largest country"] == ("Poland", Decimal("90.00"))
    assert got["first month"] == ("2024-03", None) and got["last month"] == ("2025-01", None)
    empty = R.report_highlights(months.limit(0), cats.limit(0), countries.limit(0)).collect()
    assert all(r["label"] is None and r["value"] is None for r in empty)
