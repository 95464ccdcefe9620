"""Laws that tie the jobs' results to each other, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ordermend.functions import columns as C
from ordermend.operators import diagnostics as D
from ordermend.plans import cleanup_jobs as J


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark):
    folder = data_dir(request.param)
    r = J.cleanup_result(spark, folder)
    raw = spark.read.parquet(f"{folder}/sales_export.parquet")
    return folder, raw, r


def test_flagged_rows_add_up_to_audit_counts(spark, setup):
    folder, _, _ = setup
    audit = {r["check_no"]: r["rows_affected"] for r in J.audit_export(spark, folder).collect()}
    flagged = {r["check_no"]: r["count"] for r in J.audit_flagged_rows(spark, folder).groupBy("check_no").count().collect()}
    assert {k: v for k, v in audit.items() if k != 1 and v} == flagged


def test_clean_and_rejected_partition_the_input(setup):
    _, raw, r = setup
    clean, rejected = r.clean.select("src_row"), r.rejects.select("src_row")
    assert clean.count() + rejected.count() == raw.count()
    assert clean.join(rejected, "src_row").count() == 0


def test_replaying_the_log_reproduces_clean_text(setup):
    _, raw, r = setup
    replay = D.replay_change_log(raw, r.clean, r.log).alias("p")
    clean = r.clean.alias("c")
    joined = replay.join(clean, "src_row")
    mismatches = joined.where(
        ~F.col("p.status").eqNullSafe(F.col("c.status"))
        | ~F.col("p.customer_email").eqNullSafe(F.col("c.customer_email"))
        | ~F.col("p.country").eqNullSafe(F.col("c.country"))
        | ~F.col("p.city").eqNullSafe(F.col("c.city"))
        | ~F.col("p.product_name").eqNullSafe(F.col("c.product_name"))
        | ~F.col("p.category").eqNullSafe(F.col("c.category"))
        | (F.col("p.order_date") != C.iso_text("c.ordered_at"))
        | (F.col("p.unit_price") != F.col("c.unit_price").cast("string"))
    )
    assert replay.count() == r.clean.count()
    assert mismatches.count() == 0


def test_partly_rejected_orders_balance(setup):
    _, _, r = setup
    orders = D.partially_rejected_orders(r.stage)
    assert orders.where(F.col("raw_lines") != F.col("clean_lines") + F.col("lost_lines")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/sales_export.parquet")
    master = spark.read.parquet(f"{folder}/product_master.parquet")
    from ordermend.operators import cleanup as CL

    def outputs(frame):
        r = CL.cleanup(frame, master)
        return sorted(r.clean.collect()), sorted(r.rejects.collect()), sorted(r.log.collect())

    assert outputs(raw.repartition(7)) == outputs(raw.coalesce(1))


def test_quality_by_month_adds_up(setup):
    _, raw, r = setup
    q = D.quality_by_month(r.stage).agg(
        F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"), F.sum("changed_cells").alias("cells")).first()
    assert q["rows"] == raw.count()
    assert q["rejected"] == r.rejects.count()
    assert q["cells"] == r.log.count()


def test_rejection_impact_matches_order_list(setup):
    _, _, r = setup
    impact = {x["metric"]: x["value"] for x in D.rejection_impact(r.stage, r.clean).collect()}
    orders = D.partially_rejected_orders(r.stage)
    assert impact["orders fully rejected"] == orders.where("fully_rejected").count()
    assert impact["orders partly rejected"] == orders.where("not fully_rejected").count()
    assert impact["clean rows without city"] == r.clean.where("city is null").count()
    by_rule = D.changes_by_rule(r.log)
    total = by_rule.where("column_name is null").first()["cells"]
    assert by_rule.where("column_name is not null").agg(F.sum("cells")).first()[0] == total == r.log.count()
