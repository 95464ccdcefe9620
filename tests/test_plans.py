"""Plan checks: the main jobs stay inside the JVM (no Python evaluation of rows) and publish
tables in one run."""

import glob

import pytest

from conftest import data_dir
from ordermend.operators.cleanup import cleanup
from ordermend.operators.duplicates import with_row_hashes
from ordermend.plans import cleanup_jobs, delivery_jobs, report_jobs
from ordermend.plans.runtime import read_raw
from ordermend.sources.row_index import RowIndex
from ordermend.sources.store import TableStore

JOBS = [cleanup_jobs.audit_export, cleanup_jobs.route_rejects, cleanup_jobs.row_outcomes,
        report_jobs.monthly_kpis, report_jobs.customer_summary, delivery_jobs.export_file_profile]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_store_reports_publishes_one_run(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "reports"))
    stored = {r["table_name"]: r["rows"] for r in report_jobs.store_reports(spark, data_dir("sf0.001"),
                                                                              store=store).collect()}
    assert set(stored) == {"valid_sales", "monthly_kpis", "category_sales", "product_ranking", "country_sales",
                           "customer_summary", "customer_segments", "headline_metrics"}
    assert stored["headline_metrics"] == 11
    assert store.read("monthly_kpis").count() == stored["monthly_kpis"]


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_revenue_writes_nothing(spark):
    def files():
        folders = (spark.sparkContext.getCheckpointDir() or "", spark.conf.get("spark.ordermend.outputDir"))
        return sorted(f for folder in folders for f in glob.glob(folder.removeprefix("file:") + "/**", recursive=True))

    before = files()
    assert report_jobs.clean_monthly_revenue(spark, data_dir("sf0.001")).count() > 0
    assert files() == before


def test_index_join_moves_only_new_rows(spark, tmp_path):
    index = RowIndex(spark, str(tmp_path / "index"), 4)
    hashed = with_row_hashes(read_raw(spark, data_dir("sf0.001")))
    index.add(index.first_seen(hashed))
    scan = next(line for line in executed(index.first_seen(hashed)).splitlines() if "row_index_" in line)
    assert "Bucketed: true" in scan
