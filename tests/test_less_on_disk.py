"""Wide rows move no more often than they must."""

import contextlib
import io

from pyspark.sql import functions as F

from conftest import data_dir
from ordermend.operators.audit import audit_report
from ordermend.operators.cleanup import build_stage, stored_stage
from ordermend.operators.duplicates import maybe_repeated, repeated_rows, with_row_hashes
from ordermend.plans.runtime import read_master, read_raw, read_table
from ordermend.sources import run_comparison
from ordermend.sources.export_files import assemble_records, clean_lines, load_export_files
from ordermend.sources.store import TableStore


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_delivered_rows_are_numbered_where_they_lie(spark):
    loaded = load_export_files(read_table(spark, data_dir("sf0.001"), "export_text"), bucket_lines=100, first_src_row=5)
    assert "row_number" not in plan_of(loaded.raw)
    numbers = sorted(r["src_row"] for r in loaded.raw.select("src_row").collect())
    assert numbers == list(range(5, 5 + len(numbers))) and numbers


def test_delivered_lines_are_shuffled_once(spark):
    text = read_table(spark, data_dir("sf0.001"), "export_text")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after a run
    try:
        plan = plan_of(assemble_records(clean_lines(text)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1


def test_only_rows_that_may_be_repeated_move_whole(spark):
    ids = spark.range(20_000).select("id", (F.col("id") % 19_900).alias("value"))
    hashed = with_row_hashes(ids, ["value"])
    assert 200 <= maybe_repeated(hashed).count() < 400
    firsts = {r["_first"] for r in repeated_rows(maybe_repeated(hashed), "id").collect()}
    assert firsts == set(range(100))


def test_a_stored_stage_leaves_out_what_follows_from_its_row(spark):
    stage = build_stage(read_raw(spark, data_dir("odd")), read_master(spark, data_dir("odd")))
    stored = stored_stage(stage)
    assert not {"ordered_at", "price_n", "email_n"} & set(spark.read.parquet(*stored.inputFiles()).columns)
    assert stored.dtypes == stage.dtypes
    assert stored.exceptAll(stage).count() == stage.exceptAll(stored).count() == 0


def test_added_rows_are_compared_without_their_texts(spark, tmp_path, monkeypatch):
    store, runs, kept = TableStore(spark, str(tmp_path)), [], []
    for rows in (10, 5000):
        runs.append(store.new_run())
        store.write(runs[-1], "lines", spark.range(rows).select(F.col("id").alias("src_row"), F.lit("text").alias("a")))
        store.commit(runs[-1], ["lines"])
    compute = run_comparison.materialize
    monkeypatch.setattr(run_comparison, "materialize", lambda df: kept.append(compute(df)) or kept[-1])
    assert run_comparison.compare_runs(store, "lines", *runs).count() == 4990
    assert kept[-1].columns == ["src_row", "change"] and kept[-1].count() == 4990


def test_audited_rows_do_not_move_to_a_large_master(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(audit_report(read_raw(spark, data_dir("sf0.001")), read_master(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = plan.splitlines()[next(i for i, line in enumerate(plan.splitlines()) if "SortMergeJoin" in line):]
    assert "HashAggregate(keys=[sku" in "".join(joined[1:4])
