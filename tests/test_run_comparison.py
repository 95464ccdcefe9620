"""Comparing two stored runs of a table."""

from pyspark.sql import functions as F

from conftest import data_dir
from ordermend.plans import delivery_jobs
from ordermend.sources import run_comparison as RC
from ordermend.sources.store import TableStore


def stored(store, df):
    run_id = store.new_run()
    store.write(run_id, "lines", df)
    store.commit(run_id, ["lines"])
    return run_id


def test_lists_every_difference_and_nothing_else(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = spark.range(-6000, 60000, numPartitions=4).select(
        F.col("id").alias("src_row"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("a"), F.lit("x").alias("b"))
    new = old.where("src_row <> 5").withColumn("b", F.when(F.col("src_row") == 40000, None).otherwise(F.col("b"))).withColumn(
        "a", F.when(F.col("src_row") == -5000, 9).when(F.col("src_row") == 3, 1).otherwise(F.col("a"))).union(
        spark.createDataFrame([(70000, 1, None)], "src_row bigint, a bigint, b string"))
    before, after = stored(store, old), stored(store, new)
    found = {tuple(r) for r in RC.compare_runs(store, "lines", before, after).collect()}
    assert found == {
        (5, "removed", None, None, None), (70000, "added", None, None, None), (40000, "changed", "b", "x", None),
        (3, "changed", "a", None, "1"), (-5000, "changed", "a", None, "9")}
    assert RC.compare_runs(store, "lines", before, before).count() == 0

    digests = [RC.stored_digests(store, "lines", run, "src_row") for run in (before, after)]
    assert {r[0] for r in RC.changed_ranges(*digests).collect()} == {-1, 0, 9, 17}


def test_delivery_against_whole_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    found = [tuple(r) for r in delivery_jobs.compare_cleanup_runs(spark, data_dir("sf0.001"), store=store).collect()]
    runs = sorted(r[0] for r in spark.read.parquet(f"{store.root}/_runs").where("table_name = 'sales_lines'").select("run_id").collect())
    old, new = ({r["src_row"]: r.asDict() for r in store.read("sales_lines", run).select(
        "src_row", *[F.col(c).cast("string").alias(c) for c in store.read("sales_lines", run).columns[1:]]).collect()} for run in runs)
    wanted = {(k, "added", None, None, None) for k in new.keys() - old.keys()} | {(k, "removed", None, None, None) for k in old.keys() - new.keys()}
    wanted |= {(k, "changed", c, old[k][c], new[k][c]) for k in old.keys() & new.keys() for c in old[k] if old[k][c] != new[k][c]}
    assert len(found) == len(wanted) > 0 and set(found) == wanted
