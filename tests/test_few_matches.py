"""Rows without an equal or a missing value stay where they are, however many others there are.
All rows are made up for the tests."""

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import rules
from ordermend.operators.cleanup import build_stage
from ordermend.operators.diagnostics import count_formats
from ordermend.operators.duplicates import drop_exact_duplicates
from ordermend.operators.few_matches import with_marks
from ordermend.operators.matching import _with_neighbours
from ordermend.operators.standardize import order_votes

PART_ROWS = 1000


@pytest.fixture
def export(spark):
    """Four parts of 1,000 rows, of which the last two are equal. Tables of some KB count as large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    text = F.concat(F.lit("x"), F.least("id", F.col("id") % PART_ROWS + 2 * PART_ROWS).cast("string"))
    yield spark.range(0, 4 * PART_ROWS, 1, 4).select(F.col("id").alias("src_row"), *[text.alias(c) for c in rules.EXPORT_COLUMNS])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def parts_met(rows):
    """How many parts of the export lie together at most, of those whose rows have no equal."""
    alone = rows.where(F.col("src_row") < 2 * PART_ROWS).withColumn("at", F.spark_partition_id())
    return max(r["n"] for r in alone.groupBy("at").agg(F.count_distinct(F.floor(F.col("src_row") / PART_ROWS)).alias("n")).collect())


def test_only_repeated_rows_move_in_the_cleanup(spark, export):
    master = spark.createDataFrame([("s", "n", "c", Decimal(1))], "sku string, product_name string, category string, list_price decimal(10,2)")
    stage = build_stage(export, master, settle=materialize)
    assert parts_met(stage) == 1
    assert {r["is_copy"]: r["n"] for r in stage.groupBy("is_copy").agg(F.count("*").alias("n")).collect()} == {False: 3000, True: 1000}


def test_only_repeated_rows_move_when_copies_are_dropped(export):
    kept = drop_exact_duplicates(export)
    assert parts_met(kept) == 1
    assert sorted(r["src_row"] for r in kept.select("src_row").collect()) == list(range(3 * PART_ROWS))


def test_formats_are_counted_without_sorting(export):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        count_formats(export).explain()
    assert "HashAggregate" in plan.getvalue() and "Sort" not in plan.getvalue()


def test_marks_miss_no_match(spark):
    rows, wanted = spark.range(-500, 500), spark.range(-50, 50)
    marked = with_marks(rows, F.xxhash64("id"), wanted.withColumnRenamed("id", "w"), F.xxhash64("w"))
    found = {r["id"] for r in marked.where("_marked").collect()}
    assert found >= set(range(-50, 50)) and len(found) < 110 and marked.count() == 1000


def test_emails_without_neighbours_are_left_out(spark):
    emails = spark.createDataFrame([("ab@x", "n"), ("cb@x", "n"), ("b@x", "n"), ("far@y", "n"), ("ab@x", "m")], "customer_email string, name string")
    assert sorted(map(tuple, _with_neighbours(emails).collect())) == [("ab@x", "n"), ("b@x", "n"), ("cb@x", "n")]


def test_only_orders_without_an_email_meet(spark, export):
    lines = export.select(F.col("src_row").cast("string").alias("order_id"), F.when(F.col("src_row") > 2, "a@x").alias("email_n"))
    plan = order_votes(lines.unionByName(lines.where("order_id = 3").withColumn("order_id", F.lit("1"))))
    assert [tuple(r) for r in plan.collect()] == [("o1", "a@x")]
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        plan.explain()
    assert "getbit" in text.getvalue()
