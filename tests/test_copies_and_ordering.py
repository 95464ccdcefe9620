"""Copy numbering and gap-free ordering, forced through their split paths with tiny buckets,
against brute-force answers. Rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from ordermend.operators.duplicates import drop_exact_duplicates, number_copies
from ordermend.operators.ordering import number_in_order


def brute_copy_numbers(rows):
    seen, out = {}, {}
    for src_row, key in sorted(rows):
        seen[key] = seen.get(key, 0) + 1
        out[src_row] = seen[key]
    return out


def test_copy_numbers_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1, 400):
        # a third of the rows are one repeated line; the rest repeat now and then, with NULLs
        if i % 3 == 0:
            key = ("hot", None)
        else:
            key = (f"k{rnd.randint(0, 60)}", rnd.choice([None, "x", "y"]))
        rows.append((i * 7, key))
    df = spark.createDataFrame([(s, a, b) for s, (a, b) in rows], "src_row long, a string, b string")
    got = {r["src_row"]: r["copy_no"] for r in number_copies(df, ["a", "b"], bucket_rows=16).collect()}
    assert got == brute_copy_numbers(rows)
    again = {r["src_row"]: r["copy_no"] for r in number_copies(df.repartition(5), ["a", "b"], bucket_rows=3).collect()}
    assert again == got


def test_a_value_in_the_neighbouring_column_is_no_copy(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, None, None), (4, None, "a")], "src_row long, a string, b string")
    got = {r["src_row"]: r["copy_no"] for r in number_copies(df, ["a", "b"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 2}


def test_drop_exact_duplicates_keeps_first_copy(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "A", None), (4, "a ", None), (5, "a", "x")],
                               "src_row long, a string, b string")
    assert sorted(r["src_row"] for r in drop_exact_duplicates(df, ["a", "b"]).collect()) == [1, 3, 4, 5]


def test_number_in_order_is_gap_free(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 9):02d}", n) for n in rnd.sample(range(1, 5000), 700)]
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(7)
    out = number_in_order(df, ["file_name", "line_no"],
                          {"_f": F.col("file_name"), "_b": F.expr("line_no div 50")}, "row_id")
    got = sorted((r["file_name"], r["line_no"], r["row_id"]) for r in out.collect())
    assert [g[2] for g in got] == list(range(1, len(rows) + 1))
