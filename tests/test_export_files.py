"""Parsing delivered CSV lines, against a brute-force parser of the same rules."""

import collections

import pytest
from pyspark.sql import functions as F

from brute_force import HEADER, parse_files
from conftest import data_dir
from ordermend.sources import export_files as X

# Made-up delivered lines: CR endings, a byte-order mark, a repeated header, blank lines, a
# quoted quantity holding a line feed, an unclosed quote, extra and missing fields, quoted
# NULL text, and a run of odd-quoted lines that crosses bucket boundaries.
GOOD = 'ORD-1,2024-03-05 10:00:00,paid,a@example.com,Ann,Poland,Warsaw,SKU-1,"Lamp, ""big""",Home,2,10.00'
LINES = {
    "files/a.csv": ["\ufeff" + HEADER + "\r", GOOD + "\r", "\r", GOOD.replace("ORD-1", "ORD-2") + "\r",
                    'ORD-3,2024-03-05 10:00:00,paid,b@example.com,Bo,Spain,,SKU-1,Lamp,Home,"2', '",1.00',
                    HEADER, '"unclosed,x', GOOD + ",extra", "ORD-4,short", 'ORD-5,\\N,"\\N",,"",,,,,,,'],
    "files/b.csv": [HEADER, '"a', '"b', '"c', GOOD, 'x"y,1,2,3,4,5,6,7,8,9,10,11', '"q"z,1,2,3,4,5,6,7,8,9,10,11'],
}


def frame(spark):
    rows = [(f, i + 1, line) for f, lines in LINES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string"), rows


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 1 << 16])
def test_parse_matches_brute_force(spark, bucket_lines):
    text, rows = frame(spark)
    loaded = X.load_export_files(text.repartition(3), bucket_lines=bucket_lines)
    raw_rows, quarantine = parse_files(rows)
    assert sorted(tuple(r) for r in loaded.raw.collect()) == sorted(raw_rows)
    assert sorted(tuple(r) for r in loaded.quarantine.collect()) == sorted(quarantine)


def test_profile(spark):
    text, _ = frame(spark)
    p = {r["file_name"]: r for r in X.export_file_profile(X.load_export_files(text)).collect()}
    a = p["files/a.csv"]
    assert (a["lines"], a["header_lines"], a["blank_lines"], a["bom"], a["crlf"]) == (11, 2, 1, True, False)
    assert a["data_rows"] + a["quarantined"] == 7


def test_row_ids_gap_free(spark):
    text, rows = frame(spark)
    ids = X.assign_row_ids(text, bucket_lines=2).orderBy("file_name", "line_no").collect()
    assert [r["row_id"] for r in ids] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivered_tables_match_brute_force(spark, name):
    text = spark.read.parquet(f"{data_dir(name)}/export_text.parquet")
    rows = [tuple(r) for r in text.collect()]
    raw_rows, quarantine = parse_files(rows)
    loaded = X.load_export_files(text, bucket_lines=500)
    assert collections.Counter(tuple(r) for r in loaded.raw.collect()) == collections.Counter(raw_rows)
    assert collections.Counter(tuple(r) for r in loaded.quarantine.collect()) == collections.Counter(quarantine)
    assert loaded.raw.agg(F.min("src_row")).first()[0] == 1


def test_quarantine_by_file_and_reason(spark):
    text, rows = frame(spark)
    from ordermend.operators.diagnostics import quarantine_by_reason_file
    _, quarantine = parse_files(rows)
    expected = collections.Counter((f, reason) for f, _, _, reason in quarantine)
    got = {(r["file_name"], r["reason"]): r["records"] for r in
           quarantine_by_reason_file(X.load_export_files(text).quarantine).collect()}
    assert got == dict(expected)


def test_long_and_empty_leading_fields(spark):
    """Made-up extremes: an empty first field, very long fields and records, a lone byte-order mark."""
    rest = ",2024-03-05 10:00:00,paid,a@example.com,Ann,Poland,Warsaw,SKU-1,Lamp,Home,2,10.00"
    quoted = '"' + 'x""' * 50_000 + '"'
    rows = list(enumerate(["﻿", HEADER, rest, quoted + rest, "," * 20_000, '"' + "y," * 50_000 + '"' + rest], 1))
    rows = [("files/long.csv", n, line) for n, line in rows]
    loaded = X.load_export_files(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = {r["src_row"]: r["order_id"] for r in loaded.raw.collect()}
    assert got == {1: "", 2: 'x"' * 50_000, 3: "y," * 50_000}
    assert [(r["line_no"], r["reason"]) for r in loaded.quarantine.collect()] == [(5, "wrong number of fields")]
