"""Generated exports: exact fault counts in samples, and the laws of each generation step."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import master, raw_of, row
from ordermend.plans import synthesis_jobs as J
from ordermend.sources.export import export_counts
from ordermend.sources.store import TableStore

KNOWN_COUNTS = {1: 102581, 2: 1221, 3: 485, 4: 5184, 11: 4133, 12: 478, 13: 210, 14: 3917, 15: 1404}


def test_known_fault_counts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    report = J.audit_generated_export(spark, data_dir("sf0.001"), 101_360, store=store)
    assert {r["check_no"]: r["rows_affected"] for r in report.collect()} == KNOWN_COUNTS
    export, products = store.read("sample_export"), store.read("sample_master")
    assert spark.table("sample_export").count() == export.count()
    assert export.agg(F.min("src_row"), F.max("src_row"), F.count_distinct("src_row")).first()[:] == (1, 102581, 102581)
    assert products.count() == J.read_table(spark, data_dir("sf0.001"), "part").count()


@pytest.mark.parametrize("lines", [0, 1, 83, 500])
def test_small_samples(spark, tmp_path, lines):
    """Counts by plain arithmetic, also from a parts table with gaps in its columns."""
    twice = [n for n in range(1, lines + 1) for _ in range(2 if n % 83 == 0 else 1)]
    upper_or_spaced = sum(n % 211 != 0 and (n % 37 == 0 or n % 41 == 0) for n in twice)
    got = {r[0]: r[1] for r in J.audit_generated_export(spark, data_dir("odd"), lines, store=TableStore(spark, str(tmp_path))).collect()}
    assert (got[1], got[2], got[4], got[15]) == (len(twice), lines // 83, upper_or_spaced, sum(n % 73 == 0 for n in twice))


def drawn(seed, tag, *keys):
    """The value in [0, 1) that the generator draws: ints are hashed as 4 bytes, bigints as 8."""
    value = 42
    for key in (np.int32(seed), tag, *keys):
        value = xxhash.xxh64_intdigest(key.encode() if isinstance(key, str) else key.tobytes(), value)
    return (value & ((1 << 53) - 1)) / (1 << 53)


def test_export_counts(spark):
    raw = raw_of(spark, [row(1, order_id="A"), row(2, order_id="A"), row(3, order_id=None), row(4, order_id=""), row(5, order_id="b")])
    assert [tuple(r) for r in export_counts(raw, master(spark)).collect()] == [(1, 5, 3)]
