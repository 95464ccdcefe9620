"""The streaming audit against the batch audit, for any split into micro-batches and after restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ordermend.operators import audit as A
from ordermend.plans.runtime import read_master, read_raw
from ordermend.sources.row_index import RowIndex
from ordermend.streaming import jobs as S


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder,cuts,batches_per_index", [("sf0.001", (), 64), ("odd", (0.1, 0.1, 0.7), 1)])
def test_streaming_audit(spark, tmp_path, folder, cuts, batches_per_index):
    raw, master = read_raw(spark, data_dir(folder)), read_master(spark, data_dir(folder))
    last = raw.agg(F.max("src_row")).first()[0]
    # A copy of the first row that comes at the very end.
    raw = raw.unionByName(raw.orderBy("src_row").limit(1).withColumn("src_row", F.lit(last + 1)))
    bounds = [-1, *[int(c * last) for c in cuts], last + 1]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        raw.where(F.col("src_row").between(low + 1, high)).write.parquet(f"{tmp_path}/in/{i}")
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(raw.schema).parquet(f"{tmp_path}/in/*")
            S.start_stream_audit(stream, master, f"{tmp_path}/state", buckets=4, batches_per_index=batches_per_index).awaitTermination()
        so_far = raw.where(F.col("src_row") <= high)
        assert rows(S.stream_flagged_rows(spark, f"{tmp_path}/state")) == rows(A.audit_flagged_rows(so_far, master))
    assert rows(S.stream_audit_result(spark, f"{tmp_path}/state")) == rows(A.audit_report(raw, master))


def test_repeating_a_batch_changes_nothing(spark, tmp_path):
    """A batch whose rows reached the index before the job failed is processed again."""
    hashed = A.row_flags(read_raw(spark, data_dir("sf0.001")), read_master(spark, data_dir("sf0.001")))
    index = RowIndex(spark, str(tmp_path / "index"), 4)
    before = index.first_seen(hashed).drop("known", "repeated")
    want = rows(before)
    index.add(before)
    again = index.first_seen(hashed)
    assert rows(again.drop("known", "repeated")) == want and again.where("NOT known").count() == 0
