"""The streaming cleanup writes what a delivery changes, and nothing else again. All rows are made up."""

from fixtures import AS_OF, master, raw_of, row
from ordermend.sources.master import validate_master
from ordermend.streaming import jobs as S


def test_a_delivery_rewrites_only_the_orders_it_touches(spark, tmp_path):
    products, state = validate_master(master(spark)), f"{tmp_path}/state"
    others = [row(n, order_id=f"other-{n}") for n in range(10, 60)]
    first = [row(1, order_id="A", customer_email=None), *others]
    later = [row(2, order_id="A", customer_email="a@x.example", quantity="2")]
    for i, delivery in enumerate((first, later)):
        rows = raw_of(spark, delivery)
        rows.write.parquet(f"{tmp_path}/input/delivery={i}")
        S.start_stream_cleanup(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/input/*"), products, state, AS_OF).awaitTermination()
        rejects = [tuple(r) for r in S.stream_cleanup_table(spark, state, "rejects").collect()]
        assert [n for n, _ in rejects] == ([1] if i == 0 else [])
    clean = {r["src_row"]: r["customer_email"] for r in S.stream_cleanup_table(spark, state, "clean").collect()}
    assert sorted(clean) == [1, 2, *range(10, 60)] and clean[1] == clean[2] == "a@x.example"
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{state}/results/clean").count() == len(clean)
