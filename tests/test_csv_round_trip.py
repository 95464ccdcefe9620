"""An export written as CSV text and read back keeps NULL, empty and padded values."""

from fixtures import hand_raw, raw_of, row
from ordermend.sources.export import read_export, write_export_csv


def test_round_trip(spark, tmp_path):
    # Made-up rows with awkward text: quotes, commas, a line feed, padding, empties and NULLs.
    extra = [row(101, customer_name=' "Quoted", Name ', city="  "), row(102, quantity="2\n", unit_price=""),
             row(103, country=None, category="", product_name="a\\Nb")]
    raw = hand_raw(spark).unionByName(raw_of(spark, extra))
    path = str(tmp_path / "export_csv")
    write_export_csv(raw, path)
    back = read_export(spark, path, fmt="csv")
    assert sorted(back.collect()) == sorted(raw.collect())
