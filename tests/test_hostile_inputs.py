"""Inputs that would abort a naive load; each must end in a reason, never an error."""

import pytest

from fixtures import AS_OF, master, raw_of, row
from ordermend.operators import cleanup as CL

CASES = [
    ({"status": None}, "status not recognized"),
    ({"order_id": None}, "order id missing"),
    ({"order_date": "2024-02-30 10:00:00"}, "order date not parseable"),
    ({"order_date": "2024-03-05 24:00:00"}, "order date not parseable"),
    ({"order_date": "2024-03-05T10:00:00"}, "order date not parseable"),
    ({"order_date": "2024-03-05 10:00:00 "}, "order date not parseable"),
    ({"quantity": "3000000000"}, "quantity missing or not positive"),
    ({"quantity": "2\n"}, "quantity missing or not positive"),
    ({"quantity": "+2"}, "quantity missing or not positive"),
    ({"quantity": "02"}, "quantity missing or not positive"),
    ({"quantity": "2.0"}, "quantity missing or not positive"),
    ({"unit_price": "100000000"}, "unit price not numeric"),
    ({"unit_price": "99999999.995"}, "unit price not numeric"),
    ({"unit_price": "free"}, "unit price not numeric"),
    ({"unit_price": "-1.00"}, "unit price not numeric"),
    ({"quantity": "1000", "unit_price": "99999999.00"}, "line total out of range"),
    ({"country": "\tPL"}, "country not recognized"),
    ({"customer_email": " "}, "customer email missing, not recoverable from the order"),
]


@pytest.mark.parametrize("changes,reason", CASES)
def test_single_row_reason(spark, changes, reason):
    r = CL.cleanup(raw_of(spark, [row(1, **changes)]), master(spark), AS_OF)
    got = [x["reason"] for x in r.rejects.collect()]
    assert got == [reason]
    assert r.clean.count() == 0


def test_daylight_saving_gap_time_is_kept(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        r = CL.cleanup(raw_of(spark, [row(1, order_date="2024-03-31 02:30:00")]), master(spark), AS_OF)
        clean = r.clean.collect()
        log = r.log.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(clean[0]["ordered_at"]) == "2024-03-31 02:30:00"
    assert log == []
