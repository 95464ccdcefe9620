"""Small hand-built export tables. All names, e-mails and orders are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from ordermend.schemas import PRODUCT_MASTER, RAW_EXPORT

COLUMNS = ("order_id", "order_date", "status", "customer_email", "customer_name", "country", "city", "sku",
           "product_name", "category", "quantity", "unit_price")

BASE = {
    "order_date": "2024-03-05 10:00:00", "status": "paid", "customer_email": "a@example.com",
    "customer_name": "Ann Lee", "country": "Poland", "city": "Warsaw", "sku": "SKU-1",
    "product_name": "Desk lamp", "category": "Home", "quantity": "2", "unit_price": "10.00",
}

AS_OF = "2026-10-01 00:00:00"

# Differences from the base row per src_row, and the expected outcome of each row
# (None for clean, else the reject reason) and its logged columns.
HAND_ROWS = {
    1: ({}, None, set()),
    2: ({"order_id": "O1"}, "exact duplicate of an earlier row", set()),
    3: ({"order_date": "05.03.2024 10:00"}, None, {"order_date"}),
    4: ({"order_date": "2024/03/05"}, "order date not parseable", set()),
    5: ({"order_date": "2030-01-01 00:00:00", "sku": "X"}, "order date in the future", set()),
    6: ({"order_date": AS_OF}, None, set()),
    7: ({"status": " Canceled "}, None, {"status"}),
    8: ({"status": "returned"}, "status not recognized", set()),
    9: ({"country": " pl"}, None, {"country"}),
    10: ({"country": None}, "country not recognized", set()),
    11: ({"city": ""}, None, {"city"}),
    12: ({"city": " Warsaw "}, None, {"city"}),
    13: ({"city": None}, None, set()),
    14: ({"sku": "sku-1"}, "SKU not in product master", set()),
    15: ({"product_name": None, "category": "Tech"}, None, {"product_name", "category"}),
    16: ({"quantity": " 2"}, "quantity missing or not positive", set()),
    17: ({"quantity": "0"}, "quantity missing or not positive", set()),
    18: ({"unit_price": "$10,5"}, None, {"unit_price"}),
    19: ({"unit_price": "1,234.56"}, "unit price not numeric", set()),
    20: ({"unit_price": "0"}, None, {"unit_price"}),
    21: ({"customer_email": " A@Example.com"}, None, {"customer_email"}),
    22: ({"customer_email": ""}, None, {"customer_email"}),
    23: ({"order_id": "O22", "sku": "X"}, "SKU not in product master", set()),
    24: ({"customer_email": None}, "customer email missing, not recoverable from the order", set()),
    25: ({"customer_name": " Ann Lee "}, None, set()),
    26: ({"product_name": "desk lamp", "category": ""}, None, {"product_name", "category"}),
}


def row(src_row: int, **changes) -> tuple:
    values = {"order_id": f"O{src_row}", **BASE, **changes}
    return (src_row, *[values[c] for c in COLUMNS])


def hand_raw(spark: SparkSession):
    return spark.createDataFrame([row(n, **diff) for n, (diff, _, _) in HAND_ROWS.items()], RAW_EXPORT)


def master(spark: SparkSession):
    return spark.createDataFrame([("SKU-1", "Desk lamp", "Home", Decimal("10.00"))], PRODUCT_MASTER)


def raw_of(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_EXPORT)
