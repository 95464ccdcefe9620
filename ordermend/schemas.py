"""Declared schemas of inputs and outputs. Raw schemas are never inferred: inference would
erase the very defects the audit looks for."""

from pyspark.sql import types as T

from ordermend.functions import rules

RAW_EXPORT = T.StructType(
    [T.StructField("src_row", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in rules.EXPORT_COLUMNS]
)

PRODUCT_MASTER = T.StructType([
    T.StructField("sku", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("list_price", T.DecimalType(10, 2), False),
])

EXPORT_TEXT = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

CLEAN_COLUMNS = (
    "src_row", "order_id", "ordered_at", "status", "customer_email", "customer_name", "country",
    "city", "sku", "product_name", "category", "quantity", "unit_price", "line_total",
)
