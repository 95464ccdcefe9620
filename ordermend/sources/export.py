"""Reading the raw export with every field as untouched text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend import schemas
from ordermend.functions import rules


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export: ``src_row`` plus the twelve text columns, nothing trimmed or typed.

    Parquet input must already carry ``src_row``. CSV input (as written by
    ``write_export_csv``) keeps white space and empty strings and reads ``\\N`` as NULL; a
    field whose text is exactly ``\\N`` therefore also reads as NULL. Delivered files that
    tell quoted from unquoted ``\\N`` go through ``ordermend.sources.export_files``.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.schema(schemas.RAW_EXPORT)
            .option("header", True)
            .option("nullValue", "\\N")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return df.select(F.col("src_row").cast("bigint"), *[F.col(c).cast("string") for c in rules.EXPORT_COLUMNS])


def write_export_csv(raw: DataFrame, path: str) -> None:
    """Write an export as CSV text that ``read_export(..., fmt="csv")`` reads back unchanged:
    NULL as ``\\N``, empty strings quoted, white space kept, every field as text."""
    (raw.select("src_row", *rules.EXPORT_COLUMNS).write.mode("errorifexists")
     .option("header", True)
     .option("nullValue", "\\N")
     .option("emptyValue", '""')
     .option("quoteAll", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def export_counts(raw: DataFrame, master: DataFrame) -> DataFrame:
    """One row: products in the master, export rows (repeats included), distinct non-NULL orders."""
    products = master.agg(F.count(F.lit(1)).alias("products"))
    export = raw.agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_distinct("order_id").alias("orders"),
    )
    return products.crossJoin(export).select("products", "export_rows", "orders")
