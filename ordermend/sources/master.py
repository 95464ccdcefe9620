"""The product master: the authority for product names and categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MasterValidationError(ValueError):
    """The product master breaks its contract; no job may use it."""


@dataclass(frozen=True)
class ProductMaster:
    """A validated product master and its measured size."""

    df: DataFrame
    rows: int


def validate_master(df: DataFrame) -> ProductMaster:
    """Check that no column is NULL and no sku repeats (byte-exact), in one job.

    Raises MasterValidationError on a violation, so nothing downstream is published.
    """
    df = df.select("sku", "product_name", "category", F.col("list_price").cast("decimal(10,2)").alias("list_price"))
    any_null = F.col("sku").isNull() | F.col("product_name").isNull() | F.col("category").isNull() | F.col(
        "list_price"
    ).isNull()
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_rows"),
        F.count("sku").alias("skus"),
        F.count_distinct("sku").alias("distinct_skus"),
    ).first()
    repeated = stats["skus"] - stats["distinct_skus"]
    if stats["null_rows"]:
        raise MasterValidationError(f"product master has {stats['null_rows']} rows with a NULL column")
    if repeated:
        raise MasterValidationError(f"product master has {repeated} repeated sku values")
    return ProductMaster(df, int(stats["rows"]))


def load_master(spark: SparkSession, path: str, fmt: str = "parquet") -> ProductMaster:
    """Read and validate the product master stored at ``path``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema("sku string, product_name string, category string, list_price string")
    return validate_master(reader.load(path))


def as_master(master: ProductMaster | DataFrame) -> ProductMaster:
    return master if isinstance(master, ProductMaster) else validate_master(master)
