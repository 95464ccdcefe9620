"""Session settings and input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermend.sources.export import read_export
from ordermend.sources.master import ProductMaster, load_master

# Adaptive execution settings that build_session turns on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ordermend",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for command-line runs and notebooks: adaptive execution on, the web UI off,
    and a UTC session zone (results never depend on it, but logs read better)."""
    b = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "sales_export"))


def read_master(spark: SparkSession, data_dir: str) -> ProductMaster:
    return load_master(spark, table_path(data_dir, "product_master"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
