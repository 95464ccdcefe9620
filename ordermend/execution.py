"""Materializing a DataFrame that several consumers read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new path inside the session's checkpoint folder, which all executors can reach.

    The folder is the one that ``spark.checkpoint.dir`` names. Where that is unset, as on a
    single machine, a temporary folder becomes the session's checkpoint folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoint-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def write_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table, compressed with Zstandard, as it may stay for long."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared folder, and read it from there.

    Consumers start from the files and read only the columns they need, a lost executor costs
    only its running tasks, and no executor memory stays occupied. The files live as long as
    the session's checkpoint folder.
    """
    path = shared_folder(df.sparkSession)
    write_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
