"""A stored index of all rows seen so far, to recognize a repeated row however late it comes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.operators.duplicates import ROW_HASHES


class RowIndex:
    """The hashes of different rows, with the lowest ``src_row`` of each (``_first``).

    The Parquet files under ``location`` are bucketed by the hashes, so joining new rows with the index
    moves only the new ones. Opening a folder that holds an index continues it, in any session;
    ``buckets`` must then be the number it was made with.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int):
        self.buckets, self.name = buckets, f"row_index_{uuid.uuid4().hex}"
        self.spark = spark
        keys = ", ".join(ROW_HASHES)
        spark.sql(f"CREATE TABLE {self.name} ({' bigint, '.join(ROW_HASHES)} bigint, _first bigint) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, rows: DataFrame) -> None:
        rows.select(*ROW_HASHES, "_first").repartition(self.buckets, *ROW_HASHES).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def first_seen(self, hashed: DataFrame) -> DataFrame:
        """For each different row of ``hashed``: ``_first``, its lowest ``src_row`` here and in the index,
        ``known``, whether the index has it, and ``repeated``, whether it has an equal."""
        own = hashed.groupBy(*ROW_HASHES).agg(F.min("src_row").alias("_own"), F.count("*").alias("_n"))
        known = F.col("_first").isNotNull()
        # Dealt out like the index, which then stays where it lies, whatever the number of shuffle partitions.
        return own.repartition(self.buckets, *ROW_HASHES).join(self.table().hint("merge"), list(ROW_HASHES), "left").select(
            *ROW_HASHES, F.least("_own", "_first").alias("_first"), known.alias("known"), (known | (F.col("_n") > 1)).alias("repeated"))
