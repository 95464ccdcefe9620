"""Exact distinct counts that can be merged: orders and customers of any months and countries.

Counting distinct values over a longer period means reading its lines again, as customers return.
Here every order and customer gets a small whole number once. Each month and country keeps the
sets of its numbers as bitmaps of 4 KB, and the union of such sets gives the exact count of any
selection. A line that comes late changes only the sets of its month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import columns as C
from ordermend.operators.ordering import number_in_order
from ordermend.streaming.ledger import BatchLedger

MEMBERS = {"order": "order_id", "customer": "customer_email"}
IDS_DDL = "kind string, value string, id bigint"
SETS_DDL = "month date, country string, kind string, part bigint, members binary, _m int"
SUMS_DDL = "month date, country string, revenue decimal(22,2), units bigint, _m int"
CELL = ("month", "country")


class SalesCube:
    """Revenue, units and the sets of orders and customers per month and country, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ledger = spark, BatchLedger(spark, root)

    def _numbered(self, members: DataFrame, batch_id: int, attempt: str) -> tuple[DataFrame, int]:
        """Numbers for all of ``members``, and the last one given. New ones are stored, in the order of
        their first months, so that a month's orders fill few bitmaps."""
        known, last = self.ledger.read_all("ids", IDS_DDL), self.ledger.last("ids")
        last = last["last_id"] if last else 0
        new = members.groupBy("kind", "value").agg(F.min("month").alias("_month")).join(known, ["kind", "value"], "left_anti")
        numbers = number_in_order(
            new.withColumn("_hash", F.md5("value")), ["kind", "_month", "_hash", "value"],
            {"_kind": F.col("kind"), "_from": F.col("_month"), "_part": F.substring("_hash", 1, 2)}, "_n")
        self.ledger.write("ids", batch_id, attempt, numbers.select("kind", "value", (F.col("_n") + last).alias("id")))
        given = self.spark.read.schema(IDS_DDL).parquet(self.ledger.path("ids", batch_id, attempt))
        return known.unionByName(given), given.agg(F.max("id")).first()[0] or last

    def _merge(self, name: str, new: DataFrame, ddl: str, keys: list[str], merged: dict, batch_id: int, attempt: str) -> dict[int, int]:
        """Merge ``new`` into the months that it touches and write these months anew."""
        new = materialize(new.withColumn("_m", F.year("month") * 12 + F.month("month")))
        touched = [r[0] for r in new.select("_m").distinct().collect()]
        both = self.ledger.read_buckets(name, ddl, touched).unionByName(new) if touched else new
        return self.ledger.write_buckets(name, batch_id, attempt, both.groupBy(*keys, "_m").agg(*[f(c).alias(c) for c, f in merged.items()]), "_m")

    def add(self, valid: DataFrame, batch_id: int) -> None:
        """Add valid sales lines. A ``batch_id`` that was added before is skipped, so this can run in
        ``foreachBatch`` and be repeated after a failure."""
        if self.ledger.committed(batch_id):
            return
        attempt = self.ledger.new_attempt()
        lines = valid.withColumn("month", C.month_start("ordered_at"))
        members = materialize(lines.select(*CELL, C.unpivot_rows([(k, F.col(c)) for k, c in MEMBERS.items()], ["kind", "value"])).distinct())
        ids, last_id = self._numbered(members, batch_id, attempt)
        sets = members.join(ids, ["kind", "value"]).groupBy(*CELL, "kind", F.bitmap_bucket_number("id").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("members"))
        sums = lines.groupBy(*CELL).agg(F.sum("line_total").cast("decimal(22,2)").alias("revenue"), F.sum("quantity").alias("units"))
        self.ledger.commit(batch_id, attempt, ["ids"], {"last_id": last_id}, {
            "sets": self._merge("sets", sets, SETS_DDL, [*CELL, "kind", "part"], {"members": F.bitmap_or_agg}, batch_id, attempt),
            "sums": self._merge("sums", sums, SUMS_DDL, list(CELL), {
                "revenue": lambda c: F.sum(c).cast("decimal(22,2)"), "units": F.sum}, batch_id, attempt)})

    def totals(self, by: Sequence[str] = (), select: Callable[[DataFrame], DataFrame] = lambda cells: cells) -> DataFrame:
        """Revenue, units and the exact numbers of different orders and customers, per ``by``.

        ``select`` is applied to the cells first. It may keep some months or countries, and add the
        columns named in ``by``. No sales line is read.
        """
        sets = select(self.ledger.read_buckets("sets", SETS_DDL)).groupBy(*by, "kind", "part").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
        sums = select(self.ledger.read_buckets("sums", SUMS_DDL))
        counts = [F.when(F.col("kind") == kind, F.col("n")).alias(f"{kind}s") for kind in MEMBERS]
        return sets.select(*by, *counts).unionByName(sums.select(*by, "revenue", "units"), allowMissingColumns=True).groupBy(*by).agg(
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("units").alias("units"),
            *[F.coalesce(F.sum(f"{kind}s"), F.lit(0)).alias(f"{kind}s") for kind in MEMBERS])


def with_all_periods(cells: DataFrame) -> DataFrame:
    """Each cell once for its month, quarter and year and for all time, for its country and for all."""
    periods = [(p, F.trunc("month", p)) for p in ("month", "quarter", "year")] + [("all", F.lit(None).cast("date"))]
    return cells.select("*", C.unpivot_rows(periods, ["period", "period_start"])).withColumn(
        "area", F.explode(F.array("country", F.lit("all"))))
