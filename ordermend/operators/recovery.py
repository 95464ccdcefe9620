"""Rejected rows whose missing or unknown value the rest of the data reveals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import columns as C
from ordermend.operators.cleanup import clean_values, reject_reason
from ordermend.operators.standardize import enrich_from_master
from ordermend.sources.master import ProductMaster, as_master


def _only(value: Column, name: str) -> Column:
    """The value that all rows of a group agree on, NULLs aside; NULL if they don't."""
    return F.when(F.min(value) == F.max(value), F.min(value)).alias(name)


def recover_rejects(stage: DataFrame, master: ProductMaster | DataFrame, as_of: str | None = None) -> DataFrame:
    """Rejected rows that are clean lines after these repairs, with their ``reason`` before.

    An unknown sku becomes the only one in the master with the row's product name. An unknown
    country becomes the only one of the customer's other rows. A missing order id becomes the only
    one that the customer has at the same time. Repairs never build on each other.
    """
    name = lambda c: F.lower(F.trim(c))
    master = as_master(master)
    skus = master.df.groupBy(name("product_name").alias("_name")).agg(_only(F.col("sku"), "_sku"))
    rejected = materialize(stage.where(F.col("reason").isNotNull() & ~F.col("is_copy")))

    def of_customers(missing: Column, keys: list[str], value: Column, found: str) -> DataFrame:
        """What the rows of the customers concerned agree on; only these rows are grouped."""
        concerned = rejected.where(missing).select(*keys).distinct()
        return stage.select(*keys, value.alias(found)).join(concerned, keys, "left_semi").groupBy(*keys).agg(_only(F.col(found), found))

    countries = of_customers(F.col("country_n").isNull(), ["email_final"], F.col("country_n"), "_country")
    orders = of_customers(F.col("order_id").isNull(), ["email_final", "ordered_at"], F.nullif("order_id", F.lit("")), "_order")
    repaired = (
        rejected.join(skus, name("product_name") == F.col("_name"), "left")
        .join(countries, "email_final", "left").join(orders, ["email_final", "ordered_at"], "left")
        .withColumns({
            "sku": F.when(F.col("sku_known"), F.col("sku")).otherwise(F.coalesce("_sku", "sku")),
            "country_n": F.coalesce("country_n", "_country"), "order_id": F.coalesce("order_id", "_order")})
        .drop("sku_known", "master_name", "master_category")
    )
    still = reject_reason(C.as_of_literal(as_of))
    return enrich_from_master(repaired, master).where(still.isNull()).select(*clean_values(), "reason")
