"""Orders as units: linked tables of customers, orders and lines, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermend.operators.diagnostics import partially_rejected_orders


def most_common(rows: DataFrame, key: str, fields: list[str], order_col: str = "src_row") -> DataFrame:
    """For each ``key`` and field the value on most of its rows; of equally common ones that with the
    lowest ``order_col``. Values are counted before they meet, so a large group needs no large task."""
    tall = rows.select(key, order_col, F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.struct(*[(F.col(g) if g == f else F.lit(None).cast(rows.schema[g].dataType)).alias(g) for g in fields]).alias("value"))
        for f in fields])))
    counted = tall.groupBy(key, "field", "value").agg(F.count("*").alias("n"), F.min(order_col).alias("first"))
    best = lambda f: F.min(F.when(F.col("field") == f, F.struct((-F.col("n")).alias("n"), "first", "value")))["value"][f]
    return counted.groupBy(key).agg(*[best(f).alias(f) for f in fields])


def normalized_orders(clean: DataFrame, stage: DataFrame) -> DataFrame:
    """One row per order with a clean line: one customer, status, time and country, its totals, and the
    lines that it lost to rejection. An empty order id is one order."""
    facts = most_common(clean, "order_id", ["customer_email", "status", "ordered_at", "country"])
    totals = clean.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").cast("decimal(22,2)").alias("order_total"))
    lost = partially_rejected_orders(stage).select("order_id", "lost_lines")
    return facts.join(totals, "order_id").join(lost, "order_id", "left").na.fill(0, ["lost_lines"])


def order_customers(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per customer of ``orders``, with the name and city on most lines of these orders."""
    lines = clean.select("src_row", "order_id", "customer_name", "city").join(orders.select("order_id", "customer_email"), "order_id")
    return most_common(lines, "customer_email", ["customer_name", "city"])


def bought_together(valid: DataFrame) -> DataFrame:
    """Pairs of products with the number of orders that hold both, and how much more often than by
    chance that is (``lift``). Equal baskets are counted first and paired once."""
    baskets = valid.where("order_id <> ''").groupBy("order_id").agg(F.sort_array(F.collect_set("sku")).alias("skus")).groupBy("skus").agg(F.count("*").alias("n"))
    single = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("orders"))
    after = F.expr("slice(skus, _at + 2, size(skus))")
    pairs = baskets.select("n", "skus", F.posexplode("skus").alias("_at", "sku_a")).select("n", "sku_a", F.explode(after).alias("sku_b")).groupBy(
        "sku_a", "sku_b").agg(F.sum("n").alias("orders_together"))
    named = lambda side: single.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"))
    everything = baskets.agg(F.sum("n").alias("_all"))
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(named("a"), "sku_a").join(named("b"), "sku_b").crossJoin(everything).select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
