"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``, each pair once. In every round each node moves to
    whichever of itself and its neighbours comes first in an order drawn anew, and the links
    follow. A fixed part of the nodes vanishes per round on average, whatever the graph's shape,
    so the rounds grow with the logarithm of its size.
    """
    left = stored(links.select("a", "b").where("a <> b"))
    moves = []
    while not left.isEmpty():
        salt = F.lit(len(moves))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct(F.xxhash64(salt, "b"), F.col("b"))
        step = stored(both.groupBy("a").agg(F.min(rank).alias("_first")).select(
            F.col("a").alias("node"), F.least("_first", F.struct(F.xxhash64(salt, "a").alias("col1"), F.col("a").alias("b")))["b"].alias("to")))
        moves.append(step)
        left = stored(
            left.join(step, left.a == step.node).select(F.col("to").alias("a"), "b")
            .join(step.toDF("node", "next"), F.col("b") == F.col("node")).select("a", F.col("next").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("at", F.col("node"))
    # Merged rather than broadcast: all these tables would be in the driver's memory at once.
    for step in moves:
        nodes = nodes.join(step.toDF("_from", "_to").hint("merge"), F.col("at") == F.col("_from"), "left").select(
            "node", F.coalesce("_to", "at").alias("at"))
    nodes = stored(nodes)
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")
