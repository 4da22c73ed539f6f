"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b): the smallest node it is linked with.

    In each round every node joins the neighbour, or itself, that a hash of
    the round puts first, and edges are drawn anew between the joined nodes.
    The hash keeps long chains from shrinking one node at a time, so the
    rounds grow with the logarithm of the graph.
    """
    edges = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), c.alias("to"))
        both = edges.union(edges.select("b", "a"))
        joins = stored(
            both.groupBy(F.col("a").alias("from")).agg(F.min(first(F.col("b"))).alias("best"))
            .select("from", F.least("best", first(F.col("from")))["to"].alias("to")), "joins")
        labels = stored(
            labels.join(joins, F.col("label") == F.col("from"), "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        to_a, to_b = joins.toDF("a", "to_a"), joins.toDF("b", "to_b")
        edges = stored(
            edges.join(to_a, "a").join(to_b, "b").where(F.col("to_a") != F.col("to_b"))
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
