"""Connected components of a large, distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadbay.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the
    integer columns ``a`` and ``b`` of ``links``.

    Every round merges each node into the neighbour that comes first in a
    random order and carries on with the links between merged nodes, so the
    graph shrinks by a constant factor whatever its shape: long chains and
    stars with very many links take a few rounds. Nothing but one bit a round
    reaches the driver.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    merged = nodes.select("id", F.col("id").alias("node"))
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))

        def order(node: str) -> F.Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))

        into = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("next"))
                      .select("node", F.least(order("node"), F.col("next"))["node"].alias("into")), "merges")
        links = stored(
            links.join(into.toDF("a", "a_into"), "a").join(into.toDF("b", "b_into"), "b")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .where("a <> b").distinct(), "links")
        merged = stored(merged.join(into, "node", "left")
                        .select("id", F.coalesce("into", "node").alias("node")), "merged")
        turn += 1
    smallest = merged.groupBy("node").agg(F.min("id").alias("component"))
    return merged.join(smallest, "node").select("id", "component")
