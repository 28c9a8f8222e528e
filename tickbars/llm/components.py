"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node, component`` of every node in ``a, b``; a component is named by its least node.

    In turn, every node's larger neighbours and then its smaller ones are linked
    to the least node around it, until each node has a single link to the least
    node of its component. The number of rounds grows with the logarithm of the
    longest path, and every round is written, so no lineage builds up.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = stored(edges.distinct(), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component")
        )
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(lowest, "node")
        small = small.select(F.col("component").alias("node"), F.col("least").alias("component")).where(
            "node <> component"
        )
        found = small.unionByName(lowest.withColumnRenamed("least", "component")).distinct()
        found = stored(found, f"{name}-{turn}")
        if found.exceptAll(edges).isEmpty() and edges.exceptAll(found).isEmpty():
            roots = found.select("component").distinct().select(F.col("component").alias("node"), "component")
            return found.unionByName(roots)
        edges = found


def merge(groups: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """The components that further links ``a, b`` make of those known."""
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(links.unionByName(known), name)
