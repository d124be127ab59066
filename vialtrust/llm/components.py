"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b) with the smallest node it is connected to.

    Alternates two steps until the edges stop changing: each node hands its smallest
    neighbour first to its larger and then to its smaller neighbours. The number of rounds
    grows with the logarithm of the longest path, and all work is joins and minima, so no
    component is ever gathered in one place. Returns (node, component); an empty table
    gives an empty result.
    """
    current = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a <> b").distinct()
    current = stored(current, "edges")
    while not _only_stars(current):
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a and b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b")
        )
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(
            smaller.union(least.select("a", "least")).where("a <> b").distinct(), "edges"
        )
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return labels.union(roots).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """True if each node has one edge to a smaller node, which itself has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").isEmpty()
