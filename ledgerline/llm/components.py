"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.writer import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two bigint columns, a and b, in any direction; repeated edges
    and loops do no harm. Each round links every node's larger neighbours to its
    smallest one, then its smaller neighbours likewise, until only stars are
    left; the number of rounds grows with the logarithm of the longest path. No
    node's neighbours ever meet in one row or task, and each round's edges are
    written, so lineage stays short.

    Returns node and root, for nodes that have an edge to another node and aren't roots themselves.
    """
    edges = edges.where("a <> b").select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        parents = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(parents, "a", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
