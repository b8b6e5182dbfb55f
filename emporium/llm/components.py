"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row per linked node: node, component (the smallest node it can reach).

    The smallest node of a component has no row.  Every turn hangs the neighbours of a node on the smallest of
    them, first the larger neighbours, then the smaller ones, until each component is a star around its
    smallest node.  The number of turns grows with the logarithm of the longest chain.  NULL nodes and
    links of a node to itself are ignored.
    """
    edges = settled(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(small.union(least.select("a", F.col("m").alias("b"))).distinct())
