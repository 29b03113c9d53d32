"""Connected components of a large, possibly skewed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``), every node with ``component``, the smallest node it can reach.

    Alternates two steps that tie neighbours to ever smaller nodes until each component is a star
    around its smallest one, which takes a number of passes that grows with the logarithm of the
    graph. Minima are aggregated before the shuffle, so a node may have any number of links.
    """
    edges = _ordered(links.select("a", "b"))
    before = None
    while True:
        edges = materialize(edges, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = _ordered(edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = _ordered(larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(smallest.select("a", F.col("least").alias("b"))))
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component")).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
