"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (columns ``a``, ``b``).

    Each round points all neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, until every component is a star around
    its smallest member. Rounds grow with the logarithm of the longest chain, and
    a node's neighbours are never gathered.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pointed = both.join(least, "a")
        if larger:
            out = pointed.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = pointed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return out.filter(F.col("a") != F.col("b")).distinct()

    downward = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = stored(downward(links), "component_links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = stored(star(downward(star(edges, larger=True)), larger=False), "component_links")
    rest = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return rest.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
