"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.store import write_and_reread


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Each round links all neighbours of a node to their smallest one, first the
    larger neighbours and then the smaller.  Groups shrink to stars in a number of
    rounds that grows with the logarithm of their length, and the rounds go on
    until nothing changes.
    """
    def star(edges: DataFrame) -> DataFrame:
        """Neighbours of every node ``a``, linked to the smallest of them and ``a``."""
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return edges.join(least, "a")

    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = write_and_reread(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while mark != (mark := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        large = star(both(edges)).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = write_and_reread(large, "links")
        small = star(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            small.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
        edges = write_and_reread(small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
