"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for all nodes of ``links`` (``a``, ``b``), the component being its
    smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest node it
    knows of, which halves distances and leaves a star for each component. Links are written to the
    shared folder between rounds and never come to the driver.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(near, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        after = written(smaller.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        # A node with one smaller neighbour that has none itself: a star.
        parents = after.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        unsettled = parents.where("n > 1").select("a").unionByName(parents.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a"))
        edges = after
        if unsettled.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
