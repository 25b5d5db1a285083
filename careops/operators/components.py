"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.sources.durable import durable


def connected_components(links: DataFrame) -> DataFrame:
    """Table (node, component) for links (a, b): component is the smallest node reachable.

    Alternates two steps until nothing changes. First every larger neighbour
    of a node is linked to the node's smallest neighbour, then every smaller one. The
    graph becomes one star for each component, in about as many rounds as the
    logarithm of its longest path. Only nodes that have a link are returned.
    """
    stars, before = durable(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24)).alias("h")).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(
            F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        stars = durable(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
