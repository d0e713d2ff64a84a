"""Connected components of a large link table by a union-find in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.session import checkpoint_root


def are_stars(links: DataFrame) -> bool:
    """Whether each node is either a root or linked with one root and nothing else."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return ends.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns a and b); root is the smallest node reached.

    Each round points every node at the smallest neighbour of its neighbours and
    shortens the paths, first over all links, then over those to smaller nodes,
    until all links lead straight to a root. A star is done in one round and a chain in
    about the logarithm of its length. Rounds are saved in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not are_stars(links):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a")
        links = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("a", "low")).where("a != b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
