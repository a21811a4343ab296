"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbridge.llm.work import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to its component's smallest
    node, or is such a smallest node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of
    ``links`` (columns a and b, any order, repeats allowed).

    Alternating star steps: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Each step is a grouped
    minimum and a join, so that no neighbourhood is collected; a few steps
    do, as the distance to the smallest node shrinks by a factor each time.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "large_stars")
        down = large.join(_least_neighbour(large), "a")
        small = down.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(_least_neighbour(large).withColumnRenamed("least", "b"))
        links = stored(small.distinct(), "small_stars")
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
