"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the smallest neighbour of u, or u itself."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); the component is its smallest node.

    Alternates two star contractions until the links stop changing: each node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows.  The number of rounds grows with the logarithm of the graph's size;
    each round is stored, and only a count and a checksum reach the driver.
    """
    pairs = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        mark = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = mark
        both = pairs.union(pairs.select("v", "u"))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _nearest(large)
        small = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(small.union(near.select("u", F.col("low").alias("v"))).distinct(), "links")
