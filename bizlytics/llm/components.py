"""Connected components of an edge table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.sources.sinks import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``. Each round ties every node to
    the smallest one it can see, first from its larger, then from its smaller
    neighbours, until only stars are left; the rounds grow with the logarithm of
    the longest path. A node's neighbours are reduced by partial minima, so that
    one with very many does not gather them in a task.
    """
    links = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while (now := checksum(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = materialise(up.where("a <> b").distinct())
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = (up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(lowest.select("a", F.col("low").alias("b"))))
        links = materialise(down.where("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
