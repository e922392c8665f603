"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node, root`` for every node
    with a link to another one; rows with nulls and self-links are ignored. Each pass
    hangs the neighbours of a node below its smallest neighbour, first those larger than
    the node, then those smaller; passes grow with the logarithm of the longest chain.
    Neighbour lists are never gathered: a pass is two minima and two joins, and its edges
    are checkpointed so that a lost executor repeats one pass only.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == mark:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        mark = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (larger.join(lowest, "hi").where("lo <> m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(lowest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint())
