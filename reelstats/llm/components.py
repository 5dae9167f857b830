"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has another."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("low")),
                                          F.struct(F.col("root").alias("id"), F.lit(0).alias("low")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("low").alias("n"), F.min("low").alias("low")).where("n > 1 OR (n = 1 AND low = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node but the roots themselves.

    ``links`` has two columns of node ids in any order; self-links and repeats
    are ignored. The root of a component is its smallest node. Every round
    points each node's larger neighbours, then the node and its smaller ones,
    at the smallest neighbour, until all nodes point at their root. Only
    minima are gathered by node, so a node with very many links is no burden.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.where(a != b)
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = stored(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "links")
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("l"))
                 .select("l.*").where("node != root").distinct())
        links = stored(small, "links")
    return links
