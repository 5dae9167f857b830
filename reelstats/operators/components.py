"""Groups of things that links hold together, over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_members(members: DataFrame, item: str, group: str) -> DataFrame:
    """``item`` and ``root``, the smallest item that shared groups connect it to.

    ``members`` says which items are in which groups. Items are connected if
    they share a group, or each is connected to a third. Items without a group
    get no row. An item points at a smaller one of its component, at first the
    smallest of one of its groups. In every round, where an item points at
    several, these are pointed at the smallest of them, and then everything at
    what its target points at. Paths to the root halve, so long chains take
    few rounds. Only minima are gathered, never the members of a group.
    """
    first = members.groupBy(group).agg(F.min(item).alias("root"))
    links = _stored(members.join(first, group).select(F.col(item).alias("item"), "root").distinct())
    while True:
        least = links.groupBy("item").agg(F.min("root").alias("least"))
        # An item's other targets are in its component too: link them to the least one.
        linked = (links.join(least, "item").select(
            F.explode(F.array(F.struct("item", F.col("least").alias("root")), F.struct(F.col("root").alias("item"), F.col("least").alias("root")))).alias("l"))
            .select("l.*").distinct())
        linked = _stored(linked)
        target = linked.groupBy(F.col("item").alias("root")).agg(F.min("root").alias("next"))
        shorter = _stored(linked.join(target, "root").select("item", F.col("next").alias("root")).distinct())
        if shorter.exceptAll(links).isEmpty() and links.exceptAll(shorter).isEmpty():
            return shorter.withColumnRenamed("item", item)
        links = shorter
