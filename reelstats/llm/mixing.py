"""Mix sources to target weights by choosing how often each document is taken.

A source's target over its size is the expected number of copies of each of its
documents. The whole part is taken as it is; the fractions are settled by
pivotal rounding: two documents meet, and one hands its fraction to the other
until one of them holds 0 or 1. The odds keep every document's expected copies,
and what is left of a block of documents meets the rests of other blocks in the
next round. Documents of similar size meet first, so that the words taken stay
near the target. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

# Documents that meet in one block, on average.
BLOCK = 256
# A whole copy, in the integers that fractions are counted in.
WHOLE = 1 << 30


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Split ``share`` times all sizes over the sources by weight.

    ``sizes`` has one row per source (source, source_size). Sources take the
    weights in order of their names, repeating them, null last. No target
    exceeds ``limit`` times its source's size; what is cut off goes to the
    others by weight. Sources are few, so they are ranked in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))
              .withColumn("cap", F.lit(float(limit)) * F.col("source_size"))
              .withColumn("full", F.col("cap") / F.col("weight")))
    # In the order in which targets reach their caps: the level at which the
    # rest is shared out if all sources before this one are full.
    order = everything.orderBy("full", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    ranked = (ranked.withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
              .withColumn("turn", F.row_number().over(order)))
    # The first that does not fill up sets the level; rounding may leave none.
    reached = F.min(F.when(F.col("level") <= F.col("full"), F.struct("turn", "level"))).over(everything).level
    level = F.coalesce(reached, F.max("full").over(everything))
    return ranked.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _meet(held: Column, other: Column) -> Column:
    """Let the document that holds a block's rest meet the next one."""
    a, b = held.rest, other.rest
    both = a + b
    coin = F.pmod(F.xxhash64(held.key, other.key), F.lit(WHOLE))
    low = both < WHOLE
    stays = F.when(low, coin * both < a * WHOLE).otherwise(coin * (2 * WHOLE - both) >= (WHOLE - b) * WHOLE)
    return F.struct(
        F.when(stays, held.key).otherwise(other.key).alias("key"),
        F.when(stays, held["size"]).otherwise(other["size"]).alias("size"),
        F.when(low, both).otherwise(both - WHOLE).alias("rest"),
        F.concat(held.done, F.array(F.struct(F.when(stays, other.key).otherwise(held.key).alias("key"),
                                             F.when(low, 0).otherwise(1).alias("won")))).alias("done"))


def _settle(units: DataFrame) -> DataFrame:
    """Round the fractions ``rest`` of each source's units to ``won``, 0 or 1."""
    settled = []
    while True:
        counted = units.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        last = (counted.agg(F.max("n")).first()[0] or 0) <= BLOCK
        # Size classes a quarter of a doubling wide, split where they are large.
        kind = F.lit(0) if last else F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
        classed = units.withColumn("kind", kind)
        splits = classed.groupBy(F.col("source").alias("s"), F.col("kind").alias("k")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("splits"))
        blocks = (classed.join(splits, F.expr("source <=> s AND kind = k"))
                  .select("source", "kind", F.pmod(F.xxhash64(F.lit(len(settled)), "key"), "splits").alias("block"),
                          F.struct("size", "key", "rest").alias("unit"))
                  .groupBy("source", "kind", "block").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units")))
        first = F.col("units")[0]
        start = F.struct(first.key.alias("key"), first["size"].alias("size"), first.rest.alias("rest"),
                         F.array().cast("array<struct<key:bigint,won:int>>").alias("done"))
        held = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _meet)
        met = stored(blocks.select("source", held.alias("held")).select("source", "held.*"), "rounding")
        settled.append(met.select(F.explode("done").alias("d")).select("d.*"))
        units = met.select("source", "size", "key", "rest")
        if last:
            won = F.pmod(F.xxhash64(F.lit(-1), "key"), F.lit(WHOLE)) < F.col("rest")
            return reduce(DataFrame.unionByName, [*settled, units.select("key", won.cast("int").alias("won"))])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: int = 2) -> DataFrame:
    """Choose how often each document goes into the mix.

    ``docs`` needs ``source`` and ``size`` (in words, not negative; null
    counts as 0). Returns one row per input row: ``row`` (the input columns as
    a struct), ``source_size``, ``target`` (of its source, see
    source_targets) and ``copies``, from 0 to ``limit``. The choice depends on
    the rows alone, so it is the same in every run. Rows equal in all columns
    are counted together and share their copies out.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(*docs.columns).alias("key"), "source", size.alias("size"))
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit), "targets")
    units = rows.groupBy("source", "size", "key").agg(F.count(F.lit(1)).alias("n"))
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * WHOLE)).otherwise(0).cast("long")
    units = stored(units.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s"))
                   .select("source", "size", "key", "n", "source_size", "target", (F.col("n") * rate).alias("rate"))
                   .withColumn("rest", F.col("rate") % WHOLE), "units")
    won = _settle(units.where("rest > 0").select("source", "size", "key", "rest"))
    taken = stored(units.join(won, "key", "left").select(
        "key", "n", "source_size", "target",
        (F.floor(F.col("rate") / WHOLE) + F.coalesce("won", F.lit(0))).cast("long").alias("copies")), "copies")
    result = rows.join(taken.where("n = 1"), "key").select("row", "source_size", "target", F.col("copies").cast("int"))
    repeated = taken.where("n > 1")
    if repeated.isEmpty():
        return result
    # Equal rows can stand for one another: rebuild them from one of each.
    copy = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")
    each = F.floor(F.col("copies") / F.col("n")) + F.when(F.col("i") < F.col("copies") % F.col("n"), 1).otherwise(0)
    return result.unionByName(rows.join(repeated, "key").dropDuplicates(["key"]).select("*", copy)
                              .select("row", "source_size", "target", each.cast("int").alias("copies")))
