"""Near-duplicate vectors by quantised random projections.

Normalised vectors whose cosine is high lie close together. In each of TABLES
tables, PROJECTIONS random directions are cut into steps of WIDTH at a random
offset; vectors with the same step in all of them share a bucket. Vectors of a
bucket are compared exactly, a block against a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.storage import stored

# At a cosine of 0.9 a pair shares a bucket of one table with a probability of
# about 0.33, and of some table with one of 0.99.
TABLES, PROJECTIONS, WIDTH = 12, 4, 1.5
# Vectors of a bucket that are compared with one another in one step.
BLOCK = 512


def _usable(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Numbers of the rows that hold finite vectors other than zero, and those vectors."""
    values = vectors.to_pylist()
    good = [i for i, v in enumerate(values) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    return np.array(good, np.int64), [np.asarray(values[i], float) for i in good]


def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(size))
    return rng.normal(size=(size, TABLES * PROJECTIONS)), rng.uniform(0, WIDTH, TABLES * PROJECTIONS)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good, vectors = _usable(batch.column("vector"))
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            rows = good[sizes == size]
            units = np.stack([v for v in vectors if len(v) == size])
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            directions, offsets = _directions(int(size))
            steps = np.floor((units @ directions + offsets) / WIDTH).astype(np.int64).reshape(len(rows), TABLES, PROJECTIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(rows)), pa.array(list(units), pa.list_(pa.float64())),
                 pa.array([[[int(size), t, *s] for t, s in enumerate(row)] for row in steps.tolist()], pa.list_(pa.list_(pa.int64())))],
                ["node", "unit", "buckets"])


def _members(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a block and their vectors, one a row."""
    nodes = block.values.field("node").to_numpy(zero_copy_only=False)
    return nodes, block.values.field("unit").flatten().to_numpy(zero_copy_only=False).reshape(len(nodes), -1)


def _close(least: float):
    """Compare the two blocks of every row; return the pairs that are close."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, same in zip(batch.column("x"), batch.column("y"), batch.column("same"), strict=True):
                (a, units), (b, others) = _members(x), _members(y)
                i, j = np.nonzero(units @ others.T >= least)
                i, j = a[i], b[j]
                if same.as_py():
                    i, j = i[i < j], j[i < j]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(i, j)), pa.array(np.maximum(i, j))], ["a", "b"])
    return run


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group them.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach) and ``kept``, true where
    both ids are equal. Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing and are kept; so do vectors of
    different lengths with one another. Equal vectors are compared once.
    Buckets of any size are compared whole, in pairs of blocks.
    """
    rows = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("h"))
    # Equal vectors are one node that stands for several rows.
    nodes = stored(rows.groupBy("h", F.col("embedding").alias("vector"))
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    units = stored(nodes.select("node", "vector").mapInArrow(
        _buckets, "node bigint, unit array<double>, buckets array<array<bigint>>"), "buckets")
    posts = units.select("node", "unit", F.explode("buckets").alias("bucket"))
    sizes = posts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = stored(posts.join(sizes, "bucket")
                    .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)).cast("int"))
                    .groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "unit")).alias("x")), "blocks")
    pairs = blocks.join(blocks.toDF("bucket", "other", "y"), "bucket").where("block <= other")
    links = stored(pairs.select("x", "y", (F.col("block") == F.col("other")).alias("same"))
                   .mapInArrow(_close(least), "a bigint, b bigint").distinct(), "links")
    copies = nodes.select("node", "copies")
    degrees = (links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
               .select(F.col("l.a").alias("to"), F.col("l.b").alias("node")).join(copies, "node")
               .groupBy(F.col("to").alias("node")).agg(F.sum("copies").alias("others")))
    named = nodes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first").alias("component"))
    usable = units.select("node", F.lit(True).alias("usable"))
    named = (named.join(names, "root").join(degrees, "node", "left").join(usable, "node", "left")
             .select("h", "vector", "component", "usable", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = rows.join(named, (rows.h == named.h) & rows.embedding.eqNullSafe(named.vector), "left")
    return joined.select("vec_id", F.when(F.col("usable"), F.col("links")).otherwise(0).cast("long").alias("n_links"),
                         F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id")
                         ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
