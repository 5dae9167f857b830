"""Clustering of vectors around centroids, by exact search that looks at coarse features first.

Vectors and centroids go through a Walsh-Hadamard transform in whole numbers. It
keeps distances (times the number of components), and its first coefficients,
in order of sign changes, hold the coarse differences. Squared differences are
added up from coarse to fine. A centroid whose sum already exceeds the whole
distance to another one is strictly worse and left out from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored
from reelstats.llm.whole_vectors import complete, matrix, scaled

# With components up to this, distances between transformed vectors fit into 64 bits.
_LIMIT = 1 << 21
# Vectors compared at a time.
_BLOCK = 4096


def walsh_matrix(size: int) -> np.ndarray:
    """The transform for a power of two, coarse features first. Applied twice in its order it gives ``size`` times the input."""
    natural = np.ones((1, 1), np.int64)
    while len(natural) < size:
        natural = np.block([[natural, natural], [natural, -natural]])
    return natural[np.argsort((natural[:, 1:] != natural[:, :-1]).sum(axis=1))]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid to each vector, the first one in ties, and its squared distance; both sides transformed."""
    size = vectors.shape[1]
    coarse = max(size // 8, 1)
    nearest, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for begin in range(0, len(vectors), _BLOCK):
        block = vectors[begin:begin + _BLOCK]
        sums = ((block[:, None, :coarse] - centroids[None, :, :coarse]) ** 2).sum(axis=2)
        likely = centroids[sums.argmin(axis=1)]
        limit = ((block - likely) ** 2).sum(axis=1)
        row, centroid = np.nonzero(sums <= limit[:, None])
        sums, done = sums[row, centroid], coarse
        while done < size:
            # Twice as many coefficients each time.
            sums = sums + ((block[row, done:2 * done] - centroids[centroid, done:2 * done]) ** 2).sum(axis=1)
            done *= 2
            left = sums <= limit[row]
            row, centroid, sums = row[left], centroid[left], sums[left]
        final = np.full((len(block), len(centroids)), np.iinfo(np.int64).max)
        final[row, centroid] = sums
        nearest[begin:begin + len(block)] = final.argmin(axis=1)
        distance[begin:begin + len(block)] = final.min(axis=1) // size
    return nearest, distance


def _transform(walsh: np.ndarray):
    def run(vectors: pa.Array) -> pa.Array:
        return pa.array(list((matrix(vectors) @ walsh.T).astype(np.int32)), pa.list_(pa.int32()))
    return run


def _cluster_sums(centroids: np.ndarray):
    """For the vectors of one task: how many are nearest to each centroid, and their sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("features"))
            nearest, _ = nearest_centroids(vectors, centroids)
            np.add.at(counts, nearest, 1)
            np.add.at(sums, nearest, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])
    return run


def _assign(centroids: np.ndarray):
    def run(features: pa.Array) -> pa.Array:
        nearest, distance = nearest_centroids(matrix(features), centroids)
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, vector: str = "embedding",
                    key: str = "vec_id", size: int = 64, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Group all vectors of ``size`` components, a power of two, around centroids.

    Components x count as floor(scale * x). The first centroids are the vectors
    whose ``key``, hashed with ``seed``, comes first (null keys last, ties by
    the vectors). Each round replaces a centroid by the mean of the vectors
    nearest to it, rounded down, and leaves one without any as it is.

    Rows drop out whose vector is null, has another length, or a null or
    non-finite component. Repeated rows count each. Fewer vectors than
    ``clusters`` give fewer centroids; without any the result is empty.

    Returns ``row`` (the other columns as a struct), ``cluster`` and
    ``distance`` (squared), and the centroids.
    """
    walsh = walsh_matrix(size)
    if len(walsh) != size:
        raise ValueError(f"{size} is not a power of two")
    whole = vectors.where(complete(vector) & (F.size(vector) == size)).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector]).alias("row"), scaled(vector, scale, _LIMIT).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"row.`{key}`").cast("string")), 256)
    start = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(len(start), size)
    transform = F.arrow_udf(_transform(walsh), "array<int>")
    features = stored(whole.select("row", transform("vector").alias("features")), "vector_features")
    for _ in range(rounds if len(start) else 0):
        found = features.select("features").mapInArrow(_cluster_sums(centroids @ walsh.T), "cluster long, n long, sums array<long>")
        # One row for every cluster at most.
        means = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
        centroids = centroids.copy()
        for r in means.collect():
            centroids[r.cluster] = (np.array(r.sums, np.int64) @ walsh // size) // r.n
    assign = F.arrow_udf(_assign(centroids @ walsh.T), "cluster int, distance long")
    return features.select("row", assign("features").alias("found")).select("row", "found.*"), centroids
