"""Compression of vectors to a few codes each, by a codebook for every part of a vector.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry in the codebook of its position. Codebooks are fitted on all
parts. Equal parts are counted first; the distinct ones, in lexicographic order,
are the leaves of a tree whose branches are shared first components. The tree is
walked depth first, and the distances from a branch to all entries, summed over
the components so far, are computed once for all parts beneath it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored
from reelstats.llm.whole_vectors import complete, matrix, scaled

# Neighbouring leaves that are visited together.
_LEAVES = 1024
# With components up to this, distances fit into 64 bits.
_LIMIT = 1 << 25


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each of the sorted ``parts``, the first one in ties, and its squared distance."""
    count, depths = parts.shape
    entries, distances = np.zeros(count, np.int64), np.zeros(count, np.int64)
    # Distance sums along the branch that was visited last, by depth.
    path = [np.zeros((1, len(book)), np.int64)] * (depths + 1)
    for begin in range(0, count, _LEAVES):
        leaves = parts[begin:begin + _LEAVES]
        # How many first components each leaf shares with the one before it.
        before = parts[begin - 1:begin + len(leaves) - 1] if begin else np.concatenate([leaves[:1], leaves[:-1]])
        unlike = leaves != before
        shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), depths)
        if not begin:
            shared[0] = 0
        sums, branch = path[0], np.zeros(len(leaves), np.int64)
        for depth in range(depths):
            new = shared <= depth
            heads = np.flatnonzero(new)
            grown = sums[branch[heads]] + (leaves[heads, depth, None] - book[:, depth]) ** 2
            sums = np.concatenate([path[depth + 1], grown])
            branch = np.cumsum(new)
            path[depth + 1] = sums[-1:]
        nearest = sums.argmin(axis=1)
        entries[begin:begin + len(leaves)] = nearest[branch]
        distances[begin:begin + len(leaves)] = sums[np.arange(len(sums)), nearest][branch]
    return entries, distances


def _entry_sums(books: np.ndarray):
    """For the parts of one task: how many fall to each entry, and their sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            position, copies = (batch.column(c).to_numpy() for c in ("position", "copies"))
            parts = matrix(batch.column("part"))
            for p in np.unique(position):
                at = position == p
                entries, _ = nearest_entries(parts[at], books[p])
                np.add.at(counts[p], entries, copies[at])
                np.add.at(sums[p], entries, parts[at] * copies[at, None])
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(counts[p, e]), pa.array(list(sums[p, e]), pa.list_(pa.int64()))],
                                         ["position", "entry", "n", "sums"])
    return run


def _encode(books: np.ndarray):
    def run(vectors: pa.Array) -> pa.Array:
        cut = matrix(vectors).reshape(len(vectors), len(books), -1)
        codes, error = np.zeros(cut.shape[:2], np.int32), np.zeros(len(cut), np.int64)
        for p, book in enumerate(books):
            parts, each = np.unique(cut[:, p], axis=0, return_inverse=True)
            entries, distances = nearest_entries(parts, book)
            codes[:, p] = entries[each.ravel()]
            error += distances[each.ravel()]
        return pa.StructArray.from_arrays([pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["codes", "error"])
    return run


def compress_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256,
                     rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks on all vectors and encode each by them.

    Components x count as floor(scale * x). The codebooks start as the parts of
    the ``entries`` vectors with the smallest ``key`` (null keys last, ties by
    the vectors); each round replaces an entry by the mean of the parts nearest
    to it, rounded down, and leaves unused ones as they are.

    Rows drop out whose vector is null, has a null or non-finite component, or
    another length than most (the shorter, if two are as frequent). That length
    must be a multiple of ``parts``. Repeated rows count and are encoded each.
    Without any vector the result is empty.

    Returns ``row`` (the other columns as a struct), ``codes`` (an entry number
    for each part) and ``error`` (the squared distance to what the codes stand
    for), and the codebooks, by part, entry and component.
    """
    whole = vectors.where(complete(vector)).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector]).alias("row"), scaled(vector, scale, _LIMIT).alias("vector"))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual.n if usual else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("vector") == size)
    width = size // parts
    start = whole.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, width).swapaxes(0, 1)

    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                         lambda p: F.struct(p.alias("position"), F.slice("vector", p * width + 1, width).alias("part")))
    distinct = whole.select(F.explode(pieces).alias("p")).groupBy("p.position", "p.part").agg(F.count(F.lit(1)).alias("copies"))
    # Parts with the same first components come together, so that a task shares long branches.
    distinct = stored(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "vector_parts")
    for _ in range(rounds if len(start) else 0):
        found = distinct.mapInArrow(_entry_sums(books), "position long, entry long, n long, sums array<long>")
        # One row for every entry at most.
        means = found.groupBy("position", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        books = books.copy()
        for r in means.collect():
            books[r.position, r.entry] = np.array(r.sums, np.int64) // r.n
    encode = F.arrow_udf(_encode(books), "codes array<int>, error long")
    return whole.select("row", encode("vector").alias("code")).select("row", "code.*"), books
