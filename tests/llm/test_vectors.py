"""Codes and clusters of vectors, against plain computations in Python."""

import hashlib
import math

import pytest

from reelstats.llm.centroids import cluster_vectors
from reelstats.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, cluster int, error int"


def nearest(vector, entries):
    return min((sum((a - b) ** 2 for a, b in zip(vector, e, strict=True)), i) for i, e in enumerate(entries))


def refit(vectors, entries):
    groups = {}
    for v in vectors:
        groups.setdefault(nearest(v, entries)[1], []).append(v)
    return [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else e for i, e in enumerate(entries)]


def rows(spark, size, wave=1.0):
    """Vectors made up for the test: clusters, repeated rows, ties, and every kind that drops out."""
    made = [(i, [round(math.sin(i % 7 + k * wave) + 0.01 * (i % 5), 3) for k in range(size)], i % 3) for i in range(90)]
    made += [made[3], made[3], (200, made[4][1], None), (201, [0.0] * size, None)]
    odd = [(300, None, 1), (301, [], 1), (302, [1.0] * (size - 1), 1), (303, [float("nan")] + [0.0] * (size - 1), 1),
           (304, [0.0] * (size - 1) + [float("inf")], 1), (305, [None] * size, None)]
    rows = [(i, v, label, "text", 7, 8) for i, v, label in made + odd]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(rows[:len(made)], SCHEMA).collect()


def test_codes_equal_plain_search(spark):
    vectors, kept = rows(spark, 8)
    coded, books = compress_vectors(vectors, entries=6, rounds=3)
    whole = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in kept]
    parts = [[v[2 * p:2 * p + 2] for _, v in whole] for p in range(4)]
    expected = []
    for p in range(4):
        book = [v[2 * p:2 * p + 2] for _, v in sorted(whole)[:6]]
        for _ in range(3):
            book = refit(parts[p], book)
        expected.append(book)
    assert books.tolist() == expected
    found = sorted((r.row.vec_id, r.codes, r.error, r.row.error) for r in coded.collect())
    best = [[nearest(v[2 * p:2 * p + 2], expected[p]) for p in range(4)] for _, v in whole]
    assert found == sorted((i, [n for _, n in b], sum(d for d, _ in b), 8) for (i, _), b in zip(whole, best, strict=True))


@pytest.mark.parametrize("clusters", [5, 200])
def test_clusters_equal_plain_search(spark, clusters):
    vectors, kept = rows(spark, 16, wave=0.3)
    grouped, centroids = cluster_vectors(vectors, clusters=clusters, rounds=3, size=16)
    whole = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in kept]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    expected = [v for _, v in order[:clusters]]
    for _ in range(3):
        expected = refit([v for _, v in whole], expected)
    assert centroids.tolist() == expected
    found = sorted((r.row.vec_id, r.distance, r.cluster) for r in grouped.collect())
    assert found == sorted((i, *nearest(v, expected)) for i, v in whole)


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, "", 1, 1)], SCHEMA)
    assert compress_vectors(empty)[0].collect() == []
    assert cluster_vectors(empty)[0].collect() == []
    assert cluster_vectors(empty.limit(0))[0].collect() == []


def test_components_too_large_are_refused(spark):
    large = spark.createDataFrame([(1, [1e30] * 64, 1, "", 1, 1)], SCHEMA)
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(large)
