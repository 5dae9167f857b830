"""Approximate answers in bounded memory per task.

* Distinct raters use mergeable HLL sketches (``hll_sketch_agg``). A sketch
  stays exact (a list of hashed coupons) until a few hundred distinct values
  and then switches to HLL registers; ``lg_k = 14`` gives about 0.8%
  relative standard error. Sketches are built per (segment, movie) and
  unioned per (segment, genre), so distinct counts follow the same
  aggregate-first plan as the exact reports.
* Heavy movies use a Misra-Gries summary per input partition: at most ``k``
  counters, each an underestimate by at most (partition rows) / (k + 1).
  Summing the partition summaries keeps the total error under
  (all rows) / (k + 1), in a single pass over the ratings.
* Activity percentiles use ``percentile_approx`` over per-user counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.prepare import genre_copies

DEFAULT_LG_K = 14


def distinct_raters_per_movie(ratings: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """movie_id, raters_estimate: estimated distinct non-null users per movie."""
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("raters_estimate"))


def distinct_raters_by_segment_genre(ratings: DataFrame, segments: DataFrame, segment: str,
                                     movies: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """segment, genre, raters_estimate: estimated distinct users among the
    (rating, user, genre row) pairs of each observed (segment, genre)."""
    rated = ratings.select("user_id", "movie_id").join(segments.select("user_id", segment), "user_id")
    sketches = rated.groupBy(segment, "movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    by_genre = sketches.join(genre_copies(movies).select("movie_id", "genre"), "movie_id")
    return by_genre.groupBy(segment, "genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("raters_estimate"))


def heavy_movies(ratings: DataFrame, support: float = 0.01, tracked: int = 8192) -> DataFrame:
    """movie_id, views_estimate for every movie holding at least ``support``
    of all ratings rows; none holding clearly less is reported.

    Spark's frequent-items sketch follows ``tracked`` ids and merges across
    tasks; at most 1 / support movies can be heavy, twice as many are read.
    """
    top = F.expr(f"approx_top_k(movie_id, {int(2 / support)}, {tracked})")
    found = ratings.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("t"), "total")
            .filter((F.col("t.count") >= support * F.col("total")) & F.col("t.item").isNotNull())
            .select(F.col("t.item").alias("movie_id"), F.col("t.count").cast("double").alias("views_estimate")))


def activity_percentiles(ratings: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """p, ratings_per_user: approximate percentiles of rows per user
    (non-null users; repeats and orphans count). Rank error <= 1/accuracy."""
    activity = ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    values = activity.agg(F.percentile_approx("n", list(percentiles), accuracy).alias("v"))
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return values.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("v").alias("v"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.v").cast("bigint").alias("ratings_per_user"))
