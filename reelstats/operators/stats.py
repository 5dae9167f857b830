"""Per-segment movie statistics: the shared intermediate of every
leaderboard and distribution.

Ratings are aggregated to (segment, movie) *before* anything is joined to the
catalogue, so each later join sees at most one row per segment and movie
instead of one per rating. Counts and sums merge under further grouping,
whereas means do not, so the statistics carry sums and counts and the reports
divide last. Partial (map-side) aggregation also collapses hot movies and hot
users before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Segment dimension -> its column in ``prepare.user_segments``.
USER_DIMENSIONS = {
    "gender": "gender",
    "age_band": "age_band",
    "age_group": "age_group",
    "occupation": "occupation_name",
    "state": "state",
}
OVERALL = "overall"
OVERALL_SEGMENT = "all"


def _measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("views"),
            F.sum("rating").cast("bigint").alias("rating_sum"),
            F.count("rating").alias("rating_count")]


def movie_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, views (all rows), rated_views (rows with a user),
    rating_sum, rating_count. No users join: orphans and null users count."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count("user_id").alias("rated_views"),
        F.sum("rating").cast("bigint").alias("rating_sum"),
        F.count("rating").alias("rating_count"))


def as_movie_stats(ratings_or_stats: DataFrame) -> DataFrame:
    """``movie_stats`` of a ratings table, or the argument itself when it
    already is one (so reports can start from stored statistics)."""
    if "rated_views" in ratings_or_stats.columns:
        return ratings_or_stats
    return movie_stats(ratings_or_stats)


def dimension_stats(ratings: DataFrame, segments: DataFrame, dimension: str) -> DataFrame:
    """segment, movie_id, views, rating_sum, rating_count for one user
    dimension. Ratings whose user is unknown drop out (inner join)."""
    column = USER_DIMENSIONS[dimension]
    rated = ratings.select("user_id", "movie_id", "rating")
    seg = segments.select("user_id", F.col(column).alias("segment"))
    return rated.join(seg, "user_id").groupBy("segment", "movie_id").agg(*_measures())


def segment_movie_stats(ratings: DataFrame, segments: DataFrame,
                        dimensions: list[str] | None = None, hot: int = 2_000_000,
                        per_movie: DataFrame | None = None) -> DataFrame:
    """dimension, segment, movie_id, views, rating_sum, rating_count for the
    overall dimension and every user dimension, in one pass.

    Ratings are joined to users once (left, so the overall dimension keeps
    orphans) and brought together by movie, where each is counted in all its
    segments. A task so holds the groups of its own movies only, and they are
    final: groups, of which there may be nearly as many as ratings, never meet
    in another task. Movies with more than ``hot`` ratings would fill a task
    each; their few groups are counted where the ratings are and then added up.
    The users of a task are kept in a hash table, so that the far more numerous
    ratings pass by them and need not be sorted in memory.

    ``per_movie``, the ``movie_stats`` of the same ratings, saves counting them
    again to find the movies with more than ``hot``.
    """
    dims = dimensions or list(USER_DIMENSIONS)
    rated = ratings.select("user_id", "movie_id", "rating")
    seg = segments.select("user_id", *[F.col(USER_DIMENSIONS[d]).cast("string").alias(d) for d in dims],
                          F.lit(True).alias("_known")).hint("shuffle_hash")
    views = movie_stats(ratings) if per_movie is None else per_movie
    busy = F.broadcast(views.filter(F.col("views") > hot).select(F.col("movie_id").alias("_busy")))
    is_busy = F.col("movie_id").eqNullSafe(F.col("_busy"))

    def counted(joined: DataFrame) -> DataFrame:
        placed = joined.select("movie_id", "rating", "_known", F.posexplode(F.array(F.lit(OVERALL_SEGMENT), *dims)).alias("_at", "segment"))
        return (placed.filter((F.col("_at") == 0) | F.col("_known")).groupBy("movie_id", "_at", "segment").agg(*_measures()))

    apart = counted(rated.join(busy, is_busy, "left_anti").join(seg, "user_id", "left").repartition("movie_id"))
    spread = counted(rated.join(busy, is_busy, "left_semi").join(seg, "user_id", "left"))
    names = F.array(*[F.lit(d) for d in [OVERALL, *dims]])
    return apart.unionByName(spread).select(F.get(names, F.col("_at")).alias("dimension"), "segment", "movie_id",
                                            "views", "rating_sum", "rating_count")


def stats_of(stats: DataFrame, dimension: str) -> DataFrame:
    """The rows of one dimension of ``segment_movie_stats``, without the
    dimension column."""
    return stats.filter(F.col("dimension") == dimension).drop("dimension")


def add_up(parts: list[tuple[DataFrame, int]], keys: list[str]) -> DataFrame:
    """Statistics of several sets of ratings together; a part with sign -1 is
    taken off. Groups that no rating is left in drop out.

    Nearly every group occurs once in a part, so adding up before the shuffle
    would only fill the memory of the tasks that read the parts.
    """
    measures = [c for c in parts[0][0].columns if c not in keys]
    signed = [part.select(*keys, *[(F.col(c) * sign).alias(c) for c in measures]) for part, sign in parts]
    return (reduce(DataFrame.unionByName, signed).repartition(*keys).groupBy(*keys)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in measures]).filter(F.col("views") > 0))
