"""Audience-by-genre distributions, their leading genres and shares.

A rating counts once for each genre of its movie, and only observed
(segment, genre) pairs appear. Ratings are first counted per (segment, movie);
that aggregate, at most segments x movies rows, is what meets the genre rows,
so the catalogue join never sees a rating row and a hot movie is one row per
segment by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.prepare import genre_copies

# Report name -> (dimension of the statistics, segment column of the report).
DISTRIBUTIONS = {
    "state_genre_distribution": ("state", "state"),
    "occupation_genre_distribution": ("occupation", "occupation_name"),
    "age_genre_distribution": ("age_group", "age_group"),
}


def genre_distribution(stats: DataFrame, movies: DataFrame, segment: str) -> DataFrame:
    """segment, genre, views from (segment, movie_id, views) statistics."""
    joined = stats.select("segment", "movie_id", "views").join(genre_copies(movies), "movie_id")
    return (joined.groupBy("segment", "genre")
            .agg(F.sum(F.col("views") * F.col("copies")).cast("bigint").alias("views"))
            .withColumnRenamed("segment", segment))


def genre_distributions(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """dimension, segment, genre, views for every dimension of
    ``segment_movie_stats`` rows at once: one genre join, one aggregate."""
    joined = stats.select("dimension", "segment", "movie_id", "views").join(genre_copies(movies), "movie_id")
    return (joined.groupBy("dimension", "segment", "genre")
            .agg(F.sum(F.col("views") * F.col("copies")).cast("bigint").alias("views")))


def shares(distributions: DataFrame) -> DataFrame:
    """Adds ``share``: views over the segment's views summed over genres."""
    total = F.sum("views").over(Window.partitionBy("dimension", "segment"))
    return distributions.withColumn("share", F.try_divide(F.col("views").cast("double"), total))


def totals_by_dimension(distributions: DataFrame, reports: dict[str, str]) -> DataFrame:
    """report, total_views, segments, row_count, consistent from the rows of
    ``genre_distributions``; ``reports`` maps dimension to report name."""
    rows = distributions.filter(F.col("dimension").isin(list(reports)))
    names = rows.sparkSession.createDataFrame(list(reports.items()), "dimension string, report string")
    per = rows.groupBy("dimension").agg(
        F.sum("views").cast("bigint").alias("total_views"),
        (F.count_distinct("segment") + F.max(F.col("segment").isNull().cast("int"))).cast("bigint").alias("segments"),
        F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy(F.lit(1))
    total = F.coalesce(F.col("total_views"), F.lit(0))
    # A report without rows has a total of its own: none.
    return (names.join(per, "dimension", "left").select(
        "report", "total_views", F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        (F.min(total).over(w) == F.max(total).over(w)).alias("consistent")))


def top_genre(distribution: DataFrame, segment: str) -> DataFrame:
    """The rows whose views equal their segment's greatest; every tie kept
    (``rank``, never ``row_number``). A null segment is one group."""
    w = Window.partitionBy(segment).orderBy(F.col("views").desc())
    return (distribution.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
            .select(segment, "genre", "views"))


def assert_consistent(totals: DataFrame) -> None:
    """Raise when the reports do not account for the same ratings (an action)."""
    bad = totals.filter(~F.col("consistent")).select("report", "total_views").collect()
    if bad:
        raise ValueError(f"audience-by-genre totals differ: {[(r.report, r.total_views) for r in bad]}")
