"""Queries over the reports: title search and filtered slices.

Each runs on a stored report or on its live plan. A filter value that does
not occur gives an empty DataFrame; an unknown dimension raises ValueError.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import (
    AGE_BAND_SPEC, AGE_GROUP_PICKER_LABELS, OCCUPATION_NAMES, STATE_NAMES,
)

LEADERBOARD_DIMENSIONS = ("gender", "genre", "age_band")


def search_titles(movie_avgs: DataFrame, pattern: str, n: int = 20) -> DataFrame:
    """rank, movie_id, title, year, avg_rating: the best-rated n titles that
    contain a match of ``pattern``, an unanchored regular expression matched
    with Unicode case folding. An empty pattern keeps every row."""
    rows = movie_avgs
    if pattern:
        rows = rows.filter(F.col("title").rlike("(?iu)" + pattern))
    order = [F.col("avg_rating").desc_nulls_last(), F.col("movie_id"), F.col("title")]
    top = rows.orderBy(*order).limit(n)
    # The cut holds at most n rows: numbering them in one partition is free.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "movie_id", "title", "year", "avg_rating").orderBy("rank"))


def suggest_titles(movie_avgs: DataFrame, searches: list[str], n: int = 20, most_edits: int = 2) -> DataFrame:
    """search, rank, movie_id, title, year, avg_rating, distance: for each
    search the n titles that it most likely meant.

    A title is a hit if each word of the search can be turned into one of its
    words by at most ``most_edits`` single characters inserted, deleted or
    replaced. Words are runs of letters and digits, in any case and order.
    The few searches meet every title; of the hits, each task passes on at
    most n per search.
    """
    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))

    spark = movie_avgs.sparkSession
    asked = spark.createDataFrame([(s,) for s in searches], "search string").select("search", words(F.col("search")).alias("asked"))
    titled = movie_avgs.withColumn("words", words(F.col("title")))
    # One small row for each search.
    pairs = titled.join(F.broadcast(asked))
    nearest = F.transform("asked", lambda a: F.array_min(F.transform("words", lambda w: F.levenshtein(a, w))))
    hits = (pairs.withColumn("nearest", nearest)
            .filter(F.forall("nearest", lambda d: F.coalesce(d <= most_edits, F.lit(False))))
            .withColumn("distance", F.aggregate("nearest", F.lit(0), lambda total, d: total + d)))
    order = [F.col("distance"), F.col("avg_rating").desc_nulls_last(), F.col("movie_id"), F.col("title"), F.col("year").asc_nulls_last()]
    return (hits.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order))).filter(F.col("rank") <= n)
            .select("search", "rank", "movie_id", "title", "year", "avg_rating", "distance"))


def lookup_leaderboard(overall: DataFrame, by_dimension: dict[str, DataFrame], metric: str,
                       dimension: str = "", value: str = "", overall_n: int | None = None) -> DataFrame:
    """rank, movie_id, title, metric from one leaderboard.

    An empty dimension serves the overall board (its first ``overall_n``
    rows if given); 'gender', 'genre' or 'age_band' serve that board's rows
    for ``value``.
    """
    cols = ["rank", "movie_id", "title", metric]
    if not dimension:
        rows = overall
        if overall_n is not None:
            rows = rows.filter(F.col("rank") <= overall_n)
        return rows.select(*cols).orderBy("rank", "title")
    if dimension not in LEADERBOARD_DIMENSIONS:
        raise ValueError(f"unknown leaderboard dimension {dimension!r}; "
                         f"expected one of {LEADERBOARD_DIMENSIONS}")
    board = by_dimension[dimension]
    return board.filter(F.col(dimension) == value).select(*cols).orderBy("rank")


def genres_for_segment(distribution: DataFrame, segment: str, value: str) -> DataFrame:
    """genre, views of one segment value of a distribution (exact match)."""
    return distribution.filter(F.col(segment) == value).select("genre", "views")


def state_genre_map(state_top: DataFrame) -> DataFrame:
    """state, genre: the leading genre(s) of each state."""
    return state_top.select("state", "genre")


def age_groups_present(spark: SparkSession, age_distribution: DataFrame) -> DataFrame:
    """position, age_group: the picker's labels that occur, in list order."""
    labels = spark.createDataFrame(list(enumerate(AGE_GROUP_PICKER_LABELS, start=1)),
                                   "position int, age_group string")
    present = age_distribution.select("age_group").filter(F.col("age_group").isNotNull()).distinct()
    return labels.join(present, "age_group", "left_semi").select("position", "age_group").orderBy("position")


def segment_values(spark: SparkSession, genres: DataFrame) -> DataFrame:
    """dimension, value: what each report can be filtered on. Genres come
    from the data; genders, age bands, occupations and states are fixed."""
    fixed = ([("gender", g) for g in ("M", "F")]
             + [("age_band", label) for _, _, label in AGE_BAND_SPEC]
             + [("occupation", name) for name in OCCUPATION_NAMES.values()]
             + [("state", code) for code in STATE_NAMES])
    fixed_df = spark.createDataFrame(fixed, "dimension string, value string")
    return genres.select(F.lit("genre").alias("dimension"), F.col("genre").alias("value")).unionByName(fixed_df)


def movies_by_year(titles: DataFrame, year: str) -> DataFrame:
    """movie_id, title of the movies released in ``year``."""
    return titles.filter(F.col("year") == year).select("movie_id", "title").distinct()
