"""Top-N leaderboards, overall or per segment.

"Viewed" counts rating rows; "rated" is the plain mean of non-null ratings.
Ties are broken by movie_id, then title, ascending, so results are
deterministic. Per-segment top-N is one window plan over every segment at
once; Spark plans it with a partial group limit before the shuffle, so each
map task ships at most N rows per segment however many movies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.prepare import genre_title_copies, title_copies
from reelstats.operators.stats import as_movie_stats

DEFAULT_N = 10


def top_n_per_segment(df: DataFrame, segment: str, metric: str, n: int) -> DataFrame:
    """Keep ranks 1..n per segment, ranked by ``metric`` descending (nulls
    last), then movie_id and title ascending; adds ``rank``."""
    order = [F.col(metric).desc_nulls_last(), F.col("movie_id").asc(), F.col("title").asc()]
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(segment).orderBy(*order)))
    return ranked.filter(F.col("rank") <= n).select(segment, "rank", "movie_id", "title", metric)


def _titled(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach titles to (segment, movie) statistics. A movie id on several
    identical rows pairs with each, so sums are weighted by ``copies``."""
    return stats.join(title_copies(movies), "movie_id")


def viewed_per_segment(stats: DataFrame, movies: DataFrame, segment: str, n: int = DEFAULT_N,
                       segments: list[str] | None = None) -> DataFrame:
    """segment, rank, movie_id, title, views from (segment, movie_id, views)."""
    if segments is not None:
        stats = stats.filter(F.col("segment").isin(segments))
    titled = _titled(stats, movies).select(
        F.col("segment").alias(segment), "movie_id", "title",
        (F.col("views") * F.col("copies")).alias("views"))
    return top_n_per_segment(titled, segment, "views", n)


def rated_per_segment(stats: DataFrame, movies: DataFrame, segment: str, n: int = DEFAULT_N,
                      segments: list[str] | None = None) -> DataFrame:
    """segment, rank, movie_id, title, avg_rating from (segment, movie_id,
    rating_sum, rating_count)."""
    if segments is not None:
        stats = stats.filter(F.col("segment").isin(segments))
    avg = F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count"))
    titled = _titled(stats, movies).select(
        F.col("segment").alias(segment), "movie_id", "title", avg.alias("avg_rating"))
    return top_n_per_segment(titled, segment, "avg_rating", n)


def _genre_pairs(ratings_or_stats: DataFrame, movies: DataFrame) -> DataFrame:
    return as_movie_stats(ratings_or_stats).join(genre_title_copies(movies), "movie_id")


def viewed_per_genre(ratings_or_stats: DataFrame, movies: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """genre, rank, movie_id, title, views: views are pairs whose user is
    known (users are not joined). Accepts ratings or ``movie_stats``."""
    pairs = _genre_pairs(ratings_or_stats, movies).select(
        "genre", "movie_id", "title", (F.col("rated_views") * F.col("copies")).alias("views"))
    return top_n_per_segment(pairs, "genre", "views", n)


def rated_per_genre(ratings_or_stats: DataFrame, movies: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """genre, rank, movie_id, title, avg_rating over every rating of the movie."""
    avg = F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count"))
    pairs = _genre_pairs(ratings_or_stats, movies).select("genre", "movie_id", "title", avg.alias("avg_rating"))
    return top_n_per_segment(pairs, "genre", "avg_rating", n)


def top_viewed(ratings_or_stats: DataFrame, movies: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """rank, movie_id, title, views: the n most-rated ids over all rows, cut
    *before* titles are attached, so an id missing from the catalogue is lost
    and an id with two titles gives two rows."""
    top = (as_movie_stats(ratings_or_stats).select("movie_id", "views")
           .orderBy(F.col("views").desc(), F.col("movie_id")).limit(n))
    # At most n rows: ranking them in one partition is free.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("views").desc(), F.col("movie_id"))))
    titles = title_copies(movies).select("movie_id", "title")
    return (titles.join(F.broadcast(ranked), "movie_id")
            .select("rank", "movie_id", "title", "views")
            .orderBy("rank", "title"))


def best_rated(movie_avgs: DataFrame, n: int = 20, min_ratings: int | None = None) -> DataFrame:
    """rank, movie_id, title, year, avg_rating[, rating_count] from mean
    ratings, best first; ``min_ratings`` keeps only well-supported means."""
    rows = movie_avgs
    if min_ratings is not None:
        rows = rows.filter(F.col("rating_count") >= min_ratings)
    order = [F.col("avg_rating").desc_nulls_last(), F.col("movie_id"), F.col("title")]
    top = rows.orderBy(*order).limit(n)
    # The cut holds at most n rows: numbering them in one partition is free.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_rated(movie_avgs: DataFrame, n: int = 20) -> DataFrame:
    """The home page list: rank, movie_id, title, year, avg_rating and the
    mean rounded half away from zero to one decimal."""
    return (best_rated(movie_avgs, n)
            .select("rank", "movie_id", "title", "year", "avg_rating",
                    F.round("avg_rating", 1).alias("avg_rating_1dp"))
            .orderBy("rank"))


def movie_avg_with_support(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title, year, avg_rating, rating_count per rated catalogued
    (movie_id, title, year). rating_count counts the non-null ratings of the
    group's (rating, movies row) pairs, so a movie listed twice counts each
    rating twice; the mean is the same either way."""
    per_movie = as_movie_stats(ratings).select("movie_id", "rating_sum", "rating_count")
    titled = per_movie.join(title_copies(movies, with_year=True), "movie_id")
    avg = F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count"))
    return titled.select("movie_id", "title", "year", avg.alias("avg_rating"),
                         (F.col("rating_count") * F.col("copies")).alias("rating_count"))


def top_rated_min_support(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50,
                          n: int = DEFAULT_N) -> DataFrame:
    """rank, movie_id, title, year, avg_rating, rating_count among movies
    with at least ``min_ratings`` non-null ratings."""
    return (best_rated(movie_avg_with_support(ratings, movies), n, min_ratings)
            .select("rank", "movie_id", "title", "year", "avg_rating", "rating_count")
            .orderBy("rank"))
