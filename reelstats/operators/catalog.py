"""Catalogue summaries: genres, years, initials, counts and mean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import first_character, genre_list, release_year
from reelstats.operators.components import smallest_members
from reelstats.operators.prepare import movie_genre_rows, movie_title_year, title_copies
from reelstats.operators.stats import as_movie_stats


def distinct_genres(movies: DataFrame) -> DataFrame:
    """genre: every distinct genre string, in binary order."""
    return movie_genre_rows(movies).select("genre").distinct().orderBy("genre")


def distinct_years(movies: DataFrame, descending: bool = False) -> DataFrame:
    """year: every distinct non-null release year; ascending unless asked."""
    years = movie_title_year(movies).select("year").filter(F.col("year").isNotNull()).distinct()
    return years.orderBy(F.col("year").desc() if descending else F.col("year").asc())


def title_initials(movies: DataFrame) -> DataFrame:
    """initial: distinct first characters of non-empty titles, binary order."""
    initials = movie_title_year(movies).select(first_character(F.col("title")).alias("initial"))
    return initials.filter(F.col("initial").isNotNull()).distinct().orderBy("initial")


def movie_count_by_genre(movies: DataFrame) -> DataFrame:
    """genre, movie_count: genre rows per genre, largest first."""
    return (movie_genre_rows(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy(F.col("movie_count").desc(), F.col("genre")))


def movie_count_by_year(movies: DataFrame) -> DataFrame:
    """year, movie_count: movies rows per year (a null year included)."""
    return (movie_title_year(movies).groupBy("year").agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy(F.col("year").asc_nulls_first()))


def movie_avg_ratings(ratings_or_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title, year, avg_rating for every rated, catalogued movie,
    best first. Ratings are summed per movie before the catalogue join; the
    mean is the same whatever number of identical movies rows pair with them.
    """
    per_movie = as_movie_stats(ratings_or_stats).select("movie_id", "rating_sum", "rating_count")
    titled = per_movie.join(title_copies(movies, with_year=True), "movie_id")
    avg = F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count"))
    return (titled.select("movie_id", "title", "year", avg.alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), "movie_id", "title", "year"))


def rating_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, rating, ratings: how many times each star value was given to
    each catalogued movie (null ratings left out, repeats counted). Counted
    per (movie, value) first; the catalogue only filters the counts."""
    counts = (ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id", "rating")
              .agg(F.count(F.lit(1)).alias("ratings")))
    return counts.join(movies.select("movie_id"), "movie_id", "left_semi")


def year_genre_copies(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, year, genre) of movies with a year, with the number
    of (movies row, genre element) pairs that carry it."""
    rows = movies.select("movie_id", release_year(F.col("raw_title")).alias("year"),
                         F.explode(genre_list(F.col("raw_genres"))).alias("genre"))
    return (rows.filter(F.col("year").isNotNull()).groupBy("movie_id", "year", "genre")
            .agg(F.count(F.lit(1)).alias("copies")))


def genre_year_ratings(ratings_or_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """year, genre, ratings, avg_rating: ratings of catalogued movies per
    release year and genre, each rating counted once per (movies row, genre
    element) of its movie, as in the genre reports; movies without a year
    are left out. Ratings are summed per movie before the catalogue join."""
    per_movie = as_movie_stats(ratings_or_stats).select("movie_id", "views", "rating_sum", "rating_count")
    joined = per_movie.join(year_genre_copies(movies), "movie_id")
    return (joined.groupBy("year", "genre")
            .agg(F.sum(F.col("views") * F.col("copies")).alias("ratings"),
                 F.try_divide(F.sum(F.col("rating_sum") * F.col("copies")).cast("double"),
                              F.sum(F.col("rating_count") * F.col("copies"))).alias("avg_rating")))


def same_film_ids(movies: DataFrame) -> DataFrame:
    """movie_id, film_id: one row per id, with the smallest id listed for the
    same film (itself if there is no other).

    Ids are the same film if rows of theirs have the same year and title, in
    lower case and with white space as single inner spaces, or if further ids
    connect them. Rows without a year or title match nothing.
    """
    spaces = r"[ \t\n\r\f\x0B]+"
    title = F.lower(F.trim(F.regexp_replace("title", spaces, " ")))
    listed = movie_title_year(movies).select("movie_id", "year", title.alias("title"))
    named = listed.filter(F.col("year").isNotNull() & (F.length("title") > 0))
    films = smallest_members(named.select("movie_id", F.struct("year", "title").alias("film")), "movie_id", "film")
    return (movies.select("movie_id").distinct().join(films, "movie_id", "left")
            .select("movie_id", F.coalesce("root", "movie_id").alias("film_id")))
