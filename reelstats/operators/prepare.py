"""Cleaning and enrichment of the catalogue, ratings and users.

Every function keeps every input row: repeats, orphans and nulls pass through,
because the reports count them as the inputs hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (
    age_band, age_group, bare_title, epoch_to_timestamp, genre_list,
    occupation_name, release_year, state_name,
)

# The state of a user whose ZIP code finds no state.
MISSING_STATE = "None"


# -- catalogue --------------------------------------------------------------
def movie_title_year(movies: DataFrame) -> DataFrame:
    """movie_id, title, year: one row per movies row."""
    return movies.select("movie_id", bare_title(F.col("raw_title")).alias("title"),
                         release_year(F.col("raw_title")).alias("year"))


def movie_genre_array(movies: DataFrame) -> DataFrame:
    """movie_id, genres (array in written order): one row per movies row."""
    return movies.select("movie_id", genre_list(F.col("raw_genres")).alias("genres"))


def movie_genre_rows(movies: DataFrame) -> DataFrame:
    """movie_id, genre: one row per element of each movie's genre list."""
    return movies.select("movie_id", F.explode(genre_list(F.col("raw_genres"))).alias("genre"))


def clean_movies(movies: DataFrame) -> DataFrame:
    """The stored catalogue: movie_id, title, year, genres."""
    return movies.select("movie_id", bare_title(F.col("raw_title")).alias("title"),
                         release_year(F.col("raw_title")).alias("year"),
                         genre_list(F.col("raw_genres")).alias("genres"))


def title_copies(movies: DataFrame, with_year: bool = False) -> DataFrame:
    """Distinct (movie_id, title[, year]) with ``copies``, the number of
    movies rows that carry it.

    Joining per-movie statistics to this and weighting by ``copies`` gives the
    same sums as joining every rating to every movies row, without
    multiplying the rating rows.
    """
    keys = ["movie_id", "title"] + (["year"] if with_year else [])
    return movie_title_year(movies).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def genre_title_copies(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, title, genre) with the number of (movies row,
    genre element) pairs that carry it."""
    rows = movies.select("movie_id", bare_title(F.col("raw_title")).alias("title"),
                         F.explode(genre_list(F.col("raw_genres"))).alias("genre"))
    return rows.groupBy("movie_id", "title", "genre").agg(F.count(F.lit(1)).alias("copies"))


def genre_copies(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) with the number of genre rows carrying it."""
    return (movie_genre_rows(movies).groupBy("movie_id", "genre")
            .agg(F.count(F.lit(1)).alias("copies")))


# -- ratings ----------------------------------------------------------------
def rating_time(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, rated_at: epoch seconds as a timestamp."""
    return ratings.select("user_id", "movie_id", "rating",
                          epoch_to_timestamp(F.col("epoch_s")).alias("rated_at"))


# -- users ------------------------------------------------------------------
def zip_state_lookup(zip_codes: DataFrame) -> DataFrame:
    """zip, state: one row per distinct zip; the first row in file order wins.

    ``zip_codes`` must carry the ``file_order`` struct of its scan.
    """
    return zip_codes.groupBy("zip").agg(F.min_by("state", "file_order").alias("state"))


def user_state(users: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """users columns plus ``state``: exact ZIP match; a miss, a null ZIP and
    an empty or null state give the literal 'None'.

    The lookup holds one row per ZIP. No broadcast is forced: Spark's planner
    broadcasts it when its size statistics fall under the broadcast
    threshold, and adaptive execution re-checks the measured size at run
    time, so the users table is not shuffled for a small lookup and a large
    one is never shipped whole.
    """
    lookup = zip_lookup.select(F.col("zip").alias("zipcode"), "state")
    joined = users.join(lookup, on="zipcode", how="left")
    state = F.coalesce(F.nullif(F.col("state"), F.lit("")), F.lit(MISSING_STATE))
    return joined.withColumn("state", state)


def user_occupation(users: DataFrame) -> DataFrame:
    return users.withColumn("occupation_name", occupation_name("occupation"))


def user_age_group(users: DataFrame) -> DataFrame:
    return users.withColumn("age_group", age_group("age"))


def user_age_band(users: DataFrame) -> DataFrame:
    return users.withColumn("age_band", age_band("age"))


def user_segments(users: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """One row per users row with every segment column: gender, age_band,
    age_group, occupation_name and state."""
    with_state = user_state(users, zip_lookup)
    return with_state.select(
        "user_id", "gender",
        age_band("age").alias("age_band"),
        age_group("age").alias("age_group"),
        occupation_name("occupation").alias("occupation_name"),
        "state")


def state_names(states: DataFrame) -> DataFrame:
    """state, state_name for each distinct state value."""
    return states.select("state").distinct().withColumn("state_name", state_name("state"))
