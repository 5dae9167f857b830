"""Data-quality reports: the rows that the reports silently drop, multiply
or mislabel, so that the inputs can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import is_well_formed_title


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """kind ('user' or 'movie'), id, ratings: ids in ratings that their table
    lacks, with the number of ratings rows carrying them. Ratings are counted
    per id first, so the anti-joins shuffle one row per id, not per rating."""
    by_user = (ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("ratings")))
    lost_users = by_user.join(users.select("user_id"), "user_id", "left_anti").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "ratings")
    by_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    lost_movies = by_movie.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "ratings")
    return lost_users.unionByName(lost_movies)


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, row_count, distinct_rows, distinct_ratings,
    first_epoch_s, last_epoch_s for pairs rated more than once.

    Three stacked aggregations instead of two distinct counts: rows per
    (pair, rating, time), then per (pair, rating), then per pair. Exact
    repeats collapse map-side in the first, and a pair rated many times is
    spread over tasks by its ratings and times before it is summed.
    """
    per_row = (ratings.filter(F.col("user_id").isNotNull())
               .groupBy("user_id", "movie_id", "rating", "epoch_s").agg(F.count(F.lit(1)).alias("n")))
    per_rating = per_row.groupBy("user_id", "movie_id", "rating").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("times"),
        F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi"))
    return (per_rating.groupBy("user_id", "movie_id")
            .agg(F.sum("n").alias("row_count"),
                 F.sum("times").alias("distinct_rows"),
                 F.count("rating").alias("distinct_ratings"),
                 F.min("lo").alias("first_epoch_s"),
                 F.max("hi").alias("last_epoch_s"))
            .filter(F.col("row_count") >= 2))


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """movie_id, row_count, distinct_lines for ids listed more than once."""
    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct("raw_title", "raw_genres")).alias("distinct_lines"))
            .filter(F.col("row_count") >= 2))


def malformed_titles(movies: DataFrame) -> DataFrame:
    """movie_id, raw_title for rows whose title is not 'Name (YYYY)'."""
    return movies.filter(~is_well_formed_title(F.col("raw_title"))).select("movie_id", "raw_title")


def unmatched_user_zips(users: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """user_id, zipcode, near_match for users whose ZIP matches no ZIP
    exactly; near_match tells whether trimming white space and cutting to
    five characters would have found one."""
    zips = zip_codes.select(F.col("zip").alias("zipcode")).distinct()
    missing = users.join(zips, "zipcode", "left_anti").select("user_id", "zipcode")
    near_key = F.substring(F.regexp_replace("zipcode", r"\A\s+|\s+\z", ""), 1, 5)
    near = zip_codes.select(F.col("zip").alias("near_key"), F.lit(True).alias("hit")).distinct()
    return (missing.withColumn("near_key", near_key)
            .join(near, "near_key", "left")
            .select("user_id", "zipcode", F.coalesce(F.col("hit"), F.lit(False)).alias("near_match")))
