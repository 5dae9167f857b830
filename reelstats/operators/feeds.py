"""Delivered feed lines: parsing, quarantine and merges into current tables.

A drop may be delivered again after a stop, so a (drop_id, line_no) can
appear several times with the same content; every output counts it once.
Copies are dropped with an aggregate on (drop_id, line_no), which collapses
repeated lines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.lines import FEED_RULES, line_valid, split_fields

KEY = ["drop_id", "line_no"]


def _fields(feed_lines: DataFrame) -> DataFrame:
    return feed_lines.withColumn("_fields", split_fields(F.col("line")))


def parse_lines(feed_lines: DataFrame, feed: str, dedupe: bool = True) -> DataFrame:
    """Valid lines of one feed as typed rows: drop_id, line_no, received_at
    and the feed's columns; one row per (drop_id, line_no) unless
    ``dedupe`` is off (for consumers that are insensitive to copies)."""
    rule = FEED_RULES[feed]
    rows = _fields(feed_lines.filter(F.col("feed") == feed))
    valid = rows.filter(F.coalesce(rule.is_valid(F.col("_fields")), F.lit(False)))
    parsed = valid.select("drop_id", "line_no", "received_at", *rule.columns(F.col("_fields")))
    return parsed.dropDuplicates(KEY) if dedupe else parsed


def parse_rating_lines(feed_lines: DataFrame) -> DataFrame:
    return parse_lines(feed_lines, "ratings.dat")


def parse_movie_lines(feed_lines: DataFrame) -> DataFrame:
    return parse_lines(feed_lines, "movies.dat")


def parse_user_lines(feed_lines: DataFrame) -> DataFrame:
    return parse_lines(feed_lines, "users.dat")


def with_validity(feed_lines: DataFrame) -> DataFrame:
    """Every line, once per (drop_id, line_no), with ``valid`` under the rule
    of its feed and the parsed ``_fields``."""
    rows = _fields(feed_lines.dropDuplicates(KEY))
    return rows.withColumn("valid", line_valid(F.col("feed"), F.col("_fields")))


def valid_rows(checked: DataFrame, feed: str) -> DataFrame:
    """The typed rows of one feed from lines that went through ``with_validity``."""
    rule = FEED_RULES[feed]
    return checked.filter((F.col("feed") == feed) & F.col("valid")).select(
        "drop_id", "line_no", "received_at", *rule.columns(F.col("_fields")))


def quarantine_bad_lines(feed_lines: DataFrame) -> DataFrame:
    """drop_id, line_no, feed, received_at, line (as delivered) of every
    line that fails its feed's rule, blank lines included.

    Copies of a line are identical, so lines are validated first and only
    the failing few are de-duplicated (shuffled)."""
    fields = split_fields(F.col("line"))
    bad = feed_lines.filter(~line_valid(F.col("feed"), fields))
    return bad.select("drop_id", "line_no", "feed", "received_at", "line").dropDuplicates(KEY)


# -- current ratings --------------------------------------------------------
# Stored with the columns that decide ties, so that a rerun of the merge
# (stored rows plus the same inputs again) reaches the same winners.
CURRENT_RATING_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s",
                          "from_feed", "received_at", "drop_id", "line_no"]


def rating_candidates(ratings: DataFrame | None = None, parsed: DataFrame | None = None) -> DataFrame | None:
    """Ratings rows and parsed feed ratings in one shape, null users and
    null ratings dropped."""
    parts = []
    if ratings is not None:
        parts.append(ratings.select(
            "user_id", "movie_id", "rating", "epoch_s", F.lit(False).alias("from_feed"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("bigint").alias("drop_id"), F.lit(None).cast("bigint").alias("line_no")))
    if parsed is not None:
        parts.append(parsed.select("user_id", "movie_id", "rating", "epoch_s",
                                   F.lit(True).alias("from_feed"), "received_at", "drop_id", "line_no"))
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    if out is None:
        return None
    return out.filter(F.col("user_id").isNotNull() & F.col("rating").isNotNull())


def latest_ratings(candidates: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the greatest epoch_s wins; at equal
    times a feed row beats a ratings row, later received_at, then greater
    drop_id and line_no win among feed rows, and the greater rating among
    ratings rows. max_by merges partially, so a pair rated many times is
    reduced map-side."""
    order: Column = F.struct("epoch_s", "from_feed", "received_at", "drop_id", "line_no", "rating")
    winner = F.max_by(F.struct(*CURRENT_RATING_COLUMNS[2:]), order)
    return (candidates.select(*CURRENT_RATING_COLUMNS).groupBy("user_id", "movie_id")
            .agg(winner.alias("w")).select("user_id", "movie_id", "w.*"))


# -- catalogue and user upserts ---------------------------------------------
ARRIVAL = ["received_at", "drop_id", "line_no"]


def upsert_rows(base: DataFrame, parsed: DataFrame, key: str, value_cols: list[str],
                base_order: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """One row per key found in any input: the key, its values and ARRIVAL.

    A key with feed rows takes the latest (received_at, then drop_id, then
    line_no), whether it came now or is ``stored`` from an earlier run, so an
    older drop that comes late changes nothing. Any other key keeps its base
    row (the first in ``base_order`` if it has several), and a stored one if
    the base no longer has it. ARRIVAL is null for base rows.
    """
    values = F.struct(*value_cols)
    fed = parsed.select(key, *value_cols, *ARRIVAL)
    if base_order is not None:
        base_rows = base.groupBy(key).agg(F.min_by(values, base_order).alias("base_row"))
    else:
        base_rows = base.select(key, values.alias("base_row"))
    if stored is not None:
        fed = fed.unionByName(stored.filter(F.col("drop_id").isNotNull()).select(fed.columns))
        old = stored.filter(F.col("drop_id").isNull()).select(key, values.alias("old_row"))
        base_rows = (base_rows.join(old, key, "full_outer")
                     .select(key, F.coalesce("base_row", "old_row").alias("base_row")))
    latest = fed.groupBy(key).agg(F.max_by(F.struct(*value_cols, *ARRIVAL), F.struct(*ARRIVAL)).alias("feed_row"))
    merged = base_rows.join(latest, key, "full_outer")
    fed_now = F.col("feed_row").isNotNull()
    return merged.select(key, *[F.when(fed_now, F.col(f"feed_row.{c}")).otherwise(F.col(f"base_row.{c}")).alias(c)
                                for c in value_cols], *[F.col(f"feed_row.{c}").alias(c) for c in ARRIVAL])


def upsert_movies(movies_in_file_order: DataFrame, parsed_movies: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """movie_id, raw_title, raw_genres and ARRIVAL: the current catalogue row per id."""
    order = "file_order" if "file_order" in movies_in_file_order.columns else None
    return upsert_rows(movies_in_file_order, parsed_movies, "movie_id", ["raw_title", "raw_genres"], order, stored)


def upsert_users(users: DataFrame, parsed_users: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """user_id, gender, age, occupation, zipcode and ARRIVAL: the current row per id."""
    return upsert_rows(users, parsed_users, "user_id", ["gender", "age", "occupation", "zipcode"], None, stored)


# -- history ------------------------------------------------------------------
DETAILS = ["gender", "age", "occupation", "zipcode"]


def user_versions(users: DataFrame, parsed_users: DataFrame, stored: DataFrame) -> DataFrame:
    """user_id, DETAILS and ARRIVAL: every user's details as they arrived.

    Of several rows that arrived at one time, the last counts. ARRIVAL is null
    for the users table; its rows replace ``stored`` ones of the same users.
    Rows already stored may come again.
    """
    columns = ["user_id", *DETAILS, *ARRIVAL]
    first = users.select("user_id", *DETAILS, *[F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL, ("timestamp", "bigint", "bigint"))])
    kept = stored.select(columns)
    gone = kept.filter(F.col("drop_id").isNull()).join(users, "user_id", "left_anti").select(columns)
    rows = first.unionByName(gone).unionByName(kept.filter(F.col("drop_id").isNotNull())).unionByName(parsed_users.select(columns))
    last = F.max_by(F.struct(*DETAILS, "drop_id", "line_no"), F.struct("drop_id", "line_no"))
    return (rows.groupBy("user_id", "received_at").agg(last.alias("v"))
            .select("user_id", "received_at", "v.*").select(columns))


def user_history(versions: DataFrame) -> DataFrame:
    """user_id, DETAILS, valid_from, valid_to: the periods in which a user's
    details applied, without versions that changed nothing."""
    by_time = Window.partitionBy("user_id").orderBy(F.col("received_at").asc_nulls_first())
    details = F.struct(*DETAILS)
    number = F.row_number().over(by_time)
    changed = (number == 1) | ~details.eqNullSafe(F.lag(details).over(by_time))
    rows = versions.withColumn("changed", changed).filter("changed")
    return rows.select("user_id", *DETAILS, F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to"))
