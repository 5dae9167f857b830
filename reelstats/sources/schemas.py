"""Declared schemas of every input and stored table.

Tables are always read with these, never inferred: a stored year stays a
string, an empty table still has columns, and a drifted file fails loudly.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def struct_of(*fields: tuple) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TS = TimestampType()
BOOL = BooleanType()
DATE = DateType()

MOVIES = struct_of(("movie_id", L), ("raw_title", S), ("raw_genres", S))
USERS = struct_of(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zipcode", S))
RATINGS = struct_of(("user_id", L), ("movie_id", L), ("rating", I), ("epoch_s", L))
ZIP_CODES = struct_of(("zip", S), ("type", S), ("decommissioned", I), ("primary_city", S),
                    ("state", S), ("county", S), ("timezone", S), ("latitude", D),
                    ("longitude", D), ("population", L))
FEED_LINES = struct_of(("drop_id", L), ("feed", S), ("line_no", L), ("line", S), ("received_at", TS))

# Cleaned base tables.
CLEAN_MOVIES = struct_of(("movie_id", L), ("title", S), ("year", S), ("genres", ArrayType(S)))
CLEAN_RATINGS = struct_of(("user_id", L), ("movie_id", L), ("rating", I), ("rated_at", TS))
CLEAN_USERS = USERS

USER_HISTORY = struct_of(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zipcode", S),
                        ("valid_from", TS), ("valid_to", TS))

# Parsed feed rows.
PARSED_RATINGS = struct_of(("drop_id", L), ("line_no", L), ("received_at", TS), ("user_id", L),
                         ("movie_id", L), ("rating", I), ("epoch_s", L))
PARSED_MOVIES = struct_of(("drop_id", L), ("line_no", L), ("received_at", TS), ("movie_id", L),
                        ("raw_title", S), ("raw_genres", S))
PARSED_USERS = struct_of(("drop_id", L), ("line_no", L), ("received_at", TS), ("user_id", L),
                       ("gender", S), ("age", I), ("occupation", I), ("zipcode", S))
QUARANTINE = struct_of(("drop_id", L), ("line_no", L), ("feed", S), ("received_at", TS), ("line", S))
LEDGER = struct_of(("drop_id", L), ("feed", S), ("received_at", TS), ("lines", L),
                 ("good_lines", L), ("bad_lines", L))
CURRENT_RATINGS = struct_of(("user_id", L), ("movie_id", L), ("rating", I), ("epoch_s", L))

# Reports.
SEGMENT_MOVIE_STATS = struct_of(("dimension", S), ("segment", S), ("movie_id", L), ("views", L),
                              ("rating_sum", L), ("rating_count", L))
GENRE = struct_of(("genre", S))
YEAR = struct_of(("year", S))
GENRE_COUNT = struct_of(("genre", S), ("movie_count", L))
YEAR_COUNT = struct_of(("year", S), ("movie_count", L))
MOVIE_AVG = struct_of(("movie_id", L), ("title", S), ("year", S), ("avg_rating", D))
TOP_VIEWED = struct_of(("rank", I), ("movie_id", L), ("title", S), ("views", L))


def leaderboard(segment: str, metric: str) -> StructType:
    metric_type = L if metric == "views" else D
    return struct_of((segment, S), ("rank", I), ("movie_id", L), ("title", S), (metric, metric_type))


def distribution(segment: str) -> StructType:
    return struct_of((segment, S), ("genre", S), ("views", L))


TABLE_COUNT = struct_of(("table_name", S), ("row_count", L))
MANIFEST = struct_of(("table_name", S), ("version", S), ("run_id", S), ("row_count", L),
                   ("committed_at", TS), ("extends", S))
TOTALS_CHECK = struct_of(("report", S), ("total_views", L), ("segments", L), ("row_count", L),
                       ("consistent", BooleanType()))

# Input tables by name.
SCHEMAS = {
    "movies": MOVIES, "users": USERS, "ratings": RATINGS,
    "zip_codes": ZIP_CODES, "feed_lines": FEED_LINES,
}
