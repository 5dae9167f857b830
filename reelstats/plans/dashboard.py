"""The points of every dashboard chart, answered from stored reports.

Nothing but the reports is read, so a page view costs the same however long
the ratings log is, and shows the state of the last refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.leaderboards import DEFAULT_N, top_rated
from reelstats.plans.refresh import REPORT_SCHEMAS
from reelstats.sources.store import TableStore

# Report -> the dimension that its segments belong to, by chart.
BOARDS = {
    "most_viewed": {"top_viewed_by_gender": "gender", "top_viewed_by_genre": "genre", "top_viewed_by_age": "age_band"},
    "top_rated": {"top_rated_by_gender": "gender", "top_rated_by_genre": "genre", "top_rated_by_age": "age_band"},
}
GENRES = {
    "genres": {"state_genre_distribution": "state", "occupation_genre_distribution": "occupation", "age_genre_distribution": "age_group"},
    "state_map": {"state_top_genre": "state"},
}
NEEDED = ["top_viewed", "movie_avg_ratings", *[report for chart in (BOARDS | GENRES).values() for report in chart]]


def _points(rows: DataFrame, chart: str, dimension: str, segment: Column, rank: Column, label: str, value: str) -> DataFrame:
    return rows.select(F.lit(chart).alias("chart"), F.lit(dimension).alias("dimension"), segment.alias("segment"),
                       rank.cast("int").alias("rank"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"))


def dashboard_charts(store: TableStore) -> DataFrame:
    """chart, dimension, segment, rank, label, value: one row per chart point.

    ``most_viewed`` and ``top_rated`` rank movies overall (dimension and segment
    are empty) and per gender, genre and age band. ``genres`` has the ratings
    per genre of every state, occupation and age group, ``state_map`` the
    leading genres of every state; both have no rank. Raises an error that names
    the reports the store lacks.
    """
    missing = sorted(set(NEEDED) - set(store.stored_tables()))
    if missing:
        raise LookupError(f"run a refresh first: {store.root} has no report {', '.join(missing)}")
    reports = {name: store.read(name, REPORT_SCHEMAS[name]) for name in NEEDED}
    none, rank = F.lit(""), F.col("rank")
    parts = [_points(reports["top_viewed"], "most_viewed", "", none, rank, "title", "views"),
             _points(top_rated(reports["movie_avg_ratings"], DEFAULT_N), "top_rated", "", none, rank, "title", "avg_rating")]
    for chart, boards in BOARDS.items():
        for report, dimension in boards.items():
            segment, *_, metric = REPORT_SCHEMAS[report].names
            parts.append(_points(reports[report], chart, dimension, F.col(segment), rank, "title", metric))
    for chart, distributions in GENRES.items():
        for report, dimension in distributions.items():
            parts.append(_points(reports[report], chart, dimension, F.col(REPORT_SCHEMAS[report].names[0]), F.lit(None), "genre", "views"))
    return reduce(DataFrame.unionByName, parts)
