"""Feed jobs over a data folder: parsing, quarantine, the ingest ledger and
the merges that keep the current ratings, catalogue and users.

The merges keep their result in the store kept for the data folder: each run
reads the newest stored version (if any), merges the inputs into it and
stores the new version. Merging is idempotent, so a rerun with the same drops
stores the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstats.operators import feeds
from reelstats.plans.ingest import ingest_drops
from reelstats.plans.refresh import default_store_root
from reelstats.session import shared_dir
from reelstats.sources import schemas as S
from reelstats.sources.store import TableStore
from reelstats.sources.tables import load_inputs

CURRENT_RATINGS_STORED = S.struct_of(
    ("user_id", S.L), ("movie_id", S.L), ("rating", S.I), ("epoch_s", S.L), ("from_feed", S.BOOL),
    ("received_at", S.TS), ("drop_id", S.L), ("line_no", S.L))


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_rating_lines(load_inputs(spark, data_dir).feed_lines)


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_movie_lines(load_inputs(spark, data_dir).feed_lines)


def parse_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_user_lines(load_inputs(spark, data_dir).feed_lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines that break their feed's rule in a table of their own; return it."""
    store = TableStore(spark, default_store_root(spark, data_dir) + "/quarantine")
    store.write("bad_lines", feeds.quarantine_bad_lines(load_inputs(spark, data_dir).feed_lines), S.QUARANTINE)
    return store.read("bad_lines", S.QUARANTINE)


def ingest_feed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drops of ``data_dir`` not yet in its ledger; return the ledger."""
    root = default_store_root(spark, data_dir) + "/ingest"
    return ingest_drops(spark, load_inputs(spark, data_dir).feed_lines, root)


def merge_current_ratings(spark: SparkSession, store: TableStore, ratings: DataFrame | None,
                          parsed: DataFrame | None, run_id: str = "") -> DataFrame:
    """Merge ratings rows and parsed feed ratings into the stored current
    ratings; store and return the new version."""
    previous = store.read_or_empty("current_ratings", CURRENT_RATINGS_STORED)
    candidates = previous.unionByName(feeds.rating_candidates(ratings, parsed))
    store.write("current_ratings", feeds.latest_ratings(candidates), CURRENT_RATINGS_STORED, run_id)
    return store.read("current_ratings", CURRENT_RATINGS_STORED)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    inp = load_inputs(spark, data_dir)
    store = TableStore(spark, default_store_root(spark, data_dir) + "/merges")
    merged = merge_current_ratings(spark, store, inp.ratings, feeds.parse_rating_lines(inp.feed_lines))
    return merged.select("user_id", "movie_id", "rating", "epoch_s")


def _stored_merge(store: TableStore, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge into a stored table, which keeps when each row arrived; return the table's own columns."""
    kept = S.struct_of(*[(f.name, f.dataType) for f in schema.fields], ("received_at", S.TS), ("drop_id", S.L), ("line_no", S.L))
    store.write(name, merge(store.read_or_empty(name, kept)), kept)
    return store.read(name, kept).select(schema.fieldNames())


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    store = TableStore(spark, default_store_root(spark, data_dir) + "/merges")
    return _stored_merge(store, "catalogue", S.MOVIES, lambda stored: feeds.upsert_movies(
        inp.movies_in_file_order, feeds.parse_movie_lines(inp.feed_lines), stored))


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    store = TableStore(spark, default_store_root(spark, data_dir) + "/merges")
    return _stored_merge(store, "user_table", S.USERS, lambda stored: feeds.upsert_users(
        inp.users, feeds.parse_user_lines(inp.feed_lines), stored))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new details of users to the stored history; return it."""
    inp = load_inputs(spark, data_dir)
    store = TableStore(spark, default_store_root(spark, data_dir) + "/merges")
    kept = S.struct_of(*[(f.name, f.dataType) for f in S.USERS], ("received_at", S.TS), ("drop_id", S.L), ("line_no", S.L))
    store.write("user_versions", feeds.user_versions(
        inp.users, feeds.parse_user_lines(inp.feed_lines), store.read_or_empty("user_versions", kept)), kept)
    store.write("user_history", feeds.user_history(store.read("user_versions", kept)), S.USER_HISTORY)
    return store.read("user_history", S.USER_HISTORY)
