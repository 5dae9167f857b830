"""Streaming jobs over a data folder.

Each streams one table of the folder (``ratings`` or ``feed_lines``, a file or
a folder of files) with an available-now trigger and returns the table
it publishes. Checkpoints and published tables live in the store kept for the
folder, so running a job again resumes from its checkpoint: files already
read are not read again and the published result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.refresh import default_store_root
from reelstats.session import shared_dir
from reelstats.sources.tables import load_inputs
from reelstats.streaming import jobs
from reelstats.streaming.jobs import StreamSource


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    shared_dir(spark)
    root = f"{default_store_root(spark, data_dir)}/streams/{name}"
    return f"{root}/store", f"{root}/checkpoint"


def _ratings(data_dir: str) -> StreamSource:
    return StreamSource(data_dir, "ratings")


def _feed(data_dir: str) -> StreamSource:
    return StreamSource(data_dir, "feed_lines")


def stream_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    store, ckpt = _paths(spark, data_dir, "top_viewed")
    return jobs.top_viewed(spark, _ratings(data_dir), load_inputs(spark, data_dir).movies, store, ckpt)


def stream_state_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    store, ckpt = _paths(spark, data_dir, "state_genre_distribution")
    return jobs.state_genre_distribution(spark, _ratings(data_dir), inp.users, inp.zip_codes, inp.movies, store, ckpt)


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    store, ckpt = _paths(spark, data_dir, "daily_ratings")
    return jobs.daily_ratings(spark, _ratings(data_dir), store, ckpt)


def stream_hourly_ratings_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    store, ckpt = _paths(spark, data_dir, "hourly_ratings")
    return jobs.hourly_ratings(spark, _ratings(data_dir), store, ckpt)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    store, ckpt = _paths(spark, data_dir, "current_ratings")
    return jobs.current_ratings(spark, _ratings(data_dir), _feed(data_dir), store, ckpt)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Not "rating_sessions": checkpoints there belong to a query that kept its sessions in Spark's state.
    store, ckpt = _paths(spark, data_dir, "sessions_of_visits")
    return jobs.rating_sessions(spark, _ratings(data_dir), store, ckpt)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store, ckpt = _paths(spark, data_dir, "feed_ingest")
    return jobs.feed_ingest(spark, _feed(data_dir), store, ckpt)
