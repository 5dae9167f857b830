"""Streaming reports.

Each job reads a landing folder of Parquet files as a stream, keeps its
running state in Spark's checkpointed state store and publishes through
``foreachBatch`` into a table store. A replayed micro-batch (after a crash
between publishing and committing its offsets) is recognised by its batch id
in the store's manifest and not published twice, so a stream stopped at any
point and restarted from its checkpoint ends with the same tables as one
uninterrupted run.

Running aggregates are kept at the coarsest key that still answers the
report (per movie, per (state, movie), per day), so the state grows with the
catalogue and the calendar, not with the ratings log; genre rows and titles
are joined to the aggregate when it is published, never to each rating.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstats.functions.times import event_time
from reelstats.operators import feeds as feed_ops
from reelstats.operators import leaderboards as lb
from reelstats.operators.prepare import genre_copies, user_state, zip_state_lookup
from reelstats.plans.ingest import committed_batches, ledger, load_batch
from reelstats.sources import schemas as S
from reelstats.sources.store import TableStore


@dataclass
class StreamSource:
    """Parquet files arriving over time in a folder or, if ``table`` is given,
    in that table of the folder; read at most ``max_files`` files per
    micro-batch."""

    folder: str
    table: str | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # As a pattern, the path may name a single file as well as a folder.
        return reader.parquet(f"{self.folder.rstrip('/')}/{{{self.table}.parquet}}" if self.table else self.folder)


def _published(store: TableStore, name: str, batch_id: int) -> bool:
    return store.has(name, run_id=f"batch-{batch_id}")


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# -- most viewed ------------------------------------------------------------
def top_viewed(spark: SparkSession, ratings: StreamSource, movies: DataFrame, store_root: str,
               checkpoint: str, n: int = lb.DEFAULT_N) -> DataFrame:
    """Running views per movie; after each micro-batch the top n are cut,
    titled and published as ``top_viewed``."""
    store = TableStore(spark, store_root)
    counts = ratings.read(spark, S.RATINGS).groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not _published(store, "top_viewed", batch_id):
            board = lb.top_viewed(batch.withColumn("rated_views", F.col("views")), movies, n)
            store.write("top_viewed", board, S.TOP_VIEWED, run_id=f"batch-{batch_id}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read_or_empty("top_viewed", S.TOP_VIEWED)


# -- state x genre ------------------------------------------------------------
def state_genre_distribution(spark: SparkSession, ratings: StreamSource, users: DataFrame,
                             zip_codes: DataFrame, movies: DataFrame, store_root: str,
                             checkpoint: str) -> DataFrame:
    """Running views per (state, movie) from the stream joined to the static
    user states; each micro-batch publishes them summed per (state, genre)."""
    store = TableStore(spark, store_root)
    states = user_state(users, zip_state_lookup(zip_codes)).select("user_id", "state")
    per_movie = (ratings.read(spark, S.RATINGS).select("user_id", "movie_id").join(states, "user_id")
                 .groupBy("state", "movie_id").agg(F.count(F.lit(1)).alias("views")))
    genres = genre_copies(movies)
    schema = S.distribution("state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not _published(store, "state_genre_distribution", batch_id):
            out = (batch.join(genres, "movie_id").groupBy("state", "genre")
                   .agg(F.sum(F.col("views") * F.col("copies")).cast("bigint").alias("views")))
            store.write("state_genre_distribution", out, schema, run_id=f"batch-{batch_id}")

    _run(per_movie.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read_or_empty("state_genre_distribution", schema)


# -- event-time days and hours ----------------------------------------------------
DAILY = S.struct_of(("day", S.DATE), ("ratings", S.L), ("avg_rating", S.D))
HOURLY = S.struct_of(("hour_start", S.TS), ("hour_end", S.TS), ("ratings", S.L), ("avg_rating", S.D))


def daily_ratings(spark: SparkSession, ratings: StreamSource, store_root: str, checkpoint: str) -> DataFrame:
    """Ratings and mean rating per UTC event day. No watermark: a late row
    is added to its own day however late it comes, and the number of days
    bounds the state. The day is counted from the epoch in whole days, so it
    is the UTC date whatever the session's time zone."""
    store = TableStore(spark, store_root)
    rows = ratings.read(spark, S.RATINGS).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int")))
    days = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not _published(store, "daily_ratings", batch_id):
            out = batch.select("day", "ratings",
                               F.try_divide(F.col("total").cast("double"), F.col("rated")).alias("avg_rating"))
            store.write("daily_ratings", out, DAILY, run_id=f"batch-{batch_id}")

    _run(days.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read_or_empty("daily_ratings", DAILY)


def hourly_ratings(spark: SparkSession, ratings: StreamSource, store_root: str, checkpoint: str,
                   lateness: str = "2 hours") -> DataFrame:
    """Ratings per event-time hour, each hour emitted once, after the
    watermark (latest event time seen minus ``lateness``) has passed its end.

    Spark closes an hour in the micro-batch after the one that moved the
    watermark past it; rows for an hour that arrive after it was emitted are
    discarded, while rows within the bound are always counted. Rows stamped
    before 1970, after the processing time or not at all are set apart first,
    so a corrupt far-future stamp (milliseconds read as seconds) cannot close
    every open hour; they are stored as ``impossible_rating_times``.
    Both tables are appended to, one part per micro-batch.
    """
    store = TableStore(spark, store_root)
    arrived = ratings.read(spark, S.RATINGS)
    possible = F.coalesce(F.col("epoch_s").between(0, F.unix_seconds(F.current_timestamp())), F.lit(False))
    rows = arrived.filter(possible).withColumn("rated_at", F.timestamp_seconds("epoch_s"))
    hours = (rows.withWatermark("rated_at", lateness)
             .groupBy(F.window("rated_at", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
             .select(F.struct(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                              "ratings", "avg_rating").alias("hour")))
    # One query for both, so that they agree on the time of reading.
    both = hours.unionByName(arrived.filter(~possible).select(F.struct(*S.RATINGS.fieldNames()).alias("row")),
                             allowMissingColumns=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, column, schema in (("impossible_rating_times", "row", S.RATINGS), ("hourly_ratings", "hour", HOURLY)):
            if not _published(store, name, batch_id):
                out = batch.filter(F.col(column).isNotNull()).select(f"{column}.*")
                store.append(name, out, schema, run_id=f"batch-{batch_id}")
        batch.unpersist()

    _run(both.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return store.read_all("hourly_ratings", HOURLY)


# -- current ratings ------------------------------------------------------------
CURRENT = S.struct_of(("user_id", S.L), ("movie_id", S.L), ("rating", S.I), ("epoch_s", S.L),
                      ("from_feed", S.BOOL), ("received_at", S.TS), ("drop_id", S.L), ("line_no", S.L))


def current_ratings(spark: SparkSession, ratings: StreamSource, feed_lines: StreamSource,
                    store_root: str, checkpoint: str) -> DataFrame:
    """Ratings rows and delivered rating lines, both streamed, merged into
    the stored latest rating per (user, movie) after every micro-batch. The
    merge keeps the greatest (epoch_s, source, arrival) key per pair; it is
    associative and idempotent, so arrival order, repeats and restarts do
    not change the stored table."""
    store = TableStore(spark, store_root)
    base = feed_ops.rating_candidates(ratings.read(spark, S.RATINGS), None)
    parsed = feed_ops.parse_lines(feed_lines.read(spark, S.FEED_LINES), "ratings.dat", dedupe=False)
    candidates = base.unionByName(feed_ops.rating_candidates(None, parsed))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _published(store, "current_ratings", batch_id):
            previous = store.read_or_empty("current_ratings", CURRENT)
            merged = feed_ops.latest_ratings(previous.unionByName(batch.select(*CURRENT.fieldNames())))
            store.write("current_ratings", merged, CURRENT, run_id=f"batch-{batch_id}")

    _run(candidates.writeStream.foreachBatch(merge), checkpoint)
    return store.read_or_empty("current_ratings", CURRENT).select("user_id", "movie_id", "rating", "epoch_s")


# -- sittings ---------------------------------------------------------------------
SESSIONS = S.struct_of(("user_id", S.L), ("session_start", S.TS), ("session_end", S.TS), ("ratings", S.L), ("movies", S.L))
# Ratings of one movie by one user within a half hour by the clock, which always belong to one session.
_VISITS = S.struct_of(("user_id", S.L), ("movie_id", S.L), ("first_at", S.TS), ("last_at", S.TS), ("ratings", S.L))


def _sessions(visits: DataFrame) -> DataFrame:
    """Visits put together where a user's lie at most 30 minutes apart."""
    earlier = Window.partitionBy("user_id").orderBy("first_at").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(F.col("first_at") <= F.max("last_at").over(earlier) + F.expr("INTERVAL 30 MINUTES"), 0).otherwise(1)
    number = F.sum("begins").over(Window.partitionBy("user_id").orderBy("first_at").rowsBetween(Window.unboundedPreceding, 0))
    return (visits.withColumn("begins", begins).withColumn("number", number).groupBy("user_id", "number")
            .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
                 F.sum("ratings").alias("ratings"), F.count_distinct("movie_id").alias("movies")))


def rating_sessions(spark: SparkSession, ratings: StreamSource, store_root: str, checkpoint: str) -> DataFrame:
    """Each user's sittings: runs of ratings at most 30 minutes apart.

    Each micro-batch adds its rows, reduced to visits, to a stored table from
    which the sessions are then formed anew; Spark keeps no sessions in
    memory between micro-batches. No watermark: a late row joins or connects
    sessions however late it comes. Rows without a user or a plausible time
    are left out.
    """
    store = TableStore(spark, store_root)
    rows = (ratings.read(spark, S.RATINGS).select("user_id", "movie_id", event_time(F.col("epoch_s")).alias("at"))
            .filter(F.col("user_id").isNotNull() & F.col("at").isNotNull()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not _published(store, "rating_visits", batch_id):
            visits = (batch.groupBy("user_id", "movie_id", F.floor(F.unix_millis("at") / 1800000))
                      .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("ratings")))
            store.append("rating_visits", visits, _VISITS, run_id=f"batch-{batch_id}")
        if not _published(store, "rating_sessions", batch_id):
            store.write("rating_sessions", _sessions(store.read_all("rating_visits", _VISITS)), SESSIONS, run_id=f"batch-{batch_id}")

    _run(rows.writeStream.foreachBatch(publish), checkpoint)
    return store.read_or_empty("rating_sessions", SESSIONS)


# -- feed ingest ----------------------------------------------------------------
def feed_ingest(spark: SparkSession, feed_lines: StreamSource, store_root: str, checkpoint: str) -> DataFrame:
    """Delivered lines, each (drop_id, line_no) kept once across
    micro-batches by checkpointed de-duplication, are validated and loaded
    per micro-batch exactly as the batch ingest loads a batch: staging and
    quarantine parts first, the ledger part last as the commit."""
    store = TableStore(spark, store_root)
    lines = feed_lines.read(spark, S.FEED_LINES).dropDuplicates(["drop_id", "line_no"])

    def load(batch: DataFrame, batch_id: int) -> None:
        # Each attempt has an id of its own: parts that a stopped attempt left
        # behind stay uncommitted when the micro-batch is replayed.
        tag = f"stream-{batch_id}-"
        if not any(done.startswith(tag) for done in committed_batches(store)):
            load_batch(store, batch, tag + uuid.uuid4().hex)

    _run(lines.writeStream.foreachBatch(load), checkpoint)
    return ledger(store)
