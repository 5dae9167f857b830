"""Feed ingest: load every delivered drop once, with a ledger per drop.

One run takes every drop that the ledger lacks, in order of arrival
(received_at, then drop_id), optionally in batches of a bounded number of
drops. For each batch:

1. copies of a line (a resent drop) are dropped by (drop_id, line_no) and
   each line is validated under its feed's rule;
2. valid lines are appended to the staging table of their feed and invalid
   lines to the quarantine table, each part tagged with the batch id;
3. the batch's ledger rows are appended last; that append commits the batch.

Readers of staging and quarantine only take parts whose batch is in the
ledger, so a run that stops anywhere before step 3 leaves nothing visible,
and the rerun loads those drops again under a new batch id: no line is lost
or doubled.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.lines import FEED_RULES
from reelstats.operators.feeds import with_validity
from reelstats.sources import schemas as S
from reelstats.session import shared_dir
from reelstats.sources.store import TableStore

LEDGER_PARTS = "feed_ledger"
QUARANTINE = "feed_quarantine"
LEDGER_PART_SCHEMA = S.struct_of(*[(f.name, f.dataType) for f in S.LEDGER.fields], ("batch_id", S.S))
STAGING = {
    "ratings.dat": ("staged_ratings", S.PARSED_RATINGS),
    "movies.dat": ("staged_movies", S.PARSED_MOVIES),
    "users.dat": ("staged_users", S.PARSED_USERS),
}


def committed_batches(store: TableStore) -> set[str]:
    parts = store.read_all(LEDGER_PARTS, LEDGER_PART_SCHEMA)
    # One row per committed batch id: a small set.
    return {r.batch_id for r in parts.select("batch_id").distinct().collect()}


def ledger(store: TableStore) -> DataFrame:
    """drop_id, feed, received_at, lines, good_lines, bad_lines per drop."""
    parts = store.read_all(LEDGER_PARTS, LEDGER_PART_SCHEMA)
    return (parts.groupBy("drop_id").agg(
        F.first("feed").alias("feed"), F.min("received_at").alias("received_at"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("good_lines").cast("bigint").alias("good_lines"),
        F.sum("bad_lines").cast("bigint").alias("bad_lines")))


def staged(store: TableStore, feed: str) -> DataFrame:
    """The committed staging rows of one feed."""
    name, schema = STAGING[feed]
    return store.read_all(name, schema, committed_batches(store))


def quarantined(store: TableStore) -> DataFrame:
    return store.read_all(QUARANTINE, S.QUARANTINE, committed_batches(store))


def load_batch(store: TableStore, lines: DataFrame, batch_id: str) -> None:
    """Steps 1-3 for a set of lines whose drops are not yet in the ledger.

    ``lines`` must hold each (drop_id, line_no) of those drops, copies
    allowed. The validated lines are written once as a work table of the
    batch and read back, so that the five writes do not each re-read and
    re-validate the input.
    """
    work = f"{store.root}/_work/{batch_id}"
    with_validity(lines).write.mode("overwrite").parquet(work)
    checked = store.spark.read.parquet(work)
    parts = []
    for feed, (name, schema) in STAGING.items():
        rule = FEED_RULES[feed]
        rows = checked.filter((F.col("feed") == feed) & F.col("valid")).select(
            "drop_id", "line_no", "received_at", *rule.columns(F.col("_fields")))
        parts.append((name, rows, schema))
    bad = checked.filter(~F.col("valid")).select("drop_id", "line_no", "feed", "received_at", "line")
    parts.append((QUARANTINE, bad, S.QUARANTINE))
    # The four parts are independent jobs over the same work table.
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        for done in [pool.submit(store.append, n, df, sc, batch_id) for n, df, sc in parts]:
            done.result()
    counts = checked.groupBy("drop_id").agg(
        F.first("feed").alias("feed"), F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("good_lines"))
    counts = counts.withColumn("bad_lines", F.col("lines") - F.col("good_lines")).withColumn("batch_id", F.lit(batch_id))
    store.append(LEDGER_PARTS, counts, LEDGER_PART_SCHEMA, run_id=batch_id)


def ingest_drops(spark: SparkSession, feed_lines: DataFrame, store_root: str,
                 max_drops_per_batch: int | None = None) -> DataFrame:
    """Load every drop that the ledger lacks; return the whole ledger."""
    shared_dir(spark)  # the store lives under the shared folder
    store = TableStore(spark, store_root)
    while True:
        done = ledger(store).select("drop_id")
        pending = feed_lines.join(done, "drop_id", "left_anti")
        if max_drops_per_batch is not None:
            # The next drops in arrival order: at most max_drops_per_batch ids.
            order = pending.groupBy("drop_id").agg(F.min("received_at").alias("received_at"))
            chosen = [r.drop_id for r in order.orderBy("received_at", "drop_id")
                      .limit(max_drops_per_batch).collect()]
            if not chosen:
                break
            batch = pending.filter(F.col("drop_id").isin(chosen))
        else:
            if pending.limit(1).count() == 0:
                break
            batch = pending
        load_batch(store, batch, f"batch-{uuid.uuid4().hex}")
        if max_drops_per_batch is None:
            break
    return ledger(store)
