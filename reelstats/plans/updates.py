"""The nightly update: take in new drops and bring all stored tables up to date.

The ratings log is never aggregated again. The shared statistics of a refresh
are sums, so ratings that arrive are added to them. A corrected or new user
moves earlier ratings to another audience: only the ratings of such users are
read from the log, taken off under their old details and added under the new
ones. The reports follow from the catalogue and the statistics as in a refresh.

All tables of a run are published at once, together with the list of the drops
they hold. A run that stops before has changed nothing, and the next one takes
the same drops again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import feeds, leaderboards as lb, prepare
from reelstats.operators.stats import add_up, movie_stats, segment_movie_stats
from reelstats.plans.refresh import (MOVIE_STATS, REPORT_SCHEMAS, _Run, _store_reports, default_store_root, refresh,
                                     stored_totals)
from reelstats.session import shared_dir
from reelstats.sources import schemas as S
from reelstats.sources.store import Draft, TableStore
from reelstats.sources.tables import Inputs, load_inputs

ARRIVAL = [("received_at", S.TS), ("drop_id", S.L), ("line_no", S.L)]
CATALOGUE = S.struct_of(*[(f.name, f.dataType) for f in S.MOVIES], *ARRIVAL)
USER_TABLE = S.struct_of(*[(f.name, f.dataType) for f in S.USERS], *ARRIVAL)
APPLIED = S.struct_of(("drop_id", S.L))
# The ratings log is written whole again once this many updates have extended it.
MOST_EXTENSIONS = 60
# Rows that one task compares; nearly all of them differ, and it holds each in memory.
ROWS_COMPARED = 1_000_000


def _refreshed(store: TableStore) -> bool:
    """Whether the ratings log and the statistics come from the same run."""
    runs = {store.run_of(name) for name in ("ratings", "_movie_stats", "_segment_movie_stats", "movie_avg_ratings")}
    return len(runs) == 1 and None not in runs


def prepare_update(spark: SparkSession, inputs: Inputs, store: TableStore, n: int = lb.DEFAULT_N) -> Draft:
    """The stored tables with all new drops applied, as a draft; an empty one without new drops."""
    draft = Draft(store)
    # After a full refresh the tables hold no drops, whatever earlier updates took in.
    updated = store.run_of("_applied_drops") == store.run_of("ratings")
    applied = store.read("_applied_drops", APPLIED) if updated else spark.createDataFrame([], APPLIED)
    pending = inputs.feed_lines.join(applied, "drop_id", "left_anti")
    if pending.isEmpty():
        return draft
    run_id = f"update-{uuid.uuid4().hex}"
    work = f"{store.root}/_work/{run_id}"
    feeds.with_validity(pending).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    run = _Run(spark, draft, run_id, resume=False)

    old_catalogue = store.read("_catalogue", CATALOGUE) if updated else None
    old_table = store.read("_user_table", USER_TABLE) if updated else None
    old_ratings = store.read("ratings", S.CLEAN_RATINGS)
    old_stats = store.read("_segment_movie_stats", S.SEGMENT_MOVIE_STATS)
    old_movie_stats = store.read("_movie_stats", MOVIE_STATS)
    new_ratings = feeds.valid_rows(lines, "ratings.dat").select("user_id", "movie_id", "rating", "epoch_s")
    draft.write("_catalogue", feeds.upsert_movies(inputs.movies_in_file_order, feeds.valid_rows(lines, "movies.dat"), old_catalogue), CATALOGUE, run_id)
    draft.write("_user_table", feeds.upsert_users(inputs.users, feeds.valid_rows(lines, "users.dat"), old_table), USER_TABLE, run_id)
    catalogue, users = draft.read("_catalogue", CATALOGUE), draft.read("_user_table", USER_TABLE)

    zips = prepare.zip_state_lookup(inputs.zip_codes)
    before = prepare.user_segments(old_table if updated else inputs.users, zips)
    now = prepare.user_segments(users, zips)
    same = now.join(before.select([F.col(c).alias(f"old_{c}") for c in before.columns]),
                    [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in before.columns], "left_anti")
    same.select("user_id").write.parquet(f"{work}/changed_users")
    changed = spark.read.schema("user_id long").parquet(f"{work}/changed_users")
    # Few of the log's ratings, which the statistics read several times: they are looked up once.
    old_ratings.select("user_id", "movie_id", "rating").join(changed, "user_id", "left_semi").write.parquet(f"{work}/moved")
    moved = spark.read.schema(old_ratings.select("user_id", "movie_id", "rating").schema).parquet(f"{work}/moved")
    arrived = moved.unionByName(new_ratings.drop("epoch_s"))
    run.tables({
        "_segment_movie_stats": lambda: add_up(
            [(old_stats, 1), (segment_movie_stats(arrived, now), 1), (segment_movie_stats(moved, before), -1)],
            ["dimension", "segment", "movie_id"]),
        "_movie_stats": lambda: add_up([(old_movie_stats, 1), (movie_stats(new_ratings), 1)], ["movie_id"]),
        "movies": lambda: prepare.clean_movies(catalogue),
        "users": lambda: users.select(S.USERS.names),
    })
    added = prepare.rating_time(new_ratings)
    if len(store.paths_of("ratings")) > MOST_EXTENSIONS:
        draft.write("ratings", old_ratings.unionByName(added), S.CLEAN_RATINGS, run_id)
    else:
        draft.write("ratings", added, S.CLEAN_RATINGS, run_id, extend=True)
    _store_reports(run, catalogue, draft.read("_movie_stats", MOVIE_STATS), draft.read("_segment_movie_stats", S.SEGMENT_MOVIE_STATS), n)
    draft.write("_bad_lines", lines.filter(~F.col("valid")), S.QUARANTINE, run_id, extend=updated)
    draft.write("_applied_drops", lines.select("drop_id").distinct(), APPLIED, run_id, extend=updated)
    return draft


def update_reports(spark: SparkSession, inputs: Inputs, store_root: str, n: int = lb.DEFAULT_N) -> DataFrame:
    """Apply the drops that the store lacks; return the stored tables with their sizes.

    A store without a complete refresh gets one first.
    """
    shared_dir(spark)
    store = TableStore(spark, store_root)
    if not _refreshed(store):
        refresh(spark, inputs, store_root, run_id=f"refresh-{uuid.uuid4().hex}", n=n)
        store.refresh_manifest()
    prepare_update(spark, inputs, store, n).publish()
    store.refresh_manifest()
    return stored_totals(store)


def update_reports_from_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly update of the tables kept for ``data_dir``."""
    return update_reports(spark, load_inputs(spark, data_dir), default_store_root(spark, data_dir) + "/nightly")


def _difference(before: DataFrame, after: DataFrame, tasks: int = 1) -> DataFrame:
    """Equal rows matched one for one: same_rows, removed_rows, added_rows."""
    columns = before.columns
    counted = (before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
               .unionByName(after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
               .repartition(tasks, *columns).groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    both = F.least("_old", "_new")
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in (
        (both, "same_rows"), (F.col("_old") - both, "removed_rows"), (F.col("_new") - both, "added_rows"))])


def compare_update(spark: SparkSession, inputs: Inputs, store_root: str) -> DataFrame:
    """How many rows of each stored table the new drops would leave, remove and add.

    The tables of the update are prepared beside the published ones, which
    stay as they are.
    """
    shared_dir(spark)
    store = TableStore(spark, store_root)
    if not _refreshed(store):
        refresh(spark, inputs, store_root, run_id=f"refresh-{uuid.uuid4().hex}")
        store.refresh_manifest()
    draft = prepare_update(spark, inputs, store)
    published, drafted = store.stored_tables(), draft.stored_tables()
    rows = []
    for name, schema in REPORT_SCHEMAS.items():
        if not name.startswith("_"):
            # The rows of an extended table lie in the same folders as before, so each has its match.
            shared = set(store.paths_of(name)) & set(draft.paths_of(name))
            kept = published[name] if shared else 0
            tasks = 1 + (published[name] + drafted[name]) // ROWS_COMPARED
            same, removed, added = _difference(store.read(name, schema, shared), draft.read(name, schema, shared), tasks).first()
            rows.append((name, kept + same, removed, added))
    return spark.createDataFrame(rows, "table_name string, same_rows long, removed_rows long, added_rows long")


def compare_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the drops of ``data_dir`` would change in its stored tables, drops
    of earlier nightly updates included."""
    return compare_update(spark, load_inputs(spark, data_dir), default_store_root(spark, data_dir) + "/comparison")
