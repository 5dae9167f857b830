"""Stored tables: the refresh, its resume after a stop, and the feed ingest."""

import pytest
from pyspark.sql import functions as F
from reelstats.plans import reports
from reelstats.plans.refresh import BaseTables, REPORT_SCHEMAS, STORED_TABLES, refresh
from reelstats.sources.store import TableStore
from reelstats.sources.tables import load_inputs
from tests.compare import diff, normalized


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_refresh_stores_every_report_once(spark, data_dir, scratch):
    inputs = load_inputs(spark, data_dir)
    first = counts(refresh(spark, inputs, scratch, run_id="r1"))
    assert list(first) == STORED_TABLES and len(first) == 21
    store = TableStore(spark, scratch)
    for name in ["state_top_genre", "top_viewed_by_gender", "movie_avg_ratings"]:
        stored = store.read(name, REPORT_SCHEMAS[name])
        live = getattr(reports, name)(spark, data_dir)
        assert normalized(stored.collect()) == normalized(live.select(*stored.columns).collect()), name
        assert first[name] == live.count()
    assert first["ratings"] == inputs.ratings.count()
    # A second run replaces, and does not add to, the stored rows.
    second = counts(refresh(spark, inputs, scratch, run_id="r2"))
    assert second == first
    assert store.read("ratings", REPORT_SCHEMAS["ratings"]).count() == first["ratings"]


def test_resume_finishes_a_stopped_run(spark, data_dir, scratch):
    inputs = load_inputs(spark, data_dir)
    full = counts(refresh(spark, inputs, f"{scratch}/full", run_id="x"))
    store = TableStore(spark, f"{scratch}/stopped")
    # A run that stopped part way: two reports stored, one half written.
    store.write("distinct_genres", reports.distinct_genres(spark, data_dir), REPORT_SCHEMAS["distinct_genres"], "x")
    store.write("top_viewed", reports.top_viewed(spark, data_dir), REPORT_SCHEMAS["top_viewed"], "x")
    half = reports.state_genre_distribution(spark, data_dir).limit(3)
    half.write.parquet(f"{scratch}/stopped/state_genre_distribution/partial")
    resumed = counts(refresh(spark, inputs, f"{scratch}/stopped", run_id="x", resume=True))
    assert resumed == full
    versions = store.manifest().filter(F.col("table_name") == "distinct_genres").count()
    assert versions == 1  # read back, not computed again


def test_base_tables_refuse_to_store_before_cleaning(spark, data_dir, scratch):
    with pytest.raises(RuntimeError):
        BaseTables(load_inputs(spark, data_dir)).store(TableStore(spark, scratch))
