"""Tables that are folders of files, and merges over changing inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators import feeds as merge
from reelstats.plans import ingest, reports, streams
from reelstats.plans.ingest import staged
from reelstats.sources import schemas as S
from reelstats.sources.store import TableStore
from reelstats.streaming import jobs


def test_streams_read_tables_of_many_files(spark, data_root, scratch):
    for name in ("movies", "ratings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    got = streams.stream_top_viewed(spark, scratch).select("movie_id", "views").collect()
    assert got and sorted(got) == sorted(reports.top_viewed(spark, scratch).select("movie_id", "views").collect())


def test_late_older_drop_changes_nothing_and_new_base_rows_join(spark):
    def fed(drop, title):
        return spark.createDataFrame([(drop, 1, dt.datetime(2003, 3, drop), 1, title, "Drama")],
                                     "drop_id long, line_no long, received_at timestamp, movie_id long, raw_title string, raw_genres string")
    base = spark.createDataFrame([(1, "base", "War")], S.MOVIES)
    stored = merge.upsert_movies(base, fed(5, "new"))
    more = base.unionByName(spark.createDataFrame([(2, "second", "War")], S.MOVIES))
    again = merge.upsert_movies(more, fed(3, "late"), stored)
    assert {(r.movie_id, r.raw_title) for r in again.collect()} == {(1, "new"), (2, "second")}


def test_stream_stopped_before_its_ledger_doubles_nothing(spark, data_root, scratch, monkeypatch):
    source = jobs.StreamSource(f"{data_root}/sf0.001", "feed_lines")
    append = TableStore.append

    def stop_at_ledger(self, name, *args, **kwargs):
        if name == ingest.LEDGER_PARTS:
            raise RuntimeError("stopped")
        return append(self, name, *args, **kwargs)
    monkeypatch.setattr(TableStore, "append", stop_at_ledger)
    with pytest.raises(Exception):
        jobs.feed_ingest(spark, source, f"{scratch}/store", f"{scratch}/checkpoint")
    monkeypatch.setattr(TableStore, "append", append)
    jobs.feed_ingest(spark, source, f"{scratch}/store", f"{scratch}/checkpoint")
    rows = staged(TableStore(spark, f"{scratch}/store"), "ratings.dat")
    assert rows.count() == rows.select("drop_id", "line_no").distinct().count() > 0
    assert rows.filter(F.col("drop_id").isNull()).count() == 0
