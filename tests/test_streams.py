"""Streams fed file by file, stopped half way and restarted from their
checkpoints, end with the batch answers."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from reelstats.plans import reference_sql, reports
from reelstats.streaming import jobs
from reelstats.streaming.jobs import StreamSource
from tests.compare import diff


def split_into_files(src: str, dest: str, key_sql: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in file order."""
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        name = f"{dest}/part-{i:03d}.parquet"
        duckdb.sql(f"""COPY (SELECT * EXCLUDE (pos) FROM (SELECT *, row_number() OVER () AS pos FROM '{src}')
                     WHERE {key_sql} % {parts} = {i} ORDER BY pos) TO '{name}' (FORMAT parquet)""")
        names.append(name)
    return names


def feed_in_two_steps(files, landing):
    os.makedirs(landing, exist_ok=True)
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    yield
    for f in files[half:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    yield


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_current_ratings_stream_matches_merge(spark, data_dir, tmp_path):
    rfiles = split_into_files(f"{data_dir}/ratings.parquet", str(tmp_path / "r"), "pos", 3)
    ffiles = split_into_files(f"{data_dir}/feed_lines.parquet", str(tmp_path / "f"), "drop_id", 3)
    rl, fl = str(tmp_path / "rl"), str(tmp_path / "fl")
    for _ in zip(feed_in_two_steps(rfiles, rl), feed_in_two_steps(ffiles, fl)):
        got = jobs.current_ratings(spark, StreamSource(rl, max_files=1), StreamSource(fl, max_files=1),
                                   str(tmp_path / "store"), str(tmp_path / "ck"))
    assert diff(got, data_dir, reference_sql("current_ratings")) == ""


def test_hourly_watermark_discards_rows_after_their_hour_closed(spark, tmp_path):
    # Made-up events: three files in arrival order.
    t0 = int(dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    # An hour closes in the micro-batch after the one that moved the watermark
    # past its end; a row for it arriving after that is dropped.
    batches = [
        [(1, 1, 4, t0 + 60), (2, 1, 2, t0 + 120)],           # hour 0
        [(3, 1, 5, t0 + 5 * 3600)],                          # hour 5: watermark moves to 3:00
        [(4, 1, 5, t0 + 9 * 3600)],                          # hour 0 closes; watermark moves to 7:00
        [(5, 1, 3, t0 + 200), (6, 1, 1, t0 + 4 * 3600 + 10)],  # late for hour 0: dropped; hour 4 kept
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, epoch_s long") \
            .coalesce(1).write.parquet(str(landing / f"b{i}"))
    src = StreamSource(str(landing) + "/*", max_files=1)
    out = jobs.hourly_ratings(spark, src, str(tmp_path / "s"), str(tmp_path / "ck"), lateness="2 hours")
    got = sorted((r.hour_start.hour, r.ratings) for r in out.collect())
    # Hour 0 is emitted once, without the late row; hour 9 is still open.
    assert got == [(0, 2), (4, 1), (5, 1)]


def test_impossible_times_are_stored_apart_from_the_hours(spark, tmp_path):
    # Made-up events: milliseconds, a time before 1970 and none at all.
    t0 = 978307200
    odd = [(3, 1, 5, t0 * 1000), (4, 1, 5, -60), (5, 1, 5, None)]
    for i, rows in enumerate([[(1, 1, 4, t0 + 60), *odd], [(2, 1, 2, t0 + 9 * 3600)]]):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, epoch_s long") \
            .coalesce(1).write.parquet(str(tmp_path / "landing" / f"b{i}"))
    src = StreamSource(str(tmp_path / "landing") + "/*", max_files=1)
    out = jobs.hourly_ratings(spark, src, str(tmp_path / "s"), str(tmp_path / "ck"))
    assert [(r.hour_start.hour, r.ratings) for r in out.collect()] == [(0, 1)]
    apart = jobs.TableStore(spark, str(tmp_path / "s")).read_all("impossible_rating_times", jobs.S.RATINGS)
    assert sorted(r.user_id for r in apart.collect()) == [3, 4, 5]


def test_late_rows_join_sessions_across_restarts(spark, data_dir, tmp_path):
    """Made-up sittings whose middle arrives last, then the ratings of a folder in four parts."""
    t0 = 978307200
    landing, store, ckpt = str(tmp_path / "landing"), str(tmp_path / "s"), str(tmp_path / "ck")
    parts = [[(1, 1, 4, t0), (1, 2, 4, t0 + 3600), (2, 1, 5, t0 * 1000 + 250), (None, 1, 5, t0), (3, 1, 5, 0)],
             [(1, 1, None, t0 + 1800), (2, 1, 5, t0 + 1801)]]
    wanted = [{(1, 0.0, 0.0, 1, 1), (1, 3600.0, 3600.0, 1, 1), (2, 0.25, 0.25, 1, 1)},
              {(1, 0.0, 3600.0, 3, 2), (2, 0.25, 0.25, 1, 1), (2, 1801.0, 1801.0, 1, 1)}]
    for i, (rows, sessions) in enumerate(zip(parts, wanted, strict=True)):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, epoch_s long").coalesce(1).write.parquet(f"{landing}/b{i}")
        out = jobs.rating_sessions(spark, StreamSource(f"{landing}/*"), store, ckpt)
        seconds = [(F.unix_micros(c) / 1e6 - t0).alias(c) for c in ("session_start", "session_end")]
        assert set(map(tuple, out.select("user_id", *seconds, "ratings", "movies").collect())) == sessions
    assert not os.path.exists(f"{ckpt}/state")  # sessions are kept in the stored table, not in memory

    files = split_into_files(f"{data_dir}/ratings.parquet", str(tmp_path / "parts"), "pos", 4)
    for _ in feed_in_two_steps(files, str(tmp_path / "whole")):
        out = jobs.rating_sessions(spark, StreamSource(str(tmp_path / "whole"), max_files=1), str(tmp_path / "ws"), str(tmp_path / "wck"))
    assert diff(out, data_dir, reference_sql("stream_rating_sessions")) == ""
