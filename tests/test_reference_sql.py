"""Every job with reference SQL returns the same rows as the SQL, which is
written join-first in DuckDB, independently of the Spark plans."""

import pytest
from pyspark.sql import functions as F

from reelstats.plans import feeds, reference_sql, reference_sql_names, reports, streams
from reelstats.plans.refresh import input_fingerprint
from tests.compare import diff

# rating_time and stream_daily_ratings hold far-future instants that Python
# datetimes cannot hold; they are compared as text (below, and in the
# stream tests).
NAMES = [n for n in reference_sql_names() if n not in ("rating_time", "stream_daily_ratings")]


def job(name):
    for module in (reports, feeds, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert diff(job(name)(spark, data_dir), data_dir, reference_sql(name)) == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_time_as_text(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = reports.rating_time(spark, data_dir).select(
        "user_id", "movie_id", "rating", # Spark writes years past 9999 with a leading '+'.
        F.regexp_replace(F.date_format("rated_at", "yyyy-MM-dd HH:mm:ss"), r"^\+", "").alias("t"))
    sql = ("SELECT user_id, movie_id, rating, strftime(rated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS t "
           f"FROM ({reference_sql('rating_time')})")
    assert diff(got, data_dir, sql) == ""


def test_fingerprint_is_stable(spark, data_root):
    assert input_fingerprint(spark, f"{data_root}/sf0.01") == input_fingerprint(spark, f"{data_root}/sf0.01/")
    assert input_fingerprint(spark, f"{data_root}/sf0.01") != input_fingerprint(spark, f"{data_root}/odd")
