"""Sketch answers against exact counts, within the error each estimate allows."""

import duckdb
import numpy as np
import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _check_estimates(est: dict, exact: dict):
    assert set(est) == set(exact)
    rel = []
    for key, true in exact.items():
        e = est[key]
        if true < 100:
            assert e == true, (key, e, true)
        rel.append(abs(e - true) / max(true, 1))
    rel = np.array(rel)
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15


def test_heavy_movies_on_one_hot_movie(spark):
    # Made-up log where one movie holds a third of all rows.
    rows = [(u, 1 if u % 3 == 0 else 2 + u % 500, 4, 0) for u in range(30000)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, epoch_s long").repartition(7)
    from reelstats.operators.sketches import heavy_movies
    got = {r.movie_id: r.views_estimate for r in heavy_movies(df).collect()}
    assert set(got) == {1} and abs(got[1] - 10000) <= 30
