"""Odd inputs: malformed titles, age edges, unknown codes, repeated keys,
empty tables; and the laws of the merges."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from reelstats.operators import catalog, distributions as dist, feeds, leaderboards as lb
from reelstats.operators import prepare, quality
from reelstats.operators.stats import dimension_stats
from reelstats.sources import schemas as S


def movies_df(spark, rows):
    return spark.createDataFrame(rows, S.MOVIES)


def test_titles_that_break_the_form(spark):
    m = movies_df(spark, [(1, "No Year Here", "Drama"), (2, "Tight(1995)", "Drama"),
                          (3, "Spaced (1995) ", "Drama"), (4, "(1995)", "Drama"),
                          (5, "Two  (1995)", "Drama"), (6, "A (Remake) (2000)", "Drama")])
    got = {r.movie_id: (r.title, r.year) for r in prepare.movie_title_year(m).collect()}
    assert got == {1: ("No Year Here", None), 2: ("Tight", "1995"), 3: ("Spaced", "1995"),
                   4: ("", "1995"), 5: ("Two", "1995"), 6: ("A (Remake)", "2000")}
    bad = {r.movie_id for r in quality.malformed_titles(m).collect()}
    assert bad == {1, 2, 3, 4, 5}
    initials = [r.initial for r in catalog.title_initials(m).collect()]
    assert initials == ["A", "N", "S", "T"]  # the empty title has no initial


def test_genre_lists_keep_every_piece(spark):
    m = movies_df(spark, [(1, "A (2000)", "Drama|Drama"), (2, "B (2000)", "Comedy|"),
                          (3, "C (2000)", ""), (4, "D (2000)", None), (1, "A (2000)", "Drama|Drama")])
    arrays = {(r.movie_id, tuple(r.genres) if r.genres is not None else None)
              for r in prepare.movie_genre_array(m).collect()}
    assert arrays == {(1, ("Drama", "Drama")), (2, ("Comedy", "")), (3, ("",)), (4, None)}
    counts = dict((r.genre, r.movie_count) for r in catalog.movie_count_by_genre(m).collect())
    assert counts == {"Drama": 4, "Comedy": 1, "": 2}


def test_age_edges(spark):
    users = spark.createDataFrame([(i, "M", a, 0, "1") for i, a in
                                   enumerate([0, 1, 10, 11, 60, 61, 70, 71, None, -3, 95])], S.USERS)
    groups = [r.age_group for r in prepare.user_age_group(users).orderBy("user_id").collect()]
    bands = [r.age_band for r in prepare.user_age_band(users).orderBy("user_id").collect()]
    assert groups == ["80-Beyond", "6-10", "6-10", "11-15", "56-60", "61-65", "66-70", "80-Beyond",
                      None, "80-Beyond", "80-Beyond"]
    assert bands == ["60-Beyond", "1-10", "1-10", "11-20", "51-60", "60-Beyond", "60-Beyond",
                     "60-Beyond", None, "60-Beyond", "60-Beyond"]


def test_unknown_codes_give_null_names(spark):
    users = spark.createDataFrame([(1, "F", 25, 21, "x"), (2, "F", 25, None, "x"), (3, "F", 25, 12, "x")], S.USERS)
    names = {r.user_id: r.occupation_name for r in prepare.user_occupation(users).collect()}
    assert names == {1: None, 2: None, 3: "programmer"}
    states = spark.createDataFrame([("DC",), ("NY",), ("None",), ("ny",)], "state string")
    got = {r.state: r.state_name for r in prepare.state_names(states).collect()}
    assert got == {"DC": None, "NY": "New York", "None": None, "ny": None}


def test_repeated_dimension_keys_multiply_counts(spark):
    # Movie 1 listed twice (same line) and with a genre listed twice.
    m = movies_df(spark, [(1, "A (2000)", "Drama|Drama"), (1, "A (2000)", "Drama|Drama"), (2, "B (2000)", "Comedy")])
    users = spark.createDataFrame([(1, "F", 25, 1, "z")], S.USERS)
    ratings = spark.createDataFrame([(1, 1, 5, 0), (1, 2, 3, 0)], S.RATINGS)
    segs = prepare.user_segments(users, prepare.zip_state_lookup(
        spark.createDataFrame([], S.ZIP_CODES).withColumn("file_order", F.struct(F.lit("f"), F.lit(0)))))
    d = dist.genre_distribution(dimension_stats(ratings, segs, "state"), m, "state")
    assert {(r.state, r.genre): r.views for r in d.collect()} == {("None", "Drama"): 4, ("None", "Comedy"): 1}
    board = lb.viewed_per_segment(dimension_stats(ratings, segs, "gender"), m, "gender", 10, ["F"])
    assert [(r.movie_id, r.views) for r in board.orderBy("rank").collect()] == [(1, 2), (2, 1)]


def test_empty_inputs_give_empty_reports(spark):
    m = movies_df(spark, [(1, "A (2000)", "Drama")])
    ratings = spark.createDataFrame([], S.RATINGS)
    assert catalog.movie_avg_ratings(ratings, m).count() == 0
    assert lb.top_viewed(ratings, m).count() == 0
    assert lb.viewed_per_genre(ratings, m).count() == 0
    one = spark.createDataFrame([("a", "MA", "Drama", 3)], "dimension string, segment string, genre string, views long")
    totals = dist.totals_by_dimension(one, {"a": "first", "b": "second"}).collect()
    assert {(t.report, t.total_views, t.segments, t.row_count, t.consistent) for t in totals} == {
        ("first", 3, 1, 1, False), ("second", None, 0, 0, False)}


T0 = dt.datetime(2003, 3, 1, tzinfo=dt.timezone.utc)
rating_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 5), st.integers(0, 3)),
                       min_size=1, max_size=12)
feed_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(1, 5), st.integers(0, 3),
                               st.integers(1, 3), st.integers(1, 4)), max_size=8)


@settings(max_examples=8, deadline=None)
@given(rating_rows, feed_rows, st.integers(0, 3))
def test_current_ratings_merge_is_order_free_and_idempotent(spark, ratings, fed, cut):
    r = spark.createDataFrame(ratings, S.RATINGS)
    parsed = spark.createDataFrame(
        [(d, ln, T0 + dt.timedelta(days=d), u, m, rt, e) for (u, m, rt, e, d, ln) in fed], S.PARSED_RATINGS)
    one = feeds.latest_ratings(feeds.rating_candidates(r, parsed))
    # Merging in two steps, and merging the result again, give the same rows.
    first = feeds.latest_ratings(feeds.rating_candidates(spark.createDataFrame(ratings[:cut], S.RATINGS), None))
    second = feeds.latest_ratings(first.unionByName(feeds.rating_candidates(
        spark.createDataFrame(ratings[cut:], S.RATINGS), parsed)))
    again = feeds.latest_ratings(second.unionByName(feeds.rating_candidates(r, parsed)))
    as_set = lambda df: sorted(tuple(x) for x in df.select("user_id", "movie_id", "rating", "epoch_s").collect())
    assert as_set(one) == as_set(second) == as_set(again)


def test_min_support_counts_pairs_of_repeated_movie_rows(spark):
    # Made-up catalogue: movie 1 is listed twice with the same line.
    m = movies_df(spark, [(1, "A (2000)", "Drama"), (1, "A (2000)", "Drama"), (2, "B (2000)", "Drama")])
    ratings = spark.createDataFrame([(u, 1, 4, 0) for u in range(3)] + [(u, 2, 5, 0) for u in range(5)], S.RATINGS)
    got = [(r.movie_id, r.rating_count) for r in lb.top_rated_min_support(ratings, m, min_ratings=6).collect()]
    assert got == [(1, 6)]
