"""Known answers on the hand-sized fixture."""

import pytest

from reelstats.plans import feeds, reports
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def fx(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_title_and_year(spark, fx):
    got = {r.movie_id: (r.title, r.year) for r in reports.movie_title_year(spark, fx).collect()}
    assert got[3] == ("Café Noir (Nuit, La)", "1995")
    assert got[4] == ("eleventh Kite, The", "1919")


def test_rating_time_is_utc(spark, fx):
    from pyspark.sql import functions as F
    first = reports.rating_time(spark, fx).filter("user_id = 1 AND movie_id = 1")
    assert first.select(F.date_format("rated_at", "yyyy-MM-dd HH:mm:ss")).first()[0] == "2001-09-09 01:46:40"


def test_user_segments(spark, fx):
    states = dict(rows(reports.user_state(spark, fx), "user_id", "state"))
    assert states == {1: "MA", 2: "NY", 3: "None", 4: "DC", 5: "None"}
    groups = dict(rows(reports.user_age_group(spark, fx), "user_id", "age_group"))
    assert groups == {1: "6-10", 2: "21-25", 3: "56-60", 4: "41-45", 5: "46-50"}
    bands = dict(rows(reports.user_age_band(spark, fx), "user_id", "age_band"))
    assert bands == {1: "1-10", 2: "21-30", 3: "51-60", 4: "41-50", 5: "41-50"}


def test_catalogue(spark, fx):
    assert dict(rows(reports.movie_count_by_genre(spark, fx), "genre", "movie_count")) == {
        "Drama": 3, "Comedy": 2, "Action": 1, "Children's": 1, "Sci-Fi": 1}
    assert rows(reports.distinct_years(spark, fx), "year") == [("1919",), ("1971",), ("1980",), ("1995",), ("2000",)]
    assert [r[0] for r in rows(reports.title_initials(spark, fx), "initial")] == ["$", "C", "H", "O", "e"]
    assert rows(reports.movie_avg_ratings(spark, fx), "movie_id", "avg_rating") == [
        (4, 5.0), (1, 4.25), (2, 4.0), (3, 4.0), (5, 2.0)]


def test_top_viewed_cuts_before_titles(spark, fx):
    got = rows(reports.top_viewed(spark, fx, n=6), "movie_id", "views")
    assert got == [(1, 4), (2, 3), (3, 2), (4, 1), (5, 1)]


def test_segment_leaderboards(spark, fx):
    viewed = rows(reports.top_viewed_by_gender(spark, fx).orderBy("gender", "rank"), "gender", "movie_id", "views")
    assert viewed == [("F", 1, 2), ("F", 3, 2), ("F", 4, 1), ("M", 2, 3), ("M", 1, 2)]
    rated = rows(reports.top_rated_by_gender(spark, fx).orderBy("gender", "rank"), "gender", "movie_id", "avg_rating")
    assert rated == [("F", 1, 5.0), ("F", 4, 5.0), ("F", 3, 4.0), ("M", 2, 4.0), ("M", 1, 3.5)]
    drama = reports.top_viewed_by_genre(spark, fx).filter("genre = 'Drama'").orderBy("rank")
    assert rows(drama, "movie_id", "views") == [(1, 4), (3, 2), (5, 1)]
    band = reports.top_rated_by_age(spark, fx).filter("age_band = '41-50'").orderBy("rank")
    assert rows(band, "movie_id", "avg_rating") == [(1, 5.0), (3, 4.0), (2, 3.0)]


def test_distributions_and_leaders(spark, fx):
    d1 = reports.state_genre_distribution(spark, fx).collect()
    assert len(d1) == 13 and sum(r.views for r in d1) == 17
    prog = dict(rows(reports.genres_for_occupation(spark, fx), "genre", "views"))
    assert prog == {"Action": 2, "Sci-Fi": 2, "Comedy": 1, "Drama": 1}
    top = sorted(rows(reports.state_top_genre(spark, fx), "state", "genre"))
    assert top == [("DC", "Drama"), ("MA", "Drama"), ("NY", "Action"), ("NY", "Comedy"), ("NY", "Drama"),
                   ("NY", "Sci-Fi"), ("None", "Action"), ("None", "Sci-Fi")]
    share = reports.genre_share(spark, fx).filter("dimension = 'state' AND segment = 'MA'")
    assert dict(rows(share, "genre", "share")) == {"Drama": 0.5, "Children's": 0.25, "Comedy": 0.25}
    totals = reports.distribution_totals_check(spark, fx).collect()
    assert {r.total_views for r in totals} == {17} and all(r.consistent for r in totals)


def test_search(spark, fx):
    assert rows(reports.search_titles(spark, fx, "harbor"), "movie_id") == [(1,), (5,)]
    assert rows(reports.search_titles(spark, fx, "CAFÉ"), "movie_id") == [(3,)]
    assert rows(reports.search_titles(spark, fx, "ticket"), "movie_id") == []
    assert len(rows(reports.search_titles(spark, fx, ""), "movie_id")) == 5


def test_lookups(spark, fx):
    with pytest.raises(ValueError):
        reports.lookup_top_viewed(spark, fx, dimension="planet", value="x")
    assert reports.lookup_top_viewed(spark, fx, dimension="gender", value="X").count() == 0
    overall = rows(reports.lookup_top_viewed(spark, fx, dimension="", value=""), "rank", "movie_id")
    assert overall[0] == (1, 1)
    assert rows(reports.age_groups_present(spark, fx), "age_group") == [
        ("6-10",), ("21-25",), ("41-45",), ("46-50",), ("56-60",)]


def test_quality(spark, fx):
    orphans = sorted(rows(reports.orphan_ratings(spark, fx), "kind", "id", "ratings"))
    assert orphans == [("movie", 99, 1), ("user", 9, 1)]
    unmatched = sorted(rows(reports.unmatched_user_zips(spark, fx), "user_id", "near_match"))
    assert unmatched == [(3, True), (5, False)]


def test_feed_parsing_splits_every_line_once(spark, fx):
    good = rows(feeds.parse_rating_lines(spark, fx), "drop_id", "line_no", "user_id", "rating")
    assert sorted(good) == [(1, 1, 1, 4), (1, 3, 3, 2)]
    bad = sorted(rows(feeds.quarantine_bad_lines(spark, fx), "drop_id", "line_no"))
    assert bad == [(1, 2), (1, 4), (2, 2), (3, 2)]
    movies = sorted(rows(feeds.parse_movie_lines(spark, fx), "movie_id", "raw_genres"))
    assert movies == [(5, "Drama|"), (8, "")]


def test_upserts_and_current_ratings(spark, fx):
    movies = dict(rows(feeds.upsert_movies(spark, fx), "movie_id", "raw_title"))
    assert movies[5] == "Harbor Lights Redux (2000)" and movies[8] == "New Film (2003)" and len(movies) == 7
    again = dict(rows(feeds.upsert_movies(spark, fx), "movie_id", "raw_title"))
    assert again == movies
    users = dict(rows(feeds.upsert_users(spark, fx), "user_id", "age"))
    assert users[6] == 25 and 7 not in users
    current = {(r.user_id, r.movie_id): (r.rating, r.epoch_s) for r in feeds.current_ratings(spark, fx).collect()}
    assert current[(1, 2)] == (4, 1000000999)
    assert current[(3, 1)] == (2, 1000000120)  # same time: the feed row wins
    assert feeds.current_ratings(spark, fx).count() == len(current)


def test_export_writes_sorted_lines(spark, fx, tmp_path):
    import glob
    out = str(tmp_path / "genres")
    lines = reports.export_distinct_genres(spark, fx, out)
    files = sorted(glob.glob(f"{out}/part-*"))
    written = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8")]
    assert written == sorted({"Comedy", "Drama", "Action", "Sci-Fi", "Children's"})
    assert sorted(r.line for r in lines.collect()) == written


def test_lookup_top_rated_serves_boards(spark, fx):
    overall = rows(reports.lookup_top_rated(spark, fx, dimension="", value=""), "rank", "movie_id", "avg_rating")
    home = rows(reports.top_rated(spark, fx), "rank", "movie_id", "avg_rating")
    assert overall == home[:10] and [r[1] for r in overall] == [4, 1, 2, 3, 5]
    women = rows(reports.lookup_top_rated(spark, fx, dimension="gender", value="F"), "rank", "movie_id")
    assert women == [(1, 1), (2, 4), (3, 3)]
    drama = rows(reports.lookup_top_viewed(spark, fx, dimension="genre", value="Drama"), "movie_id", "views")
    assert drama == [(1, 4), (3, 2), (5, 1)]
    assert rows(reports.lookup_top_viewed(spark, fx, dimension="age_band", value="1-5"), "rank") == []


def test_parameters_of_catalogue_lookups(spark, fx):
    assert rows(reports.distinct_years(spark, fx, descending=True), "year") == [
        ("2000",), ("1995",), ("1980",), ("1971",), ("1919",)]
    assert sorted(rows(reports.movies_by_year(spark, fx, year="1995"), "movie_id")) == [(1,), (3,)]
    assert rows(reports.movies_by_year(spark, fx, year="2042"), "movie_id") == []
    assert rows(reports.genres_for_state(spark, fx, state="None"), "genre") != []
