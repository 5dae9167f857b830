"""Film groups, cohorts, user history and title suggestions on small made-up tables."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from reelstats.operators import feeds
from reelstats.operators.catalog import same_film_ids
from reelstats.operators.cohorts import rating_cohorts
from reelstats.operators.components import smallest_members
from reelstats.operators.lookups import suggest_titles
from reelstats.plans import reports
from reelstats.sources.tables import load_inputs


def test_chains_of_any_length_are_one_group(spark):
    """Chains of 300 items in random order, some of them broken, against a union-find."""
    rng = random.Random(1)
    items = rng.sample(range(1000), 300)
    members = [(items[i + k], i) for i in range(299) if rng.random() < 0.97 for k in (0, 1)]
    parent = {i: i for i in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for (a, _), (b, _) in zip(members[::2], members[1::2], strict=True):
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = smallest_members(spark.createDataFrame(members, "id long, link long"), "id", "link").collect()
    assert {r.id: r.root for r in found} == {a: root(a) for a, _ in members} and len(found) == len({a for a, _ in members})


def test_films_match_by_title_and_year(spark):
    rows = [(9, "The  River (1990)"), (4, " the river\t(1990)"), (4, "Other Name (1991)"), (7, "OTHER NAME (1991)"), (2, "The River (1991)"),
            (3, "No Year"), (5, "No Year"), (6, " (1990)"), (8, " (1990)"), (9, "The  River (1990)")]
    films = same_film_ids(spark.createDataFrame([(i, t, None) for i, t in rows], "movie_id long, raw_title string, raw_genres string")).collect()
    assert sorted(map(tuple, films)) == [(2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 4), (8, 8), (9, 4)]


def test_cohorts_read_milliseconds_and_skip_odd_times(spark):
    may, june, august = 957139200, 959817600, 965088000
    rows = [(1, may), (1, may), (1, august * 1000), (2, may), (3, june), (3, 0), (4, 0), (4, -5), (None, may), (5, 10**18)]
    ratings = spark.createDataFrame([(u, 1, None, e) for u, e in rows], "user_id long, movie_id long, rating int, epoch_s long")
    assert sorted(map(tuple, rating_cohorts(ratings).collect())) == [("2000-05", 0, 2, 1.0), ("2000-05", 3, 1, 0.5), ("2000-06", 0, 1, 1.0)]


def test_history_is_the_same_however_drops_arrive(spark, data_root):
    inp = load_inputs(spark, f"{data_root}/odd")
    parsed = feeds.parse_user_lines(inp.feed_lines).cache()
    nothing = parsed.limit(0)
    at_once = feeds.user_versions(inp.users, parsed, nothing)
    late = feeds.user_versions(inp.users, parsed.filter("drop_id % 2 = 0"), nothing)
    for _ in range(2):
        late = feeds.user_versions(inp.users, parsed, late)
    history = feeds.user_history(at_once).collect()
    assert sorted(map(str, history)) == sorted(map(str, feeds.user_history(late).collect()))
    now = feeds.upsert_users(inp.users, parsed).select("user_id", *feeds.DETAILS).collect()
    assert sorted(str(tuple(r)[:5]) for r in history if r.valid_to is None) == sorted(str(tuple(r)) for r in now)
    starts = {(r.user_id, r.valid_from) for r in history}
    assert all((r.user_id, r.valid_to) in starts for r in history if r.valid_to) and len(starts) == len(history)
    assert any(isinstance(r.valid_to, dt.datetime) for r in history)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_plain_edit_distances(spark, data_root):
    def words(text):
        return re.findall(r"[^\W_]+", text.lower())

    movies = reports.movie_avg_ratings(spark, f"{data_root}/odd").cache()
    searches = ["riber", "crepuscle", "the oof hunter", "HUNTER ooof", "!"]
    found = suggest_titles(movies, searches, n=20).orderBy("rank").collect()
    for search in searches:
        hits = []
        for r in movies.collect():
            nearest = [min((edits(w, t) for t in words(r.title)), default=99) for w in words(search)]
            if max(nearest, default=0) <= 2:
                rating = (1, 0) if r.avg_rating is None else (0, -r.avg_rating)
                hits.append((sum(nearest), *rating, r.movie_id, r.title, r.year is None, r.year or ""))
        assert [(r.distance, r.movie_id, r.title) for r in found if r.search == search] == [(h[0], h[3], h[4]) for h in sorted(hits)[:20]]
    assert suggest_titles(movies.filter(F.lit(False)), searches).collect() == []
