"""Chart points come from the stored reports and from nothing else."""

import pytest

from reelstats.plans import reports
from reelstats.plans.dashboard import dashboard_charts
from reelstats.plans.refresh import refresh, refresh_from_text
from reelstats.sources.store import TableStore
from reelstats.sources.tables import load_inputs
from tests.compare import normalized
from tests.fixture import RATINGS, write_fixture


def test_charts_equal_the_lookups(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    refresh(spark, load_inputs(spark, data_dir), f"{scratch}/store")
    charts = dashboard_charts(TableStore(spark, f"{scratch}/store")).collect()

    def points(chart, dimension, segment):
        return normalized((r["rank"], r.label, r.value) for r in charts if (r.chart, r.dimension, r.segment) == (chart, dimension, segment))

    for dimension, segment in (("", ""), ("gender", "F"), ("genre", "Drama"), ("age_band", "21-30")):
        for chart, lookup in (("most_viewed", reports.lookup_top_viewed), ("top_rated", reports.lookup_top_rated)):
            rows = lookup(spark, data_dir, dimension, segment).collect()
            assert rows and points(chart, dimension, segment) == normalized((r["rank"], r.title, float(r[3])) for r in rows)
    for dimension, report in (("state", reports.state_genre_distribution), ("occupation", reports.occupation_genre_distribution),
                              ("age_group", reports.age_genre_distribution)):
        got = normalized((r.segment, r.label, r.value) for r in charts if (r.chart, r.dimension) == ("genres", dimension))
        assert got == normalized((r[0], r.genre, float(r.views)) for r in report(spark, data_dir).collect())
    assert normalized((r.segment, r.label, r.value) for r in charts if r.chart == "state_map") == normalized(
        (r.state, r.genre, float(r.views)) for r in reports.state_top_genre(spark, data_dir).collect())


def test_new_ratings_wait_for_the_next_refresh(spark, scratch):
    data_dir, store = write_fixture(spark, f"{scratch}/data"), TableStore(spark, f"{scratch}/store")
    with pytest.raises(LookupError, match="top_viewed"):
        dashboard_charts(store)
    refresh(spark, load_inputs(spark, data_dir), store.root)
    store.refresh_manifest()
    before = normalized(dashboard_charts(store).collect())
    write_fixture(spark, data_dir, ratings=RATINGS * 2)
    assert normalized(dashboard_charts(store).collect()) == before
    refresh(spark, load_inputs(spark, data_dir), store.root)
    store.refresh_manifest()
    assert normalized(dashboard_charts(store).collect()) != before


def test_refresh_from_text_files_keeps_text_as_written(spark, scratch):
    """Made-up lines with quotes, spaces, accents, a comma, a backslash, a hash sign and empty fields."""
    lines = {"movies": ['1::"Orbit" (1980)::Drama|Action', "2:: Café \\ Noir, La  (1995)::", "3::#1 'Hit' (1999)::Drama", '4::"Half a quote (1990)::Comedy'],
             "users": ["1::F::25::4::01001", "2::::::::", '3::"M::1::0::10001'],
             "ratings": ["1::1::5::1000000000", "2::2::::1000000060", "::3::4::1000000120", "3::4::2::1000000120"]}
    for name, rows in lines.items():
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/text/{name}.dat")
    movies = [(int(a), b, c or None) for a, b, c in (r.split("::") for r in lines["movies"])]
    users = [(1, "F", 25, 4, "01001"), (2, None, None, None, None), (3, '"M', 1, 0, "10001")]
    ratings = [(1, 1, 5, 1000000000), (2, 2, None, 1000000060), (None, 3, 4, 1000000120), (3, 4, 2, 1000000120)]
    data_dir = write_fixture(spark, f"{scratch}/data", movies=movies, users=users, ratings=ratings)
    totals = refresh_from_text(spark, f"{scratch}/text", data_dir, f"{scratch}/from_text").collect()
    refresh(spark, load_inputs(spark, data_dir), f"{scratch}/from_tables")
    from tests.test_updates import contents
    expected = contents(spark, f"{scratch}/from_tables")
    assert contents(spark, f"{scratch}/from_text") == expected
    assert {r.table_name: r.row_count for r in totals} == {name: sum(rows.values()) for name, rows in expected.items()}
