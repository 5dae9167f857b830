"""Nightly updates leave the same tables as a full refresh over the merged inputs."""

from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from reelstats.operators import feeds
from reelstats.operators.stats import add_up
from reelstats.plans import updates
from reelstats.plans.refresh import REPORT_SCHEMAS, STORED_TABLES, refresh
from reelstats.sources import schemas as S
from reelstats.sources.store import Draft, TableStore
from reelstats.sources.tables import Inputs, load_inputs
from tests.compare import normalized
from tests.fixture import write_fixture
from tests.test_plans import plan_of


@dataclass
class Delivered(Inputs):
    """Inputs of which only some drops have arrived."""

    drops: tuple = ()

    @property
    def feed_lines(self):
        return super().feed_lines.filter(F.col("drop_id").isin(list(self.drops)))


def contents(spark, root):
    store = TableStore(spark, root)
    # Times as text: some lie beyond what Python dates can hold.
    return {name: normalized(store.read(name, REPORT_SCHEMAS[name]).select(
        [F.col(c).cast("string") if t == "timestamp" else F.col(c) for c, t in store.read(name, REPORT_SCHEMAS[name]).dtypes]).collect())
        for name in STORED_TABLES}


def merged_folder(spark, data_dir, folder):
    """The inputs with all drops merged in, written as tables of their own."""
    inp = load_inputs(spark, data_dir)
    merged = {
        "movies": feeds.upsert_movies(inp.movies_in_file_order, feeds.parse_movie_lines(inp.feed_lines)).select(S.MOVIES.names),
        "users": feeds.upsert_users(inp.users, feeds.parse_user_lines(inp.feed_lines)).select(S.USERS.names),
        "ratings": inp.ratings.unionByName(feeds.parse_rating_lines(inp.feed_lines).select(S.RATINGS.names)),
        "zip_codes": inp.table("zip_codes").coalesce(1)}
    for name, table in merged.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return load_inputs(spark, folder)


@pytest.mark.parametrize("source", ["sf0.001", "odd", "fixture"])
def test_updates_equal_a_refresh_of_the_merged_inputs(spark, data_root, scratch, source):
    data_dir = write_fixture(spark, f"{scratch}/data") if source == "fixture" else f"{data_root}/{source}"
    refresh(spark, merged_folder(spark, data_dir, f"{scratch}/merged"), f"{scratch}/expected")
    expected = contents(spark, f"{scratch}/expected")
    drops = [r.drop_id for r in load_inputs(spark, data_dir).feed_lines.select("drop_id").distinct().orderBy(F.desc("drop_id")).collect()]
    for arrived in (drops[:1], drops[:1], drops):
        totals = updates.update_reports(spark, Delivered(spark, data_dir, tuple(arrived)), f"{scratch}/store").collect()
    assert contents(spark, f"{scratch}/store") == expected
    assert {r.table_name: r.row_count for r in totals} == {name: sum(rows.values()) for name, rows in expected.items()}
    bad = TableStore(spark, f"{scratch}/store").read("_bad_lines", S.QUARANTINE).count()
    assert bad == feeds.quarantine_bad_lines(load_inputs(spark, data_dir).feed_lines).count()


def test_a_stopped_update_changes_nothing_and_is_done_again(spark, scratch, monkeypatch):
    data_dir = write_fixture(spark, f"{scratch}/data")
    inputs = load_inputs(spark, data_dir)
    refresh(spark, inputs, f"{scratch}/store", run_id="first")
    before = contents(spark, f"{scratch}/store")
    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            updates.update_reports(spark, inputs, f"{scratch}/store")
    assert contents(spark, f"{scratch}/store") == before
    changes = {r.table_name: r for r in updates.compare_update(spark, inputs, f"{scratch}/store").collect()}
    assert contents(spark, f"{scratch}/store") == before
    updates.update_reports(spark, inputs, f"{scratch}/store")
    after = contents(spark, f"{scratch}/store")
    for name in STORED_TABLES:
        same = sum((before[name] & after[name]).values())
        assert (changes[name].same_rows, changes[name].removed_rows, changes[name].added_rows) == (
            same, sum(before[name].values()) - same, sum(after[name].values()) - same)
    assert sum(after["ratings"].values()) == sum(before["ratings"].values()) + 2
    # A refresh starts over from the inputs, and the next update applies all drops again.
    refresh(spark, inputs, f"{scratch}/store", run_id="second")
    assert contents(spark, f"{scratch}/store") == before
    updates.update_reports(spark, inputs, f"{scratch}/store")
    assert contents(spark, f"{scratch}/store") == after


def test_statistics_of_an_update_do_not_read_the_ratings_log(spark, scratch, monkeypatch):
    """Only the ratings of changed users count again; the log is searched for them once, beforehand."""
    inputs = load_inputs(spark, write_fixture(spark, f"{scratch}/data"))
    refresh(spark, inputs, f"{scratch}/store", run_id="first")
    read, write = {}, TableStore.write

    def noted(self, name, df, *args, **kwargs):
        read[name] = df.inputFiles()
        return write(self, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", noted)
    updates.update_reports(spark, inputs, f"{scratch}/store")
    assert read["_segment_movie_stats"] and not [f for f in read["_segment_movie_stats"] if "/store/ratings/" in f]


def test_a_comparison_reads_only_the_new_rows_of_an_extended_table(spark, scratch, monkeypatch):
    inputs = load_inputs(spark, write_fixture(spark, f"{scratch}/data"))
    refresh(spark, inputs, f"{scratch}/store", run_id="first")
    log = TableStore(spark, f"{scratch}/store").read("ratings", S.CLEAN_RATINGS)
    read, difference = set(), updates._difference

    def noted(before, after, tasks):
        read.update(before.inputFiles() + after.inputFiles())
        return difference(before, after, tasks)

    monkeypatch.setattr(updates, "_difference", noted)
    changes = {r.table_name: tuple(r)[1:] for r in updates.compare_update(spark, inputs, f"{scratch}/store").collect()}
    assert changes["ratings"] == (log.count(), 0, 2)
    assert [f for f in read if "/store/ratings/" in f] and not read & set(log.inputFiles())
    # Without new drops every row stays.
    updates.update_reports(spark, inputs, f"{scratch}/store")
    changes = updates.compare_update(spark, inputs, f"{scratch}/store").collect()
    assert len(changes) == len(STORED_TABLES) and not any(r.removed_rows or r.added_rows for r in changes)
    assert {r.table_name: r.same_rows for r in changes}["ratings"] == log.count() + 2


def test_rows_are_gathered_before_they_are_added_up_or_compared(spark):
    """A task that reads a large part of a table must not hold all of its rows."""
    rows = spark.range(60).selectExpr("id % 20 AS k", "1L AS views")
    added = add_up([(rows, 1), (rows.limit(40), -1)], ["k"])
    assert added.agg(F.sum("views")).first()[0] == 20
    plan = plan_of(added)
    tree = plan[:plan.index("(1) ")]
    assert "Aggregate" not in tree[tree.index("Exchange"):tree.index("Union")]
    plan = plan_of(updates._difference(rows, rows.limit(40), 3))
    tree = plan[:plan.index("(1) ")]
    assert "REPARTITION_BY_NUM" in plan and "Aggregate" not in tree[tree.rindex("Exchange", 0, tree.index("Union")):tree.index("Union")]
    assert tuple(updates._difference(rows, rows.limit(40), 3).first()) == (40, 20, 0)
