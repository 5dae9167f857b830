"""The plans Spark runs: no Python evaluation or nested-loop joins in the
reports, pruned scans, and per-segment limits applied before the shuffle."""

import contextlib
import io

import pytest

from reelstats.plans import feeds, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = ["state_top_genre", "occupation_top_genre", "age_top_genre", "genre_share",
           "top_viewed", "top_viewed_by_gender", "top_rated_by_age", "top_viewed_by_genre",
           "movie_avg_ratings", "search_titles", "segment_movie_stats", "orphan_ratings",
           "repeated_ratings", "unmatched_user_zips", "distribution_totals_check"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_root, name):
    plan = plan_of(getattr(reports, name)(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_feed_parsing_stays_in_the_jvm(spark, data_root):
    plan = plan_of(feeds.parse_rating_lines(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,ratings.dat)]" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(reports.top_viewed(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<movie_id:bigint>" in plan  # the ratings scan
    plan = plan_of(reports.state_top_genre(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


def test_per_segment_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(reports.top_viewed_by_gender(spark, f"{data_root}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2  # partial, then final


def test_segment_groups_are_gathered_by_movie_before_they_are_counted(spark, data_root):
    plan = plan_of(reports.segment_movie_stats(spark, f"{data_root}/sf0.01"))
    tree = plan[:plan.index("(1) Scan")]
    # Printed from the last step to the first: the aggregation, then the groups, then the only shuffle, then the join.
    apart = tree[:tree.index("Join")]
    assert "REPARTITION_BY_COL" in plan and apart.count("Exchange") == 1
    assert apart.index("Aggregate") < apart.index("Generate") < apart.index("Exchange")


def test_ratings_are_not_sorted_to_find_their_users(spark):
    from reelstats.operators.stats import USER_DIMENSIONS, segment_movie_stats
    ratings = spark.range(9).selectExpr("id AS user_id", "id AS movie_id", "1 AS rating")
    segs = spark.range(9).selectExpr("id AS user_id", *[f"'x' AS {c}" for c in USER_DIMENSIONS.values()])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many users
    try:
        plan = plan_of(segment_movie_stats(ratings, segs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_known_movie_statistics_save_a_scan_of_the_ratings(spark, data_root, scratch):
    from reelstats.operators import prepare
    from reelstats.operators.stats import movie_stats, segment_movie_stats
    from reelstats.sources.tables import load_inputs
    inp = load_inputs(spark, f"{data_root}/sf0.001")
    segs = prepare.user_segments(inp.users, prepare.zip_state_lookup(inp.zip_codes))
    movie_stats(inp.ratings).write.parquet(f"{scratch}/per_movie")
    plan = plan_of(segment_movie_stats(inp.ratings, segs, per_movie=spark.read.parquet(f"{scratch}/per_movie")))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in plan
    assert "ReadSchema: struct<movie_id:bigint>" not in plan  # the ratings, counted by movie


def test_busy_movies_have_the_same_segment_statistics(spark):
    """Made-up ratings of one busy movie and some others, with unknown users, null users and null segments."""
    from reelstats.operators.stats import dimension_stats, movie_stats, segment_movie_stats, stats_of
    from tests.compare import normalized
    segs = spark.createDataFrame([(u, "MF"[u % 2], "1-10", None, f"job {u % 3}", "NY" if u % 4 else None) for u in range(20)],
                                 "user_id long, gender string, age_band string, age_group string, occupation_name string, state string")
    ratings = spark.createDataFrame([(None if i % 11 == 0 else i % 23, 7 if i % 3 else i % 5, i % 6 or None) for i in range(300)],
                                    "user_id long, movie_id long, rating int")
    some, none = (segment_movie_stats(ratings, segs, hot=hot).cache() for hot in (100, 10**9))
    assert movie_stats(ratings).filter("views > 100").count() == 1
    assert normalized(some.collect()) == normalized(none.collect())
    given = segment_movie_stats(ratings, segs, hot=100, per_movie=movie_stats(ratings).cache())
    assert normalized(given.collect()) == normalized(none.collect())
    for dimension in ("state", "age_group"):
        assert normalized(stats_of(some, dimension).collect()) == normalized(dimension_stats(ratings, segs, dimension).collect())
    assert normalized(stats_of(some, "overall").drop("segment").collect()) == normalized(
        movie_stats(ratings).select("movie_id", "views", "rating_sum", "rating_count").collect())


def test_repartitioned_inputs_give_the_same_rows(spark, data_root):
    from reelstats.operators import distributions as dist, prepare
    from reelstats.operators.stats import dimension_stats
    from reelstats.sources.tables import load_inputs
    from tests.compare import normalized
    inp = load_inputs(spark, f"{data_root}/odd")
    segs = prepare.user_segments(inp.users, prepare.zip_state_lookup(inp.zip_codes))
    a = dist.genre_distribution(dimension_stats(inp.ratings, segs, "state"), inp.movies, "state")
    b = dist.genre_distribution(dimension_stats(inp.ratings.repartition(13, "movie_id"), segs.repartition(3), "state"),
                                inp.movies.repartition(5), "state")
    assert normalized(a.collect()) == normalized(b.collect())


def test_shares_sum_to_one(spark, data_root):
    from pyspark.sql import functions as F
    shares = reports.genre_share(spark, f"{data_root}/odd")
    sums = shares.groupBy("dimension", "segment").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_per_segment_board_equals_single_value_form(spark, data_root):
    from pyspark.sql import functions as F
    from reelstats.operators import prepare
    from reelstats.operators.prepare import movie_title_year
    from reelstats.sources.tables import load_inputs
    data_dir = f"{data_root}/odd"
    board = reports.top_viewed_by_gender(spark, data_dir).filter(F.col("gender") == "F")
    inp = load_inputs(spark, data_dir)
    # The one-segment form, written join-first: filter, count pairs, sort, limit.
    women = prepare.user_state(inp.users, prepare.zip_state_lookup(inp.zip_codes)).filter(F.col("gender") == "F")
    single = (inp.ratings.join(women.select("user_id"), "user_id").join(movie_title_year(inp.movies), "movie_id")
              .groupBy("movie_id", "title").agg(F.count(F.lit(1)).alias("views"))
              .orderBy(F.col("views").desc(), "movie_id", "title").limit(10).collect())
    got = board.orderBy("rank").collect()
    assert [(r.movie_id, r.title, r.views) for r in got] == [(r.movie_id, r.title, r.views) for r in single]
