"""The batch refresh: clean the inputs, compute every report with N = 10 and
store each as a table, replacing the previous run.

Ratings are read for two shared aggregates only: per-movie statistics and
per-(dimension, segment, movie) statistics for every user dimension, computed
in one pass over a single ratings-users join. Both are written to the store
and read back, which cuts their lineage (a lost executor costs a stage, not
the whole refresh) and lets every report start from them instead of from the
ratings log. Each report is one table, with its segment as a column.

Every stored table is recorded in the store's manifest under the run id.
``resume=True`` reads back the tables a stopped run with the same id already
stored completely, and computes and writes only the rest; a table that was
being written when the run stopped is never in the manifest, so it is
replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import STORE_LAYOUT
from reelstats.operators import catalog, distributions as dist, leaderboards as lb, prepare
from reelstats.operators.stats import movie_stats, segment_movie_stats, stats_of
from reelstats.session import shared_dir
from reelstats.sources import schemas as S
from reelstats.sources.delimited import TextInputs
from reelstats.sources.store import TableStore
from reelstats.sources.tables import Inputs, load_inputs, table_path

BASE_TABLES = ["movies", "ratings", "users"]
REPORT_TABLES = [
    "distinct_genres", "distinct_years", "movie_count_by_genre", "movie_count_by_year",
    "movie_avg_ratings", "top_viewed", "top_viewed_by_gender", "top_rated_by_gender",
    "top_viewed_by_genre", "top_rated_by_genre", "top_viewed_by_age", "top_rated_by_age",
    "state_genre_distribution", "state_top_genre", "occupation_genre_distribution",
    "occupation_top_genre", "age_genre_distribution", "age_top_genre",
]
STORED_TABLES = BASE_TABLES + REPORT_TABLES
AGE_BANDS = ["1-10", "11-20", "21-30", "31-40", "41-50", "51-60"]

MOVIE_STATS = S.struct_of(("movie_id", S.L), ("views", S.L), ("rated_views", S.L),
                          ("rating_sum", S.L), ("rating_count", S.L))
REPORT_SCHEMAS = {
    "movies": S.CLEAN_MOVIES, "ratings": S.CLEAN_RATINGS, "users": S.CLEAN_USERS,
    "distinct_genres": S.GENRE, "distinct_years": S.YEAR,
    "movie_count_by_genre": S.GENRE_COUNT, "movie_count_by_year": S.YEAR_COUNT,
    "movie_avg_ratings": S.MOVIE_AVG, "top_viewed": S.TOP_VIEWED,
    "top_viewed_by_gender": S.leaderboard("gender", "views"),
    "top_rated_by_gender": S.leaderboard("gender", "avg_rating"),
    "top_viewed_by_genre": S.leaderboard("genre", "views"),
    "top_rated_by_genre": S.leaderboard("genre", "avg_rating"),
    "top_viewed_by_age": S.leaderboard("age_band", "views"),
    "top_rated_by_age": S.leaderboard("age_band", "avg_rating"),
    "state_genre_distribution": S.distribution("state"),
    "state_top_genre": S.distribution("state"),
    "occupation_genre_distribution": S.distribution("occupation_name"),
    "occupation_top_genre": S.distribution("occupation_name"),
    "age_genre_distribution": S.distribution("age_group"),
    "age_top_genre": S.distribution("age_group"),
    "_movie_stats": MOVIE_STATS, "_segment_movie_stats": S.SEGMENT_MOVIE_STATS,
    "_genre_distributions": S.struct_of(("dimension", S.S), ("segment", S.S), ("genre", S.S), ("views", S.L)),
}


class BaseTables:
    """Cleans the three base tables and stores them; storing before cleaning
    is refused."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs
        self.cleaned: dict[str, DataFrame] | None = None

    def clean(self) -> "BaseTables":
        self.cleaned = {
            "movies": prepare.clean_movies(self.inputs.movies),
            "ratings": prepare.rating_time(self.inputs.ratings),
            "users": self.inputs.users,
        }
        return self

    def store(self, store: TableStore, run_id: str = "", skip: set[str] = frozenset()) -> dict[str, int]:
        if self.cleaned is None:
            raise RuntimeError("the base tables must be cleaned before they are stored")
        counts = {}
        for name, df in self.cleaned.items():
            if name not in skip:
                counts[name] = store.write(name, df, REPORT_SCHEMAS[name], run_id)
        return counts


class _Run:
    """Writes each table once per run and hands back its stored copy.

    Tables that do not depend on each other are written as concurrent Spark
    jobs from a few driver threads, so small reports share the executors
    instead of queueing one after another.
    """

    def __init__(self, spark: SparkSession, store: TableStore, run_id: str, resume: bool,
                 parallel: int = 8):
        self.spark, self.store, self.run_id = spark, store, run_id
        self.done = store.stored_tables(run_id) if resume else {}
        self.counts: dict[str, int] = {}
        self.parallel = parallel

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        schema = REPORT_SCHEMAS[name]
        if name in self.done:
            self.counts[name] = self.done[name]
        else:
            self.counts[name] = self.store.write(name, build(), schema, self.run_id)
        return self.store.read(name, schema)

    def tables(self, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            futures = {name: pool.submit(self.table, name, build) for name, build in builds.items()}
            return {name: f.result() for name, f in futures.items()}


def refresh(spark: SparkSession, inputs: Inputs, store_root: str, run_id: str = "",
            resume: bool = False, n: int = lb.DEFAULT_N) -> DataFrame:
    """Store the 3 base tables and 18 reports; return table_name, row_count."""
    shared_dir(spark)
    store = TableStore(spark, store_root)
    run = _Run(spark, store, run_id, resume)

    base = BaseTables(inputs).clean()
    movies = inputs.movies
    segments = prepare.user_segments(inputs.users, prepare.zip_state_lookup(inputs.zip_codes))
    per_movie = run.table("_movie_stats", lambda: movie_stats(inputs.ratings))
    # Largest job first, so it never waits for a free thread.
    first = run.tables({
        "_segment_movie_stats": lambda: segment_movie_stats(inputs.ratings, segments, per_movie=per_movie),
        **{name: (lambda n=name: base.cleaned[n]) for name in BASE_TABLES},
    })
    _store_reports(run, movies, per_movie, first["_segment_movie_stats"], n)
    rows = [(name, run.counts[name]) for name in STORED_TABLES]
    return spark.createDataFrame(rows, S.TABLE_COUNT)


def _store_reports(run: _Run, movies: DataFrame, per_movie: DataFrame, stats: DataFrame, n: int) -> None:
    """Store the 18 reports, computed from the catalogue and the shared statistics."""
    gender, age = stats_of(stats, "gender"), stats_of(stats, "age_band")

    # The three distributions come from one genre join over the stored
    # statistics; they must account for the same ratings before any report
    # is stored.
    dims = [d for d, _ in dist.DISTRIBUTIONS.values()]
    all_dists = run.table("_genre_distributions", lambda: dist.genre_distributions(
        stats.filter(F.col("dimension").isin(dims)), movies))
    dist.assert_consistent(dist.totals_by_dimension(
        all_dists, {d: report for report, (d, _) in dist.DISTRIBUTIONS.items()}))
    built = {report: all_dists.filter(F.col("dimension") == dimension)
             .select(F.col("segment").alias(segment), "genre", "views")
             for report, (dimension, segment) in dist.DISTRIBUTIONS.items()}

    run.tables({
        "distinct_genres": lambda: catalog.distinct_genres(movies),
        "distinct_years": lambda: catalog.distinct_years(movies),
        "movie_count_by_genre": lambda: catalog.movie_count_by_genre(movies),
        "movie_count_by_year": lambda: catalog.movie_count_by_year(movies),
        "movie_avg_ratings": lambda: catalog.movie_avg_ratings(per_movie, movies),
        "top_viewed": lambda: lb.top_viewed(per_movie, movies, n),
        "top_viewed_by_gender": lambda: lb.viewed_per_segment(gender, movies, "gender", n, ["M", "F"]),
        "top_rated_by_gender": lambda: lb.rated_per_segment(gender, movies, "gender", n, ["M", "F"]),
        "top_viewed_by_genre": lambda: lb.viewed_per_genre(per_movie, movies, n),
        "top_rated_by_genre": lambda: lb.rated_per_genre(per_movie, movies, n),
        "top_viewed_by_age": lambda: lb.viewed_per_segment(age, movies, "age_band", n, AGE_BANDS),
        "top_rated_by_age": lambda: lb.rated_per_segment(age, movies, "age_band", n, AGE_BANDS),
        **{report: (lambda r=report: built[r]) for report in built},
        # Leading genres come from the same stored distributions.
        **{report.replace("_genre_distribution", "_top_genre"): (lambda r=report, c=segment: dist.top_genre(built[r], c))
           for report, (_, segment) in dist.DISTRIBUTIONS.items()},
    })


def stored_totals(store: TableStore) -> DataFrame:
    """table_name, row_count and views_total (the sum of a table's views, null
    without such a column) of the base tables and reports in a store."""
    counts = store.stored_tables()
    totals = []
    for name in STORED_TABLES:
        views = F.sum("views") if "views" in REPORT_SCHEMAS[name].names else F.max(F.lit(None))
        table = store.read(name, REPORT_SCHEMAS[name]) if "views" in REPORT_SCHEMAS[name].names else store.spark.range(1)
        totals.append(table.agg(views.cast("long").alias("views_total"))
                      .select(F.lit(name).alias("table_name"), F.lit(counts[name]).cast("long").alias("row_count"), "views_total"))
    return reduce(DataFrame.unionByName, totals)


def load_base_tables(spark: SparkSession, inputs: Inputs, store_root: str, run_id: str = "") -> DataFrame:
    """Clean and store movies, ratings and users; return their row counts."""
    counts = BaseTables(inputs).clean().store(TableStore(spark, store_root), run_id)
    return spark.createDataFrame([(k, counts[k]) for k in BASE_TABLES], S.TABLE_COUNT)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """An id for the state of a folder's input files, so that a rerun over
    unchanged inputs finds the tables of the stopped run. Spark lists the
    files, so any storage it reads will do; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in ("movies", "ratings", "users", "zip_codes")]))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr(tuple(state)).encode()).hexdigest()[:16]


def default_store_root(spark: SparkSession, data_dir: str) -> str:
    """The store kept for a data folder, under the shared folder. It stays the
    same when the inputs change, so ledgers and merged tables go on."""
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/reelstats/store/v{STORE_LAYOUT}/{name}"


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the store kept for ``data_dir``."""
    return refresh(spark, load_inputs(spark, data_dir), default_store_root(spark, data_dir),
                   run_id=input_fingerprint(spark, data_dir), resume=False)


def resume_refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish a stopped refresh of the store kept for ``data_dir``."""
    return refresh(spark, load_inputs(spark, data_dir), default_store_root(spark, data_dir),
                   run_id=input_fingerprint(spark, data_dir), resume=True)


def load_base_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_base_tables(spark, load_inputs(spark, data_dir), default_store_root(spark, data_dir),
                            run_id=input_fingerprint(spark, data_dir))


def refresh_from_text(spark: SparkSession, text_folder: str, data_dir: str, store_root: str) -> DataFrame:
    """Full refresh from headerless '::' files: ``movies.dat``, ``users.dat``
    and ``ratings.dat`` in ``text_folder``, and the ZIP table in ``data_dir``.

    An empty field is null; all other text is kept as written. Returns the
    stored tables with their sizes.
    """
    refresh(spark, TextInputs(spark, data_dir, text_folder), store_root)
    return stored_totals(TableStore(spark, store_root))
