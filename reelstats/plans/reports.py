"""Report jobs over a data folder: preparation, catalogue, leaderboards,
distributions, lookups and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import catalog, cohorts, distributions as dist, leaderboards as lb
from reelstats.operators import lookups, prepare, quality
from reelstats.operators.stats import dimension_stats, segment_movie_stats as _stats
from reelstats.session import new_work_dir
from reelstats.sources.tables import load_inputs
from reelstats.sources.text import read_lines, write_sorted_lines

N = lb.DEFAULT_N


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return prepare.user_segments(inp.users, prepare.zip_state_lookup(inp.zip_codes))


def _dimension(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    return dimension_stats(load_inputs(spark, data_dir).ratings, _segments(spark, data_dir), dimension)


# -- preparation ------------------------------------------------------------
def movie_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.movie_title_year(load_inputs(spark, data_dir).movies)


def movie_genre_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.movie_genre_array(load_inputs(spark, data_dir).movies)


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.movie_genre_rows(load_inputs(spark, data_dir).movies)


def rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.rating_time(load_inputs(spark, data_dir).ratings)


def zip_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.zip_state_lookup(load_inputs(spark, data_dir).zip_codes)


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return prepare.user_state(inp.users, prepare.zip_state_lookup(inp.zip_codes)).select("user_id", "state")


def user_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.user_occupation(load_inputs(spark, data_dir).users).select(
        "user_id", "occupation", "occupation_name")


def user_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.user_age_group(load_inputs(spark, data_dir).users).select("user_id", "age", "age_group")


def user_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.user_age_band(load_inputs(spark, data_dir).users).select("user_id", "age", "age_band")


def state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.state_names(user_state(spark, data_dir))


# -- catalogue --------------------------------------------------------------
def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.distinct_genres(load_inputs(spark, data_dir).movies)


def distinct_years(spark: SparkSession, data_dir: str, descending: bool = False) -> DataFrame:
    return catalog.distinct_years(load_inputs(spark, data_dir).movies, descending)


def title_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.title_initials(load_inputs(spark, data_dir).movies)


def movie_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.movie_count_by_genre(load_inputs(spark, data_dir).movies)


def movie_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.movie_count_by_year(load_inputs(spark, data_dir).movies)


def movie_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return catalog.movie_avg_ratings(inp.ratings, inp.movies)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return catalog.rating_histogram(inp.ratings, inp.movies)


def genre_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return catalog.genre_year_ratings(inp.ratings, inp.movies)


# -- statistics and leaderboards -------------------------------------------
def same_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.same_film_ids(load_inputs(spark, data_dir).movies)


def rating_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.rating_cohorts(load_inputs(spark, data_dir).ratings)


def segment_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(load_inputs(spark, data_dir).ratings, _segments(spark, data_dir))


def top_viewed(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return lb.top_viewed(inp.ratings, inp.movies, n)


def top_viewed_by_gender(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    movies = load_inputs(spark, data_dir).movies
    return lb.viewed_per_segment(_dimension(spark, data_dir, "gender"), movies, "gender", n, ["M", "F"])


def top_rated_by_gender(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    movies = load_inputs(spark, data_dir).movies
    return lb.rated_per_segment(_dimension(spark, data_dir, "gender"), movies, "gender", n, ["M", "F"])


AGE_BANDS = ["1-10", "11-20", "21-30", "31-40", "41-50", "51-60"]


def top_viewed_by_age(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    movies = load_inputs(spark, data_dir).movies
    return lb.viewed_per_segment(_dimension(spark, data_dir, "age_band"), movies, "age_band", n, AGE_BANDS)


def top_rated_by_age(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    movies = load_inputs(spark, data_dir).movies
    return lb.rated_per_segment(_dimension(spark, data_dir, "age_band"), movies, "age_band", n, AGE_BANDS)


def top_viewed_by_genre(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return lb.viewed_per_genre(inp.ratings, inp.movies, n)


def top_rated_by_genre(spark: SparkSession, data_dir: str, n: int = N) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return lb.rated_per_genre(inp.ratings, inp.movies, n)


def top_rated(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return lb.top_rated(movie_avg_ratings(spark, data_dir), n)


def top_rated_min_support(spark: SparkSession, data_dir: str, min_ratings: int = 50,
                          n: int = N) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return lb.top_rated_min_support(inp.ratings, inp.movies, min_ratings, n)


# -- distributions ----------------------------------------------------------
def _distribution(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    dimension, segment = dist.DISTRIBUTIONS[report]
    movies = load_inputs(spark, data_dir).movies
    return dist.genre_distribution(_dimension(spark, data_dir, dimension), movies, segment)


def state_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "state_genre_distribution")


def occupation_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "occupation_genre_distribution")


def age_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "age_genre_distribution")


def state_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.top_genre(state_genre_distribution(spark, data_dir), "state")


def occupation_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.top_genre(occupation_genre_distribution(spark, data_dir), "occupation_name")


def age_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.top_genre(age_genre_distribution(spark, data_dir), "age_group")


def _genre_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three audience distributions as one table keyed by dimension,
    from one pass over ratings and users and one genre join."""
    inp = load_inputs(spark, data_dir)
    dims = [d for d, _ in dist.DISTRIBUTIONS.values()]
    stats = _stats(inp.ratings, _segments(spark, data_dir), dims).filter(F.col("dimension") != "overall")
    return dist.genre_distributions(stats, inp.movies)


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.shares(_genre_distributions(spark, data_dir)).select(
        "dimension", "segment", "genre", "views", "share")


def distribution_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    reports_by_dimension = {d: report for report, (d, _) in dist.DISTRIBUTIONS.items()}
    return dist.totals_by_dimension(_genre_distributions(spark, data_dir), reports_by_dimension)


# -- lookups ----------------------------------------------------------------
def search_titles(spark: SparkSession, data_dir: str, pattern: str = "harbor") -> DataFrame:
    return lookups.search_titles(movie_avg_ratings(spark, data_dir), pattern)


def suggest_titles(spark: SparkSession, data_dir: str,
                   searches: tuple[str, ...] = ("riber", "Higway", "crepuscle", "oof hunter"), n: int = 20) -> DataFrame:
    return lookups.suggest_titles(movie_avg_ratings(spark, data_dir), list(searches), n)


def lookup_top_viewed(spark: SparkSession, data_dir: str, dimension: str = "genre",
                      value: str = "Drama", n: int = N) -> DataFrame:
    boards = {"gender": lambda: top_viewed_by_gender(spark, data_dir, n),
              "genre": lambda: top_viewed_by_genre(spark, data_dir, n),
              "age_band": lambda: top_viewed_by_age(spark, data_dir, n)}
    if dimension and dimension not in boards:
        raise ValueError(f"unknown leaderboard dimension {dimension!r}")
    overall = top_viewed(spark, data_dir, n) if not dimension else None
    chosen = {dimension: boards[dimension]()} if dimension else {}
    return lookups.lookup_leaderboard(overall, chosen, "views", dimension, value)


def lookup_top_rated(spark: SparkSession, data_dir: str, dimension: str = "gender",
                     value: str = "F", n: int = N) -> DataFrame:
    boards = {"gender": lambda: top_rated_by_gender(spark, data_dir, n),
              "genre": lambda: top_rated_by_genre(spark, data_dir, n),
              "age_band": lambda: top_rated_by_age(spark, data_dir, n)}
    if dimension and dimension not in boards:
        raise ValueError(f"unknown leaderboard dimension {dimension!r}")
    overall = top_rated(spark, data_dir) if not dimension else None
    chosen = {dimension: boards[dimension]()} if dimension else {}
    return lookups.lookup_leaderboard(overall, chosen, "avg_rating", dimension, value, overall_n=n)


def genres_for_occupation(spark: SparkSession, data_dir: str, occupation: str = "programmer") -> DataFrame:
    return lookups.genres_for_segment(occupation_genre_distribution(spark, data_dir), "occupation_name", occupation)


def genres_for_age_group(spark: SparkSession, data_dir: str, age_group: str = "21-25") -> DataFrame:
    return lookups.genres_for_segment(age_genre_distribution(spark, data_dir), "age_group", age_group)


def genres_for_state(spark: SparkSession, data_dir: str, state: str = "NY") -> DataFrame:
    return lookups.genres_for_segment(state_genre_distribution(spark, data_dir), "state", state)


def state_genre_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.state_genre_map(state_top_genre(spark, data_dir))


def age_groups_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.age_groups_present(spark, age_genre_distribution(spark, data_dir))


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.segment_values(spark, distinct_genres(spark, data_dir))


def movies_by_year(spark: SparkSession, data_dir: str, year: str = "1995") -> DataFrame:
    return lookups.movies_by_year(movie_title_year(spark, data_dir), year)


# -- data quality -----------------------------------------------------------
def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return quality.orphan_ratings(inp.ratings, inp.users, inp.movies)


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_ratings(load_inputs(spark, data_dir).ratings)


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movie_ids(load_inputs(spark, data_dir).movies)


def malformed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_titles(load_inputs(spark, data_dir).movies)


def unmatched_user_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return quality.unmatched_user_zips(inp.users, inp.table("zip_codes"))


# -- exports ----------------------------------------------------------------
def export_distinct_genres(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the distinct genres as sorted text lines (to ``path``, or a new
    folder under the shared folder) and return the lines written."""
    target = path or new_work_dir(spark, "export/distinct_genres")
    write_sorted_lines(distinct_genres(spark, data_dir), "genre", target)
    return read_lines(spark, target)
