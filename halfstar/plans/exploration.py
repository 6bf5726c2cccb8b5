"""Exploratory data analysis jobs that profile the ratings before modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import activity, popularity, profiling, subtotals
from halfstar.operators.audience import audience_by_period, build_monthly_sketches
from halfstar.operators.catalog import count_by_movie
from halfstar.operators.reports import union_with_label
from halfstar.sources.scratch import materialize, materialize_and_measure
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table, read_tables

EXPLORATION_TABLES = (
    "set_sizes",
    "table_profile",
    "column_summary",
    "distinct_counts",
    "top_titles",
    "genre_popularity",
    "rating_histogram",
)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration report tables and return their summary counts by section and label."""
    dev, validation, catalog = read_tables(
        spark, data_dir, "ratings", "validation_ratings", "movies"
    )
    tables = write_exploration(Store(spark, output_dir), dev, validation, catalog)
    sections = {
        "rows": tables["set_sizes"].selectExpr("split AS label", "n"),
        "distinct": tables["distinct_counts"].selectExpr(
            "stack(2, 'movies', n_items, 'users', n_users) AS (label, n)"
        ),
        "top_title": tables["top_titles"].selectExpr("title AS label", "n"),
        "genre": tables["genre_popularity"].selectExpr("genre AS label", "n"),
        "histogram": tables["rating_histogram"].selectExpr(
            "string(CAST(bin_center AS DECIMAL(4, 2))) AS label", "n"
        ),
    }
    return union_with_label(sections, "section")


def write_exploration(
    store: Store, dev: DataFrame, validation: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Write the ``EXPLORATION_TABLES``, reusing one per-movie aggregate for all title and genre statistics."""
    movie_counts = materialize(count_by_movie(dev, catalog), "movie-counts")
    split_sizes = {
        "dev": dev.selectExpr("count(*) AS n"),
        "validation": validation.selectExpr("count(*) AS n"),
    }
    return store.write_all(
        {
            "column_summary": lambda: profiling.summarize_columns(dev, movie_counts),
            "set_sizes": lambda: union_with_label(split_sizes, "split"),
            "table_profile": lambda: _profile_splits(
                dev, movie_counts, validation, catalog
            ),
            "distinct_counts": lambda: profiling.count_distinct_values(
                dev, movie_counts
            ),
            "top_titles": lambda: popularity.top_titles(movie_counts).orderBy(
                "rank", "title"
            ),
            "genre_popularity": lambda: popularity.genre_popularity(
                movie_counts
            ).orderBy("rank", "genre"),
            "rating_histogram": lambda: profiling.rating_histogram(dev),
        }
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema, row counts and null counts of the enriched development and validation sets."""
    dev, movie_counts = _load_ratings_and_counts(spark, data_dir)
    validation = read_table(spark, data_dir, "validation_ratings")
    return _profile_splits(
        dev, movie_counts, validation, read_table(spark, data_dir, "movies")
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles and mean of numeric columns, and missing-value counts for all columns."""
    return profiling.summarize_columns(*_load_ratings_and_counts(spark, data_dir))


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quartiles of each numeric column in a single pass."""
    return profiling.approx_summarize_numeric_columns(
        read_table(spark, data_dir, "ratings"), RATING_COLUMNS
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movies, users, titles and genre combinations that have ratings."""
    return profiling.count_distinct_values(*_load_ratings_and_counts(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid ratings in quarter-star bins, including empty bins."""
    return profiling.rating_histogram(read_table(spark, data_dir, "ratings"))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by rating count, including ties."""
    return popularity.top_titles(_load_movie_counts(spark, data_dir))


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by rating count in each genre, including ties."""
    return popularity.rank_top_titles_per_genre(_load_movie_counts(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres by rating count; a rating counts toward each genre of its movie."""
    return popularity.genre_popularity(_load_movie_counts(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that account for at least 0.2% of all ratings."""
    movie_counts, metrics = materialize_and_measure(
        _load_movie_counts(spark, data_dir), "movie-counts", n=F.sum("n")
    )
    return popularity.find_frequent_titles(movie_counts, metrics["n"] or 0)


def approx_audience_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``monthly_sketches`` and use only those to estimate distinct users and movies by month, year and overall."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "ratings"))
    return audience_by_period(
        Store(spark, output_dir).write("monthly_sketches", sketches)
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each movie's valid ratings, with its cumulative rating share in order of popularity."""
    return activity.movie_statistics(*read_tables(spark, data_dir, "ratings", "movies"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's valid ratings: counts, rating statistics and active period."""
    return activity.user_activity(read_table(spark, data_dir, "ratings"))


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, users and movies by genre and release year, with subtotals that count each rating once."""
    return subtotals.compute_genre_year_totals(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts of ratings, new users and half-star ratings, and the trailing 12-month mean rating."""
    return activity.monthly_trend(read_table(spark, data_dir, "ratings"))


def _load_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_movie(*read_tables(spark, data_dir, "ratings", "movies"))


def _load_ratings_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), _load_movie_counts(spark, data_dir)


def _profile_splits(
    dev: DataFrame, dev_counts: DataFrame, validation: DataFrame, catalog: DataFrame
) -> DataFrame:
    profiles = {
        "dev": profiling.profile_columns(dev, dev_counts),
        "validation": profiling.profile_columns(
            validation, count_by_movie(validation, catalog)
        ),
    }
    return union_with_label(profiles, "split")
