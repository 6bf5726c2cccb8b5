"""Aggregate ratings by genre and release year, with subtotals for each dimension and a grand total.

A cube over exploded genres would count a rating once per genre in the subtotals. Instead, "all genres" is treated as
an extra label on every movie, and "all years" as an extra year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import extract_catalog_features
from halfstar.operators.joins import null_safe_join, lookup, materialize_unless_small
from halfstar.sources.scratch import materialize

GENRE_COLUMNS = ["by_genre", "genre"]
YEAR_COLUMNS = ["by_year", "release_year"]
WORD_BITS = 64


def compute_genre_year_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute valid rating count and mean, and distinct users and movies, per ``level``, genre and release year."""
    ratings = ratings.filter(is_in_rating_range())
    labels_with_rollup = (
        "concat(array(NULL), IF(size(labels) > 0, labels, array(NULL)))"
    )
    movies = materialize(
        ratings.groupBy("item_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(extract_catalog_features(catalog), "item_id", "left")
        .withColumn("labels", genre_labels(F.col("genres")))
        .selectExpr("*", f"posexplode({labels_with_rollup}) AS (position, genre)")
        .selectExpr(
            "item_id", "n", "total", "release_year", "position > 0 AS by_genre", "genre"
        ),
        "labelled-movies",
    )
    totals = (
        _add_all_years_rollup(movies)
        .groupBy(*GENRE_COLUMNS, *YEAR_COLUMNS)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_movies"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
        )
    )
    level = "IF(by_genre, IF(by_year, 'genre_year', 'genre'), IF(by_year, 'year', 'all')) AS level"
    joined_df = null_safe_join(
        totals, _count_users(ratings, movies), [*GENRE_COLUMNS, *YEAR_COLUMNS]
    )
    return joined_df.selectExpr(
        level, "genre", "release_year", "n", "n_users", "n_movies", "mean_rating"
    )


def _count_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count distinct users per genre label and year. Labels are packed into bitmasks to avoid exploding the ratings."""
    label_id = F.monotonically_increasing_id().alias("code")
    labels = materialize(
        movies.select(*GENRE_COLUMNS).distinct().select("*", label_id), "labels"
    )
    labels = labels.selectExpr(
        *GENRE_COLUMNS,
        f"code DIV {WORD_BITS} AS word",
        f"int(code % {WORD_BITS}) AS bit",
    )
    movie_masks = (
        lookup(movies, labels, GENRE_COLUMNS, match_null=True)
        .groupBy("item_id", "release_year", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    user_masks = (
        _add_all_years_rollup(
            lookup(ratings, materialize_unless_small(movie_masks), "item_id")
        )
        .groupBy("user_id", *YEAR_COLUMNS, "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    return (
        user_masks.groupBy(*YEAR_COLUMNS, "word", "mask")
        .count()
        .withColumn("bit", F.expr(f"explode(sequence(0, {WORD_BITS - 1}))"))
        .filter("getbit(mask, bit) = 1")
        .groupBy(*YEAR_COLUMNS, "word", "bit")
        .agg(F.sum("count").alias("n_users"))
        .join(labels, ["word", "bit"])
    )


def _add_all_years_rollup(df: DataFrame) -> DataFrame:
    exploded_df = df.withColumn("by_year", F.expr("explode(array(true, false))"))
    return exploded_df.withColumn(
        "release_year", F.expr("IF(by_year, release_year, NULL)")
    )
