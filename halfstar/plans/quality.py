"""Jobs that run data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.audits import audit_catalog, audit_ratings, find_title_variants
from halfstar.operators.dense_core import MIN_MOVIES, MIN_USERS, flag_core_ratings
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table

AUDITED_TABLES = ("ratings", "tuning_ratings", "validation_ratings")


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ratings, invalid timestamps, movies missing from the catalog and duplicates per ratings table."""
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    return audit_ratings(tables, read_table(spark, data_dir, "movies"))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies with a missing or malformed title or genres, a duplicate title or no ratings."""
    return audit_catalog(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")
    )


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate catalog entries, which split a movie's ratings and effects across several IDs."""
    return find_title_variants(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")
    )


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_movies: int = MIN_MOVIES,
    min_users: int = MIN_USERS,
) -> DataFrame:
    """Apply k-core filtering until every user has at least ``min_movies`` movies and every movie ``min_users`` users.

    Writes the remaining ratings to ``core_ratings`` and returns all valid ratings with an ``in_core`` flag.
    """
    flagged = materialize(
        flag_core_ratings(
            read_table(spark, data_dir, "ratings"), min_movies, min_users
        ),
        "marked",
    )
    Store(spark, output_dir).write(
        "core_ratings", flagged.filter("in_core").drop("in_core")
    )
    return flagged
