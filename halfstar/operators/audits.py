"""Data quality checks for the assumptions that the models make about their input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels, genre_tokens
from halfstar.functions.stars import (
    MAX_RATING,
    MIN_RATING,
    RATING_STEP,
    is_in_rating_range,
    rating_bucket,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import add_cumulative_count
from halfstar.operators.reports import union_with_label, union_with_missing_columns
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, unpack
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS, small_table

RATING_IN_RANGE_SQL = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
ROW_CHECKS = {
    "rows": "true",
    "null_rating": "rating IS NULL",
    "off_scale": f"NOT {RATING_IN_RANGE_SQL}",
    "off_step": f"{RATING_IN_RANGE_SQL} AND rating % {RATING_STEP} != 0",
    "null_ts": "ts IS NULL",
    "unset_clock": "ts <= 0",
}
DUPLICATE_CHECKS = {
    "surplus_copies": RATING_COLUMNS,
    "surplus_pairs": ("user_id", "item_id"),
}
YEAR_SUFFIX_PATTERN = r"\(\d\d\d\d\)\z"


def audit_ratings(tables: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Return the number ``n`` of failing rows per ``table_name`` and ``check_name``, including zero counts."""
    ratings = union_with_label(
        {name: table.select(*RATING_COLUMNS) for name, table in tables.items()},
        "table_name",
    )
    failures = (
        ratings.groupBy("table_name", "item_id")
        .agg(
            *(
                F.expr(f"count_if({condition})").alias(name)
                for name, condition in ROW_CHECKS.items()
            )
        )
        .join(catalog.selectExpr("item_id", "true AS is_listed"), "item_id", "left")
        .withColumn("unlisted_movie", F.expr("IF(is_listed, 0, `rows`)"))
    )

    def count_duplicates(check_name: str, key_columns: Sequence[str]) -> DataFrame:
        duplicates = (
            ratings.groupBy("table_name", *key_columns).count().filter("count > 1")
        )
        return duplicates.selectExpr("table_name", f"count - 1 AS {check_name}")

    table_names = small_table(
        catalog.sparkSession, [(name,) for name in tables], "table_name string"
    )
    results = union_with_missing_columns(
        [failures, *starmap(count_duplicates, DUPLICATE_CHECKS.items()), table_names]
    )
    check_names = [*ROW_CHECKS, "unlisted_movie", *DUPLICATE_CHECKS]
    totals = results.groupBy("table_name").agg(
        *(F.expr(f"coalesce(sum(`{name}`), 0)").alias(name) for name in check_names)
    )
    return totals.unpivot("table_name", check_names, "check_name", "n")


def audit_catalog(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie and failed check, with ``item_id``, ``problem`` and ``n_ratings``."""
    duplicate_titles = (
        catalog.filter("title != ''")
        .groupBy("title")
        .agg(F.count("*").alias("n_sharing"))
        .filter("n_sharing > 1")
    )
    rating_counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    movies = lookup(catalog, duplicate_titles, "title").join(
        rating_counts, "item_id", "left"
    )

    title, genres = F.col("title"), F.col("genres")
    checks = {
        "no_title": F.expr("coalesce(title, '') = ''"),
        "no_year": (title != "") & ~title.rlike(YEAR_SUFFIX_PATTERN),
        "shared_title": F.expr("n_sharing IS NOT NULL"),
        "no_genres": F.expr("coalesce(genres, '') = ''"),
        "bad_genres": (genres != "") & (genre_tokens(genres) != genre_labels(genres)),
        "unrated": F.expr("n_ratings IS NULL"),
    }
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    results = movies.select(
        "item_id",
        failed_check.alias("problem"),
        F.expr("coalesce(n_ratings, 0) AS n_ratings"),
    )
    return results.filter("problem IS NOT NULL")


def find_title_variants(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movies with duplicate titles, ignoring case, whitespace differences and Unicode normalization form.

    Each row includes ``n_ratings`` and the ``main_id`` to merge into: the group's most-rated movie, with ties broken
    by lowest ID.
    """

    @F.arrow_udf("string")
    def normalize_titles(titles: pa.Array) -> pa.Array:
        # Spark has no built-in functions for Unicode normalization or case folding.
        casefolded = (
            normalize("NFD", normalize("NFD", title or "").casefold())
            for title in titles.to_pylist()
        )
        return pa.array([" ".join(title.split()) for title in casefolded], pa.string())

    rating_counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    movies = catalog.select(
        "item_id", "title", normalize_titles("title").alias("folded")
    )
    movies = materialize(
        movies.join(rating_counts, "item_id", "left").fillna({"n_ratings": 0}),
        "folded-titles",
    )
    main_id = F.max_by(
        "item_id", F.struct("n_ratings", F.bitwise_not("item_id"))
    ).alias("main_id")
    duplicate_groups = (
        movies.filter("folded != ''")
        .groupBy("folded")
        .agg(main_id, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(movies, duplicate_groups, "folded", "inner").select(
        "item_id", "title", "n_ratings", "main_id"
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report each archive's size, status (broken, incomplete or ok), line counts and the archive it duplicates, if any."""
    hashed_archives = archives.selectExpr(
        "archive_id",
        "bigint(length(zip_bytes)) AS n_bytes",
        "sha2(zip_bytes, 256) AS digest",
        "zip_bytes",
    )
    archive_stats = (
        unpack(hashed_archives, with_text=False)
        .groupBy("archive_id", "n_bytes", "digest")
        .agg(
            F.expr("count(damage) > 0 AS is_broken"),
            F.expr(
                f"sum(n_lines) FILTER (WHERE base_name = '{RATINGS_MEMBER}') AS rating_lines"
            ),
            F.expr(
                f"sum(n_lines) FILTER (WHERE base_name = '{MOVIES_MEMBER}') AS movie_lines"
            ),
        )
    )
    archive_stats = materialize(archive_stats, "archive-contents")
    originals = archive_stats.groupBy("digest").agg(
        F.min("archive_id").alias("original_id")
    )
    return lookup(archive_stats, originals, "digest").selectExpr(
        "archive_id",
        "n_bytes",
        "CASE WHEN is_broken THEN 'broken' WHEN rating_lines IS NULL OR movie_lines IS NULL THEN 'incomplete' "
        "ELSE 'ok' END AS status",
        "IF(is_broken, NULL, coalesce(rating_lines, 0)) AS n_rating_lines",
        "IF(is_broken, NULL, coalesce(movie_lines, 0)) AS n_movie_lines",
        "nullif(original_id, archive_id) AS same_as",
    )


def compare_distributions(splits: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Compute the count, share, cumulative share and ``gap`` per ``split`` for every rating value seen in any split.

    The gap is the cumulative share minus that of the baseline split, as in a Kolmogorov-Smirnov test.
    """
    ratings = union_with_label(
        {
            name: df.filter(is_in_rating_range()).select("rating")
            for name, df in splits.items()
        },
        "split",
    )
    pivoted = ratings.groupBy("rating").pivot("split", list(splits)).count().fillna(0)
    counts = materialize(
        pivoted.unpivot("rating", list(splits), "split", "n"), "rating-counts"
    )
    shares = add_cumulative_count(
        counts, "split", "rating", rating_bucket()
    ).selectExpr(
        "split",
        "rating",
        "n",
        "try_divide(n, n_total) AS share",
        "try_divide(n_up_to, n_total) AS cum_share",
    )
    baseline_share_sql = (
        f"max(IF(split = '{baseline}', cum_share, NULL)) OVER (PARTITION BY rating)"
    )
    return shares.withColumn("gap", F.expr(f"cum_share - {baseline_share_sql}"))
