"""Profile a ratings table: row counts, missing values, distinct counts and distributions.

``movie_counts`` is always the output of :func:`halfstar.operators.catalog.count_by_movie` for the same ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import BIN_WIDTH, bin_number, is_in_rating_range
from halfstar.operators.quantiles import QUARTILES, compute_exact_quantiles
from halfstar.operators.reports import merge_single_rows
from halfstar.sources.tables import RATING_COLUMNS, small_table

TEXT_COLUMNS = ("title", "genres")
SUMMARY_SCHEMA = (
    "column_name string, n bigint, n_missing bigint, "
    "min_value double, q1 double, median double, mean double, q3 double, max_value double"
)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_nulls(
    df: DataFrame, columns: Sequence[str], weight: str = "1L", first_no: int = 1
) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_no``, ``data_type``, ``n_rows`` and ``n_null``.

    :param weight: SQL expression for the number of rows each input row represents.
    """
    dtypes = dict(df.dtypes)
    stats_exprs = [
        f"struct('{column}' AS column_name, {column_no} AS column_no, '{dtypes[column]}' AS data_type, "
        f"coalesce(sum({weight}), 0) AS n_rows, coalesce(sum(IF(`{column}` IS NULL, {weight}, 0)), 0) AS n_null)"
        for column_no, column in enumerate(columns, first_no)
    ]
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS described").selectExpr(
        "inline(described)"
    )


def profile_columns(ratings: DataFrame, movie_counts: DataFrame) -> DataFrame:
    """Apply :func:`count_nulls` to the six columns of the enriched ratings."""
    text_stats = count_nulls(
        movie_counts, TEXT_COLUMNS, weight="n", first_no=len(RATING_COLUMNS) + 1
    )
    return count_nulls(ratings, RATING_COLUMNS).union(text_stats)


def summarize_columns(ratings: DataFrame, movie_counts: DataFrame) -> DataFrame:
    """Summarize the rating columns with :func:`summarize_numeric_columns`.

    Title and genres are included with only ``n`` and ``n_missing``.
    """
    text_stats = count_nulls(movie_counts, TEXT_COLUMNS, weight="n")
    text_stats = text_stats.selectExpr(
        "column_name", "n_rows AS n", "n_null AS n_missing"
    )
    return summarize_numeric_columns(ratings, RATING_COLUMNS).unionByName(
        text_stats, allowMissingColumns=True
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact min, max, quartiles and mean. Null, NaN and infinite values count as missing."""
    finite_exprs = [_finite_sql(column) for column in columns]
    aggregates = [
        f"struct(count({value}), min({value}), avg({value}), max({value}))"
        for value in finite_exprs
    ]
    n_rows, *stats = df.selectExpr("count(*)", *aggregates).first()

    values = df.selectExpr(
        f"posexplode(array({', '.join(finite_exprs)})) AS (`group`, value)"
    )
    quartiles = compute_exact_quantiles(
        values,
        {group: (low, high) for group, (n, low, _, high) in enumerate(stats) if n},
    )
    summary = []
    for group, (n_values, low, mean, high) in enumerate(stats):
        q1, median, q3 = quartiles.get(group, (None, None, None))
        summary.append(
            (columns[group], n_rows, n_rows - n_values, low, q1, median, mean, q3, high)
        )
    return small_table(df.sparkSession, summary, SUMMARY_SCHEMA)


def approx_summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute each column's exact min and max and approximate quartiles in a single pass over the finite values."""
    probabilities = ", ".join(map(str, QUARTILES))
    sketches = [
        f"struct('{column}' AS column_name, count({value}) AS n_values, min({value}) AS min_value, "
        f"percentile_approx({value}, array({probabilities}), {accuracy}) AS q, max({value}) AS max_value)"
        for column, value in zip(columns, map(_finite_sql, columns))
    ]
    return (
        df.selectExpr(f"array({', '.join(sketches)}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "column_name",
            "n_values",
            "min_value",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "max_value",
        )
    )


def _finite_sql(column: str) -> str:
    """Build SQL that nulls out NaN and infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs(double(`{column}`)) < double('Infinity'), double(`{column}`), NULL)"


def count_distinct_values(ratings: DataFrame, movie_counts: DataFrame) -> DataFrame:
    """Return one row of exact distinct counts of rated movies, users, titles and genre strings, including null."""

    def count_distinct_sql(column: str) -> str:
        return f"count(DISTINCT {column}) + least(count_if({column} IS NULL), 1)"

    movie_stats = movie_counts.selectExpr(
        "count(*) AS n_items",
        f"{count_distinct_sql('title')} AS n_titles",
        f"{count_distinct_sql('genres')} AS n_genre_strings",
    )
    user_stats = ratings.selectExpr(f"{count_distinct_sql('user_id')} AS n_users")
    return merge_single_rows(
        [movie_stats, user_stats], ["n_items", "n_users", "n_titles", "n_genre_strings"]
    )


def rating_histogram(ratings: DataFrame, bin_width: float = BIN_WIDTH) -> DataFrame:
    """Count valid ratings in right-closed bins, including empty bins between the lowest and highest non-empty ones."""
    non_empty_bins = (
        ratings.filter(is_in_rating_range())
        .groupBy(bin_number(F.col("rating"), bin_width).alias("bin"))
        .agg(
            F.expr(
                "struct(count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating) AS content"
            )
        )
    )
    # The rating scale bounds the number of bins, so they fit in a single map.
    bins = non_empty_bins.selectExpr(
        "sequence(min(bin), max(bin)) AS all_bins",
        "map_from_entries(collect_list(struct(bin, content))) AS contents",
    ).selectExpr("explode(all_bins) AS bin", "contents")
    return bins.selectExpr(
        f"bin * {float(bin_width)!r}D AS bin_center",
        "coalesce(contents[bin].n, 0) AS n",
        "contents[bin].min_rating AS min_rating",
        "contents[bin].max_rating AS max_rating",
    )
