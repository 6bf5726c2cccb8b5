"""Expanding-window backtest of the movie and user model: evaluate each year after training on all earlier years.

All yearly fits share the same passes over the data, and only the effects that a prediction needs are computed: user
effects for the years in which the user is active, and movie effects for the years in which one of the movie's raters
is active. A rating with an outlier year therefore adds very little work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import is_plausible_epoch, epoch_to_utc_date
from halfstar.functions.metrics import rmse
from halfstar.functions.sql_text import sql_double
from halfstar.functions.stars import clamp, is_in_rating_range
from halfstar.operators.effects import DEFAULT_LAM
from halfstar.operators.joins import (
    choose_bucket_count,
    fits_broadcast,
    lookup,
    lookup_with_partial_broadcast,
)
from halfstar.sources.scratch import materialize, materialize_in_buckets
from halfstar.sources.tables import small_table


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return ``n_fit``, ``n``, ``n_cold``, ``rmse_mean`` and ``rmse_model`` per UTC ``test_year`` except the first.

    ``n_cold`` counts cold-start rows (unseen user or movie), whose missing effect defaults to 0.
    """
    year = F.year(epoch_to_utc_date(F.col("ts"))).alias("year")
    valid_ratings = ratings.filter(
        is_in_rating_range() & is_plausible_epoch(F.col("ts"))
    ).select("user_id", "item_id", "rating", year)
    with_years = _with_active_years(valid_ratings)
    # Each row is test data in its own year and training data for its user's effect in every later active year.
    exploded = (
        with_years.withColumn("test_year", F.explode("active"))
        .drop("active")
        .filter("test_year >= year")
    )

    movie_totals = materialize(_movie_totals(exploded), "movie-totals")
    training_stats = _training_stats_by_year(movie_totals)
    prior_totals = movie_totals.drop("n", "total")

    def with_movie_effect(df: DataFrame) -> DataFrame:
        joined = lookup_with_partial_broadcast(
            df, prior_totals, ["item_id", "test_year"], "n_uses"
        )
        joined = joined.join(F.broadcast(training_stats), "test_year")
        effect_sql = f"IF(n_before > 0, (total_before - n_before * mu) / (n_before + {sql_double(lam)}), NULL)"
        return joined.withColumn("movie_effect", F.expr(effect_sql))

    user_effects = (
        with_movie_effect(exploded.filter("test_year > year"))
        .groupBy("user_id", "test_year")
        .agg(
            F.expr(
                f"sum(rating - mu - movie_effect) / (count(*) + {sql_double(lam)}) AS user_effect"
            )
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(test_year, user_effect))) AS by_year"
            )
        )
    )
    test_df = lookup(
        with_years.drop("active"),
        materialize(user_effects, "users"),
        "user_id",
        keys_from=valid_ratings,
    )
    scored = with_movie_effect(
        test_df.selectExpr(
            "item_id",
            "rating",
            "year AS test_year",
            "try_element_at(by_year, year) AS user_effect",
        )
    )
    return scored.groupBy("test_year", "n_fit").agg(
        F.count("*").alias("n"),
        F.expr("count_if(movie_effect IS NULL OR user_effect IS NULL) AS n_cold"),
        rmse(F.col("mu")).alias("rmse_mean"),
        rmse(
            clamp(F.expr("mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0)"))
        ).alias("rmse_model"),
    )


def _with_active_years(df: DataFrame) -> DataFrame:
    """Add ``active``, the years in which the user rated. Large inputs are bucketed by user unless that is skewed."""
    if n_buckets := choose_bucket_count(df, "user_id"):
        active_years_sql = (
            "array_sort(collect_set(year) OVER (PARTITION BY user_id)) AS active"
        )
        with_years = df.repartition(n_buckets, "user_id").selectExpr(
            "*", active_years_sql
        )
        return materialize_in_buckets(
            with_years, "user_id", n_buckets, "ratings-with-years"
        )
    active_years = materialize(
        df.groupBy("user_id").agg(F.collect_set("year").alias("active")), "active-years"
    )
    with_years = lookup(df, active_years, "user_id")
    # Without a broadcast the join shuffles all rows, so materialize its result, which is read several times.
    return (
        with_years
        if fits_broadcast(active_years)
        else materialize(with_years, "ratings-with-years")
    )


def _movie_totals(exploded: DataFrame) -> DataFrame:
    """Return ``n_uses`` per movie and test year, with the rating count and sum for that year and all earlier ones."""
    yearly_totals = exploded.groupBy("item_id", "test_year").agg(
        F.count("*").alias("n_uses"),
        F.expr("count_if(year = test_year) AS n"),
        F.expr("sum(IF(year = test_year, rating, 0)) AS total"),
    )
    prior_window = "OVER (PARTITION BY item_id ORDER BY test_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return yearly_totals.selectExpr(
        "*",
        f"sum(n) {prior_window} AS n_before",
        f"sum(total) {prior_window} AS total_before",
    )


def _training_stats_by_year(movie_totals: DataFrame) -> DataFrame:
    """Return the count ``n_fit`` and mean ``mu`` of all ratings before each ``test_year``."""
    stats, n_fit, total_fit = [], 0, 0.0
    for year, n, total in sorted(
        movie_totals.groupBy("test_year").sum("n", "total").collect()
    ):
        if n_fit:
            stats.append((year, n_fit, total_fit / n_fit))
        n_fit, total_fit = n_fit + n, total_fit + total
    return small_table(
        movie_totals.sparkSession, stats, "test_year int, n_fit bigint, mu double"
    )
