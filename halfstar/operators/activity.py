"""Rating statistics per movie, user and month. Out-of-range ratings are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import is_plausible_epoch, epoch_day, epoch_to_utc_date
from halfstar.functions.stars import is_in_rating_range, rating_bucket
from halfstar.operators.ranking import add_cumulative_count
from halfstar.sources.scratch import materialize

TRAILING_MONTHS = 12


def movie_statistics(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the counts, mean, median, standard deviation and long-tail position of each rated movie.

    ``head_share`` is the share of all ratings that went to movies rated at least as often as this one.
    """
    ratings = ratings.filter(is_in_rating_range())
    rating_stats = ratings.groupBy("item_id").agg(*_rating_stats_aggs())
    user_counts = _count_distinct(ratings, "item_id", F.col("user_id"), "n_users")

    rating_counts = materialize(
        ratings.groupBy("item_id", "rating").agg(F.count("*").alias("n")),
        "rating-counts",
    )
    medians = (
        add_cumulative_count(rating_counts, "item_id", "rating", rating_bucket())
        .filter("2 * n_up_to >= n_total AND 2 * (n_up_to - n) <= n_total")
        .groupBy("item_id")
        .agg(F.avg("rating").alias("median_rating"))
    )
    # Counts that sum to N have fewer than sqrt(2N) distinct values, so the global window and broadcast are safe.
    popularity_tiers = (
        rating_counts.groupBy("item_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("n")
        .agg(F.sum("n").alias("n_rows"))
    )
    head_shares = popularity_tiers.selectExpr(
        "n", "sum(n_rows) OVER (ORDER BY n DESC) / sum(n_rows) OVER () AS head_share"
    )
    return (
        rating_stats.join(user_counts, "item_id")
        .join(medians, "item_id")
        .join(catalog, "item_id", "left")
        .join(F.broadcast(head_shares), "n")
        .select(
            "item_id",
            "title",
            "n",
            "n_users",
            "mean_rating",
            "median_rating",
            "sd_rating",
            "head_share",
        )
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating counts, rating statistics and period of activity."""
    ratings = ratings.filter(is_in_rating_range())
    user_stats = ratings.groupBy("user_id").agg(
        *_rating_stats_aggs(),
        F.expr("count_if(rating = rint(rating))").alias("n_whole_stars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    movie_counts = _count_distinct(ratings, "user_id", F.col("item_id"), "n_movies")
    day_counts = _count_distinct(ratings, "user_id", epoch_day(F.col("ts")), "n_days")
    joined = user_stats.join(movie_counts, "user_id").join(day_counts, "user_id")
    return joined.select("user_id", "n", "n_movies", *user_stats.columns[2:], "n_days")


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute volume, users, new users, mean rating and half-star count per UTC month, skipping implausible timestamps."""
    user_months = (
        ratings.filter(is_in_rating_range() & is_plausible_epoch(F.col("ts")))
        .groupBy(
            "user_id",
            F.trunc(epoch_to_utc_date(F.col("ts")), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.expr("count_if(rating % 1 = 0.5D) AS n_half"),
        )
    )
    # In both windows, each partition has at most one row per calendar month.
    monthly_totals = (
        user_months.withColumn(
            "is_new",
            F.expr("month_start = min(month_start) OVER (PARTITION BY user_id)"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.count("*").alias("n_users"),
            F.count_if("is_new").alias("n_new_users"),
            F.sum("n_half").alias("n_half_stars"),
        )
    )
    trailing_window = f"OVER (ORDER BY 12 * year(month_start) + month(month_start) RANGE {TRAILING_MONTHS - 1} PRECEDING)"
    return monthly_totals.selectExpr(
        "month_start",
        "n",
        "n_users",
        "n_new_users",
        "total / n AS mean_rating",
        "n_half_stars",
        f"sum(total) {trailing_window} / sum(n) {trailing_window} AS trailing_mean",
    )


def _rating_stats_aggs() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
    ]


def _count_distinct(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Count distinct values per key separately, to avoid shuffling other aggregates with every distinct value."""
    return df.groupBy(key).agg(F.count_distinct(value).alias(output_col))
