"""Approximate audience sizes from monthly HyperLogLog sketches, which can be merged into any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_utc_date

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14


def build_monthly_sketches(
    ratings: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Build a rating count and bounded-size user and item sketches per UTC ``month_start`` (null for undated rows)."""
    return ratings.groupBy(
        F.trunc(epoch_to_utc_date(F.col("ts")), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", precision).alias("users"),
        F.hll_sketch_agg("item_id", precision).alias("items"),
    )


def audience_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up rating counts and approximate distinct users and movies by month, year, ``unknown`` date and ``all``."""
    periods_sql = (
        "IF(month_start IS NULL, array('unknown', 'all'), "
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all'))"
    )
    return (
        sketches.withColumn("period", F.expr(f"explode({periods_sql})"))
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )
