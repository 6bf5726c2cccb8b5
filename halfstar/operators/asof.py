"""As-of matching of each row to the most recent event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import MICROS_PER_SECOND, floor_div

# Each key's timestamps are sorted within buckets of this width.
TIME_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def find_asof_timestamps(queries: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """For each distinct key and ``time`` in ``queries``, return the latest event time at or before it as ``mark``.

    Timestamps are in microseconds. They are sorted within short buckets, and only each bucket's last event is carried
    forward, so a hot key is neither sorted in a single task nor joined to all of its events.
    """
    combined = queries.selectExpr(key, "time", "false AS is_mark").union(
        events.selectExpr(key, "time", "true")
    )
    event_time = F.expr("max(IF(is_mark, time, NULL)) AS own")
    timestamps = combined.groupBy(key, "time").agg(
        event_time, F.min("is_mark").alias("unasked")
    )
    timestamps = timestamps.withColumn(
        "span", floor_div(F.col("time"), TIME_BUCKET_MICROS)
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_bucket = timestamps.groupBy(key, "span").agg(
        F.max(F.max("own")).over(prior_buckets_window).alias("carried")
    )
    latest_in_bucket = timestamps.withColumn(
        "within", F.max("own").over(Window.partitionBy(key, "span").orderBy("time"))
    )
    joined = latest_in_bucket.filter("NOT unasked").join(
        latest_before_bucket, [key, "span"]
    )
    return joined.select(key, "time", F.coalesce("within", "carried").alias("mark"))
