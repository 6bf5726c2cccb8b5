"""Streaming jobs that track movie and genre popularity.

Counts only increase, so a key that is neither in the current top N nor updated by a batch can't enter the top N.
Each batch therefore ranks only the previous top N and the updated keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.catalog import genre_labels
from halfstar.functions.dates import epoch_to_utc_date, timestamp_to_utc_date
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.ranking import TOP_K, top_k_per_group, top_k_with_ties
from halfstar.operators.upsert import upsert
from halfstar.sources.store import Table
from halfstar.streaming.feed import (
    deduplicate_events,
    is_on_time,
    stream_feed,
    stream_valid_events,
    with_catalog_column,
)
from halfstar.streaming.runner import StreamRunner

TREND_DAYS = 7


def stream_top_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``top_titles``: the ten titles with the most valid events in the feed, including ties."""
    runner = StreamRunner(spark, "top_titles", output_dir, every)
    top_table = runner.store.table("top_titles")

    def process_batch(updates_df: DataFrame, batch_no: int) -> None:
        top_table.write(
            top_k_with_ties(
                _get_top_n_candidates(updates_df, ["title"], top_table, batch_no),
                "n",
                TOP_K,
            ),
            batch_no,
        )

    events_df = with_catalog_column(
        stream_valid_events(spark, data_dir).select("item_id"), data_dir, "title"
    )
    runner.run(
        events_df.groupBy("title").agg(F.count("*").alias("n")), process_batch, "update"
    )
    return top_table.read()


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``trending_movies``: the ten movies with the most on-time ratings per seven-day sliding window."""
    runner = StreamRunner(spark, "trending_movies", output_dir, every)
    trending_table = runner.store.table("trending_movies")

    def process_batch(updates_df: DataFrame, batch_no: int) -> None:
        candidates_df = _get_top_n_candidates(
            updates_df, ["window_start", "item_id"], trending_table, batch_no
        )
        ranked_df = top_k_per_group(
            candidates_df, ["window_start"], [F.desc("n"), "item_id"], TOP_K
        )
        trending_table.write(
            ranked_df.select("window_start", "rank", "item_id", "n"), batch_no
        )

    on_time_df = (
        stream_feed(spark, data_dir)
        .filter(is_in_rating_range() & is_on_time())
        .select("event_id", "item_id", "ts")
    )
    sliding_window = F.window(F.timestamp_seconds("ts"), f"{TREND_DAYS} days", "1 day")
    counts_df = (
        deduplicate_events(on_time_df)
        .groupBy(sliding_window, "item_id")
        .agg(F.count("*").alias("n"))
    )
    window_start = timestamp_to_utc_date(F.col("window.start")).alias("window_start")
    runner.run(counts_df.select(window_start, "item_id", "n"), process_batch, "update")
    return trending_table.read()


def stream_genre_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert totals of valid, on-time events into ``genre_daily_totals``.

    Events that aren't on time are routed to ``late_events``.
    """
    runner = StreamRunner(spark, "genre_daily_counts", output_dir, every)
    totals_table, late_table = map(
        runner.store.table, ("genre_daily_totals", "late_events")
    )
    feed_df = stream_feed(spark, data_dir)
    keys = ["rating_day", "genre"]
    on_time_df = with_catalog_column(
        deduplicate_events(feed_df.filter(is_in_rating_range() & is_on_time())),
        data_dir,
        "genres",
    )
    genre = F.explode_outer(genre_labels(F.col("genres"))).alias("genre")
    exploded_df = on_time_df.select(
        epoch_to_utc_date(F.col("ts")).alias("rating_day"), genre, "rating"
    )
    counts_df = exploded_df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        updates_df = batch_df.filter("event_id IS NULL").select(*counts_df.columns)
        late_batch_df = batch_df.filter("event_id IS NOT NULL").select(*feed_df.columns)
        run_concurrently(
            spark,
            [
                partial(upsert, totals_table, updates_df, keys, ["n"]),
                partial(late_table.write, late_batch_df, batch_no),
            ],
        )

    late_df = deduplicate_events(feed_df.filter(~is_on_time()))
    runner.run(
        counts_df.unionByName(late_df, allowMissingColumns=True),
        process_batch,
        "update",
    )
    return totals_table.read().selectExpr(*keys, "n", "total / n AS mean_rating")


def _get_top_n_candidates(
    updates_df: DataFrame, keys: Sequence[str], top_table: Table, batch_no: int
) -> DataFrame:
    """Return the current count ``n`` for each key updated by this batch or present in the previous top N."""
    if previous_version := top_table.newest(before=batch_no):
        combined_df = updates_df.unionByName(
            top_table.scan(previous_version).drop("rank")
        )
        return combined_df.groupBy(*keys).agg(F.max("n").alias("n"))
    return updates_df
