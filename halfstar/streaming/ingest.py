"""Streaming jobs that incrementally update the rating tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.catalog import release_year
from halfstar.functions.dates import month_of_year
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import lookup
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.text import STATUS_LOADED, check_rating_lines, stream_lines
from halfstar.streaming.feed import deduplicate_events, stream_feed
from halfstar.streaming.keyed_state import compute_rating_changes
from halfstar.streaming.runner import StreamRunner, append_updates, read_latest


def stream_ingest_ratings(
    spark: SparkSession,
    rating_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each file in a directory once, writing valid lines to ``ratings`` and the rest to ``rejected_lines``."""
    runner = StreamRunner(spark, "ingest_ratings", output_dir, every)
    ratings = runner.store.table("ratings")
    rejected = runner.store.table("rejected_lines")

    def write_batch(lines: DataFrame, batch_no: int) -> None:
        valid_df = lines.filter(f"status = '{STATUS_LOADED}'").select(
            "file_name", *RATING_COLUMNS
        )
        invalid_df = lines.filter(f"status != '{STATUS_LOADED}'").select(
            "file_name", "line", "status"
        )
        run_concurrently(
            spark,
            [
                partial(ratings.write, valid_df, batch_no),
                partial(rejected.write, invalid_df, batch_no),
            ],
        )

    runner.run(check_rating_lines(stream_lines(spark, rating_dir)), write_batch)
    return ratings.read_all()


def stream_enrich_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the feed, enrich it with movie titles, genres and model features, and append it to ``events``."""
    runner = StreamRunner(spark, "enrich_feed", output_dir, every)
    table = runner.store.table("events")
    movies = read_table(spark, data_dir, "movies").withColumn(
        "release_year", release_year(F.col("title"))
    )

    def write_batch(events: DataFrame, batch_no: int) -> None:
        table.write(
            lookup(events, movies, "item_id").withColumn(
                "rating_month", month_of_year(F.col("ts"))
            ),
            batch_no,
        )

    runner.run(
        deduplicate_events(stream_feed(spark, data_dir).drop("received_at")),
        write_batch,
    )
    return table.read_all()


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count and mean of each movie's current ratings as users update and retract them.

    The state store holds the latest event per user and movie. When it changes, the old rating is subtracted from the
    movie's totals and the new one is added. :func:`read_current_ratings` reads the result from ``movie_totals``.
    """
    runner = StreamRunner(spark, "current_ratings", output_dir, every)
    changes = compute_rating_changes(
        stream_feed(spark, data_dir).filter(is_in_rating_range() | F.isnull("rating"))
    )
    # Use decimals so that retracting a rating leaves no floating-point error.
    added, removed = (
        F.coalesce(column, F.lit(0.0)).cast("decimal(20, 18)")
        for column in ("after", "before")
    )
    n_users = (F.count("after") - F.count("before")).alias("n_users")
    totals = changes.groupBy("item_id").agg(
        n_users, F.sum((added - removed).cast("decimal(38, 18)")).alias("total")
    )
    runner.run(
        totals, partial(append_updates, runner.store.table("movie_totals")), "update"
    )
    return read_current_ratings(runner.store)


def read_current_ratings(store: Store) -> DataFrame:
    """Return ``item_id``, ``n_users`` and ``mean_rating`` for each movie with a current rating, as of the last batch."""
    totals = read_latest(store.table("movie_totals"), ["item_id"]).filter("n_users > 0")
    return totals.selectExpr(
        "item_id", "n_users", "double(total) / n_users AS mean_rating"
    )
