"""Streaming jobs that serve a static model and monitor its accuracy."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import SECONDS_PER_DAY, timestamp_to_utc_date
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import ALL_TERMS, ID_TERMS
from halfstar.operators.joins import lookup
from halfstar.operators.saved_models import load_model
from halfstar.operators.scoring import score_requests
from halfstar.plans.serving import get_or_publish_model
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, stream_table
from halfstar.streaming.feed import is_on_time, stream_feed, stream_valid_events
from halfstar.streaming.next_event import (
    LOOKUP_KEYS,
    select_earliest_matches,
    next_events,
)
from halfstar.streaming.runner import StreamRunner

MAX_WAIT_SECONDS = SECONDS_PER_DAY


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request with a saved model and append the result to ``predictions``. Unseen keys have zero effect.

    The model is loaded from ``model_dir``. If omitted, the first run fits one and saves it alongside the predictions.
    """
    runner = StreamRunner(spark, "score_requests", output_dir, every)
    catalog_df = read_table(spark, data_dir, "movies")
    predictions_table = runner.store.table("predictions")
    if model_dir:
        model = load_model(Store(spark, model_dir), terms=ALL_TERMS)
    else:
        model = get_or_publish_model(runner.store, data_dir, ALL_TERMS)

    def process_batch(requests_df: DataFrame, batch_no: int) -> None:
        scored_df = score_requests(model, requests_df, catalog_df)
        predictions_table.write(
            scored_df.selectExpr(
                "request_id", "user_id", "item_id", "fallback AS prediction"
            ),
            batch_no,
        )

    runner.run(
        stream_table(spark, data_dir, "score_requests").drop("client_time"),
        process_batch,
    )
    return predictions_table.read_all()


def stream_rmse_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``daily_errors``: error metrics of the static movie and user model on the feed, by UTC arrival date."""
    runner = StreamRunner(spark, "rmse_monitor", output_dir, every)
    model = get_or_publish_model(runner.store, data_dir, ID_TERMS)
    scored_df = score_requests(model, stream_valid_events(spark, data_dir))
    metrics_df = scored_df.groupBy(
        timestamp_to_utc_date(F.col("received_at")).alias("received_day")
    ).agg(
        F.count("*").alias("n"),
        F.expr("count_if(n_unseen > 0) AS n_cold"),
        F.expr("sqrt(avg(pow(fallback - rating, 2))) AS rmse"),
        F.expr("avg(fallback - rating) AS mean_error"),
    )
    runner.run(metrics_df, runner.store.table("daily_errors").write, "complete")
    return runner.store.read("daily_errors")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each request to the first on-time rating for the same user and movie within a day.

    The match is found however late either side reaches the stream. Requests are appended to ``requests``. Those with
    the same user, movie and timestamp share a row in ``outcomes``, which is updated if an earlier rating arrives.
    :func:`read_request_outcomes` returns one row per request at any time.
    """
    runner = StreamRunner(spark, "request_outcomes", output_dir, every)
    requests_table, outcomes_table = map(runner.store.table, ("requests", "outcomes"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        write_requests = partial(
            requests_table.write,
            batch_df.filter("request_id IS NOT NULL").select(
                "request_id", *LOOKUP_KEYS
            ),
            batch_no,
        )
        write_outcomes = partial(
            outcomes_table.write,
            batch_df.filter("request_id IS NULL").drop("request_id"),
            batch_no,
        )
        run_concurrently(spark, [write_requests, write_outcomes])

    requests_df = stream_table(spark, data_dir, "score_requests").select(
        "request_id", *LOOKUP_KEYS
    )
    matches_df = next_events(
        requests_df,
        stream_feed(spark, data_dir).filter(is_in_rating_range() & is_on_time()),
        MAX_WAIT_SECONDS,
    )
    runner.run(
        requests_df.unionByName(matches_df, allowMissingColumns=True),
        process_batch,
        "update",
    )
    return read_request_outcomes(runner.store)


def read_request_outcomes(store: Store) -> DataFrame:
    """Return each ``request_id`` with its current ``event_id``, ``rating`` and ``wait_seconds``, null if unmatched."""
    outcomes_df = select_earliest_matches(store.table("outcomes").read_all())
    joined_df = lookup(store.table("requests").read_all(), outcomes_df, LOOKUP_KEYS)
    return joined_df.select("request_id", "event_id", "rating", "wait_seconds")
