"""The live rating feed, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import MICROS_PER_SECOND, month_of_year
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import MONTH, extract_catalog_features
from halfstar.operators.joins import lookup
from halfstar.sources.filesystem import Location
from halfstar.sources.tables import read_table, stream_table
from halfstar.streaming.keyed_state import deduplicate_by_key

MAX_DELAY_HOURS = 48
# Number of events sampled to detect skewed movie keys. This affects only the join strategy, never the result.
SKEW_SAMPLE_SIZE = 100_000


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")


def stream_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deduplicated events whose rating is in the valid range."""
    return deduplicate_events(stream_feed(spark, data_dir).filter(is_in_rating_range()))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, with a map-side pass to reduce duplicates before the shuffle.

    All ids are kept in state. A watermark would bound the state, but it would also silently drop events from
    late-arriving files.
    """
    return deduplicate_by_key(events, ["event_id"])


def with_catalog_column(events: DataFrame, data_dir: str, column: str) -> DataFrame:
    """Add a column from ``movies`` to an event stream. It is null for movies missing from the catalog."""
    return _join_movies(
        events,
        read_table(events.sparkSession, data_dir, "movies").select("item_id", column),
        data_dir,
    )


def with_model_keys(events: DataFrame, data_dir: str) -> DataFrame:
    """Add ``genres``, ``release_year`` and ``rating_month`` to an event stream."""
    features = extract_catalog_features(
        read_table(events.sparkSession, data_dir, "movies")
    )
    return _join_movies(events, features, data_dir).withColumn(
        MONTH.key, month_of_year(F.col("ts"))
    )


def _join_movies(events: DataFrame, movies: DataFrame, data_dir: str) -> DataFrame:
    spark = events.sparkSession
    feed_exists = Location(spark, data_dir).contains("rating_feed.parquet")
    skew_sample = (
        read_table(spark, data_dir, "rating_feed").limit(SKEW_SAMPLE_SIZE)
        if feed_exists
        else movies.limit(0)
    )
    return lookup(
        events,
        movies,
        "item_id",
        counts=skew_sample.groupBy("item_id").agg(F.count("*").alias("n")),
    )


def is_on_time() -> Column:
    """Return whether an event was received between 0 and ``MAX_DELAY_HOURS`` hours after its ``ts``. Never null."""
    delay = f"try_subtract(unix_micros(received_at), try_multiply(ts, {MICROS_PER_SECOND}L))"
    return F.expr(
        f"coalesce({delay} BETWEEN 0 AND {MAX_DELAY_HOURS * 3600 * MICROS_PER_SECOND}L, false)"
    )
