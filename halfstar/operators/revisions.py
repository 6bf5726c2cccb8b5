"""Resolve the current ratings and catalog entries after applying updates and deletes.

Rating withdrawals and movie removals are tombstones, ordered like any other change, so they supersede older changes
that arrive late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import repartition_unless_skewed
from halfstar.operators.ranking import greatest_per_key
from halfstar.sources.tables import CATALOG_COLUMNS, RATING_COLUMNS

# (key columns, ordering columns) for deduplication; the greatest row per key is kept.
LATEST_RATING = ("user_id", "item_id"), ("ts", "event_id", "rating")
LATEST_ENTRY = ("item_id",), ("changed_at", "change_id")


def ratings_to_events(history: DataFrame) -> DataFrame:
    """Convert ratings to events with a null ``event_id``, so any event with the same timestamp supersedes them."""
    return history.withColumn("event_id", F.expr("bigint(NULL)"))


def catalog_to_changes(catalog: DataFrame) -> DataFrame:
    """Convert a catalog snapshot to change records that sort before all other changes."""
    return catalog.selectExpr(
        "*",
        "false AS is_removal",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
    )


def is_valid_event() -> Column:
    """Return a non-null predicate matching valid ratings and withdrawals (events with a null rating)."""
    return F.coalesce(is_in_rating_range(), F.expr("event_id IS NOT NULL"))


def get_current_ratings(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, unless it was withdrawn."""
    events = (
        ratings_to_events(history)
        .unionByName(feed.select(*RATING_COLUMNS, "event_id"))
        .filter(is_valid_event())
    )
    latest_df = greatest_per_key(
        repartition_unless_skewed(events, "user_id"), *LATEST_RATING
    )
    return latest_df.filter("rating IS NOT NULL").select(*RATING_COLUMNS)


def get_current_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each movie, unless it was removed."""
    latest_df = greatest_per_key(
        catalog_to_changes(catalog).unionByName(changes), *LATEST_ENTRY
    )
    return latest_df.filter("NOT is_removal").select(*CATALOG_COLUMNS)
