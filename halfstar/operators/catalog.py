"""Join ratings with the movie catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_timestamp, month_of_year
from halfstar.operators.asof import find_asof_timestamps
from halfstar.operators.effects import extract_catalog_features
from halfstar.operators.joins import (
    fits_broadcast,
    lookup,
    lookup_with_partial_broadcast,
)
from halfstar.operators.ranking import greatest_per_key
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import CATALOG_COLUMNS

# ``valid_from`` in microseconds. Initial catalog entries get a sentinel that sorts before any real timestamp.
VALID_FROM_MICROS_SQL = f"coalesce(unix_micros(valid_from), {-(2**62)}L)"


def enrich_with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to each row; both are null for movies missing from the catalog."""
    return lookup(df, catalog.select(*CATALOG_COLUMNS), "item_id")


def enrich_with_partial_broadcast(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`enrich_with_catalog`, but avoid shuffling popular movies' rows. ``df`` should be cheap to rescan."""
    if fits_broadcast(catalog):
        return enrich_with_catalog(df, catalog)
    return lookup_with_partial_broadcast(
        df, materialize(count_by_movie(df, catalog), "movie-counts"), ["item_id"], "n"
    )


def add_rating_features(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``rated_at``, ``rating_month`` and the movie's ``release_year``."""
    with_dates = ratings.withColumns(
        {
            "rated_at": epoch_to_timestamp(F.col("ts")),
            "rating_month": month_of_year(F.col("ts")),
        }
    )
    return lookup(
        with_dates, extract_catalog_features(catalog).drop("genres"), "item_id"
    )


def count_by_movie(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per rated movie with ``item_id``, the row count ``n``, ``title`` and ``genres``.

    Aggregating before the join makes it one-to-one and avoids shuffling text columns with the ratings. Most queries
    on titles and genres can be answered from this table.
    """
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n"))
    return counts.join(catalog.select(*CATALOG_COLUMNS), "item_id", "left")


def extract_catalog(facts: DataFrame) -> DataFrame:
    """Return the distinct catalog entries that appear in enriched ratings."""
    return facts.select(*CATALOG_COLUMNS).distinct()


def get_latest_entries(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate catalog entries, keeping the latest per ``item_id`` according to the ``order_by`` columns."""
    valid_entries = entries.filter("item_id IS NOT NULL").select(
        *CATALOG_COLUMNS, *order_by
    )
    return greatest_per_key(valid_entries, ["item_id"], order_by).select(
        *CATALOG_COLUMNS
    )


def reconcile_entries(entries: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its distinct count ``n_entries``. ``title`` and ``genres`` are null on conflict."""
    distinct_entries = (
        entries.filter("item_id IS NOT NULL").select(*CATALOG_COLUMNS).distinct()
    )
    return distinct_entries.groupBy("item_id").agg(
        F.expr("IF(count(*) = 1, min(title), NULL) AS title"),
        F.expr("IF(count(*) = 1, min(genres), NULL) AS genres"),
        F.count("*").alias("n_entries"),
    )


def catalog_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 catalog history, with intervals ``[valid_from, valid_to)``; a null bound is open-ended.

    Initial catalog entries have no ``change_id``. A removal is a tombstone entry with ``is_listed`` set to false. If a
    movie has several changes with the same timestamp, the one with the highest ``change_id`` is kept.
    """
    deduped_changes = greatest_per_key(
        changes, ["item_id", "changed_at"], ["change_id"]
    ).selectExpr(
        "item_id",
        "change_id",
        "NOT is_removal AS is_listed",
        *(
            f"IF(is_removal, NULL, {column}) AS {column}"
            for column in ("title", "genres")
        ),
        "changed_at AS valid_from",
    )
    initial_entries = catalog.select(*CATALOG_COLUMNS, F.lit(True).alias("is_listed"))
    entries = deduped_changes.unionByName(initial_entries, allowMissingColumns=True)
    # Negate the timestamps so that a backward as-of lookup finds the next change after each entry's start.
    entries = entries.withColumn("time", F.expr(f"-{VALID_FROM_MICROS_SQL} - 1"))
    end_times = find_asof_timestamps(
        entries,
        deduped_changes.withColumn("time", F.expr(f"-{VALID_FROM_MICROS_SQL}")),
        "item_id",
    )
    return entries.join(end_times, ["item_id", "time"]).selectExpr(
        *deduped_changes.columns, "timestamp_micros(-mark) AS valid_to"
    )


def enrich_as_of(df: DataFrame, history: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``change_id``, ``is_listed``, ``title`` and ``genres`` from the entry valid at each row's timestamp."""
    versions = history.withColumn("time", F.expr(VALID_FROM_MICROS_SQL)).drop(
        "valid_from", "valid_to"
    )
    with_time = df.withColumn("time", F.unix_micros(timestamp_col))
    with_asof_time = materialize(
        lookup(
            with_time,
            find_asof_timestamps(with_time, versions, "item_id"),
            ["item_id", "time"],
        ),
        "marked",
    )
    joined = lookup(
        with_asof_time, versions.withColumnRenamed("time", "mark"), ["item_id", "mark"]
    )
    return joined.selectExpr(
        *df.columns, "change_id", "is_listed IS TRUE AS is_listed", "title", "genres"
    )
