"""Jobs that apply change feeds to the stored ratings and catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.operators.catalog import catalog_history, enrich_as_of
from halfstar.operators.revisions import (
    LATEST_ENTRY,
    LATEST_RATING,
    catalog_to_changes,
    ratings_to_events,
    is_valid_event,
)
from halfstar.operators.upsert import split_into_batches, upsert
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import (
    CATALOG_COLUMNS,
    RATING_COLUMNS,
    read_table,
    read_tables,
)

N_DELIVERIES = 3


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Merge rating inserts, updates and deletes into the stored table, and return the current ratings.

    The table is seeded from the rating history if it does not exist. The latest ``ts`` wins, so late and duplicate
    events are safe to apply. Rows that are neither a valid rating nor a delete go to ``rejected_ratings``.
    """
    store = Store(spark, output_dir)
    table = store.table("current_ratings")
    history_df = ratings_to_events(read_table(spark, data_dir, "ratings"))
    feed_df = read_table(spark, data_dir, "rating_feed").select(
        *RATING_COLUMNS, "event_id"
    )

    def upsert_batches() -> None:
        if not table.newest():
            upsert(table, history_df.filter(is_valid_event()), *LATEST_RATING)
        for batch_df in split_into_batches(feed_df, "event_id", n_deliveries):
            upsert(table, batch_df.filter(is_valid_event()), *LATEST_RATING)

    run_concurrently(
        spark,
        [
            upsert_batches,
            partial(
                store.write,
                "rejected_ratings",
                history_df.union(feed_df).filter(~is_valid_event()),
            ),
        ],
    )
    return table.read().filter("rating IS NOT NULL")


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalog, and return the current movies.

    The catalog is seeded from the ``movies`` table if it does not exist. The latest change for each movie wins.
    """
    table = Store(spark, output_dir).table("current_catalog")
    if not table.newest():
        table.write(catalog_to_changes(read_table(spark, data_dir, "movies")))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "movie_changes"), "change_id", n_deliveries
    ):
        upsert(table, batch_df, *LATEST_ENTRY)
    return table.read().filter("NOT is_removal").select(*CATALOG_COLUMNS, "change_id")


def catalog_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each feed event with its movie's title and genres as of the time the event was received.

    Writes ``catalog_history``, an SCD Type 2 table with the validity period of each catalog entry.
    """
    catalog_df, changes_df, feed_df = read_tables(
        spark, data_dir, "movies", "movie_changes", "rating_feed"
    )
    history_df = Store(spark, output_dir).write(
        "catalog_history", catalog_history(catalog_df, changes_df)
    )
    return enrich_as_of(
        materialize(feed_df.distinct(), "events"), history_df, "received_at"
    ).drop("received_at")
