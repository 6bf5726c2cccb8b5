"""Upsert changes into stored tables that have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import (
    get_max_bitmap_words,
    fits_broadcast,
    null_safe_join,
    split_by_bitmap,
)
from halfstar.operators.ranking import greatest_per_key
from halfstar.sources.store import Table


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge the changes into a new table version, keeping the greatest row per key by ``order`` (nulls lowest).

    The merge is idempotent and tolerates late-arriving changes. A failed write leaves the table unchanged.
    """
    if not table.newest():
        return table.write(greatest_per_key(changes, keys, order))
    existing_df, changed_keys = table.read(), changes.select(*keys)
    # Rows unaffected by this batch pass through without a shuffle.
    if fits_broadcast(changed_keys):
        changed_keys = F.broadcast(changed_keys)
        matched_df, unchanged_df = (
            null_safe_join(existing_df, changed_keys, keys, how)
            for how in ("semi", "anti")
        )
    elif n_words := get_max_bitmap_words(changes.sparkSession):
        matched_df, unchanged_df = split_by_bitmap(existing_df, changed_keys, n_words)
    else:
        return table.write(
            greatest_per_key(existing_df.unionByName(changes), keys, order)
        )
    return table.write(
        unchanged_df.unionByName(
            greatest_per_key(matched_df.unionByName(changes), keys, order)
        )
    )


def split_into_batches(
    changes: DataFrame, column: str, n_deliveries: int
) -> list[DataFrame]:
    """Split the changes into batches by consecutive ranges of an integer column, which must not contain nulls."""
    low, high = changes.agg(F.min(column), F.max(column)).first()
    if low is None:
        return [changes]
    width = (high - low) // n_deliveries + 1
    ranges = [
        (start, min(start + width - 1, high)) for start in range(low, high + 1, width)
    ]
    return [
        changes.filter(f"{column} >= {start}L AND {column} <= {end}L")
        for start, end in ranges
    ]
