"""Stateful operations that can't be expressed as aggregations: deduplication and retraction of earlier results.

State per key is bounded, regardless of its row count. Rows are partially deduplicated before the shuffle.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_ITEM_KEYS = ("user_id", "item_id")
RECENCY_COLUMNS = ("is_dated", "ts", "event_id")
# Spark calls Python once per state key, which costs far more than processing a user-item pair, so pairs are bucketed.
STATE_BUCKETS = 1 << 14


def compute_rating_changes(
    events: DataFrame, n_buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit ``item_id`` with the ``before`` and ``after`` ratings whenever a batch changes a user's latest event for it.

    The latest event has the greatest ``ts``, with nulls sorting lowest and ties broken by the higher ``event_id``. A
    null rating retracts the previous rating. Duplicate and stale events are ignored.

    :param n_buckets: number of state buckets that user-item pairs are hashed into. A batch rewrites every bucket it
        updates. This must not change for the lifetime of a checkpoint.
    """
    sortable_events = events.selectExpr(
        *USER_ITEM_KEYS,
        "ts IS NOT NULL AS is_dated",
        "coalesce(ts, 0) AS ts",
        "event_id",
        "rating",
    )
    sort_order = [(column, "descending") for column in RECENCY_COLUMNS]
    # Use two JSON columns: Spark converts each column to pandas once per bucket, and ids with nulls become doubles.
    pair_json, event_json = (
        F.to_json(F.struct(*names), {"ignoreNullFields": "true"})
        for names in (USER_ITEM_KEYS, (*RECENCY_COLUMNS, "rating"))
    )
    return (
        _deduplicate_within_arrow_batches(sortable_events, USER_ITEM_KEYS, sort_order)
        .select(pair_json.alias("pair"), event_json.alias("event"))
        .withColumn("bucket", F.pmod(F.xxhash64("pair"), F.lit(n_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_rating_state,
            outputStructType="item_id bigint, before double, after double",
            stateStructType="standing string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping one row per key from the first batch that contains it. Keys never expire."""
    return _deduplicate_within_arrow_batches(df, keys).dropDuplicates(list(keys))


def _deduplicate_within_arrow_batches(
    df: DataFrame, keys: Sequence[str], sort_order: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, so that a hot key doesn't overload one task after the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_order) if sort_order else batch
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("place", "min")])
            yield sorted_batch.take(first_indices["place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _update_rating_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    get_recency = itemgetter(*RECENCY_COLUMNS)
    previous_ratings = {}
    latest_events = json.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        for pair, event in zip(
            frame["pair"].tolist(), map(json.loads, frame["event"].tolist())
        ):
            existing = latest_events.get(pair)
            if existing is None or get_recency(event) > tuple(existing[:3]):
                previous_ratings.setdefault(pair, existing[3] if existing else None)
                latest_events[pair] = (*get_recency(event), event.get("rating"))
    if previous_ratings:
        state.update((json.dumps(latest_events, separators=(",", ":")),))
        changes = {
            "item_id": np.array(
                [json.loads(pair).get("item_id") for pair in previous_ratings],
                dtype=object,
            ),
            "before": np.array(list(previous_ratings.values()), dtype=float),
            "after": np.array(
                [latest_events[pair][3] for pair in previous_ratings], dtype=float
            ),
        }
        yield pd.DataFrame(changes)
