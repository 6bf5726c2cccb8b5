"""Forward as-of join of a stream of lookups to a stream of events, allowing arbitrarily late data on either side.

A stream-stream join would pair up all rows for a user and movie. Instead, an aggregation keeps the lookup timestamps
and one event per second for each time bucket (``span``). State per key is therefore bounded by the bucket length, and
a late row only recomputes the matches in its bucket. The event with the lowest id in each second is tracked under a
separate key with fixed-size state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import floor_div
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from halfstar.streaming.keyed_state import USER_ITEM_KEYS, deduplicate_by_key

LOOKUP_KEYS = (*USER_ITEM_KEYS, "ts")
MATCH_COLUMNS = ("event_id", "rating", "wait_seconds")
# Bucket length in multiples of max_wait. Events in a bucket's first interval are also copied to the previous bucket.
WAIT_INTERVALS_PER_BUCKET = 2


def next_events(lookups: DataFrame, events: DataFrame, max_wait: int) -> DataFrame:
    """Join each lookup (``user_id``, ``item_id``, ``ts``) to that user-item pair's next event within ``max_wait``.

    Run the result in update mode. Each row adds ``event_id``, ``rating`` and ``wait_seconds``, and is re-emitted
    whenever a batch updates its bucket. A second with multiple events also emits a tie-break row with the lowest id, as
    if it had been looked up. Use :func:`select_earliest_matches` to resolve these rows into final matches. Lookups with
    a null key or no matching event produce no row.
    """
    bucket_seconds = WAIT_INTERVALS_PER_BUCKET * max(max_wait, 1)
    ts = F.col("ts")
    events = events.select(*LOOKUP_KEYS, "event_id", "rating").dropna(
        subset=LOOKUP_KEYS
    )
    event = F.struct("ts", *MATCH_COLUMNS[:2])
    buckets = F.explode(
        F.array_distinct(
            F.array(
                *(floor_div(ts - offset, bucket_seconds) for offset in (0, max_wait))
            )
        )
    )

    bucketed_lookups = lookups.dropna(subset=LOOKUP_KEYS).select(
        *LOOKUP_KEYS, floor_div(ts, bucket_seconds).alias("span")
    )
    bucketed_events = deduplicate_by_key(events, LOOKUP_KEYS).select(
        *USER_ITEM_KEYS, buckets.alias("span"), event.alias("offer")
    )
    tie_candidates = events.select(
        *USER_ITEM_KEYS, ts.alias("second"), event.alias("rival")
    )
    combined = bucketed_lookups.unionByName(
        bucketed_events, allowMissingColumns=True
    ).unionByName(tie_candidates, allowMissingColumns=True)
    state = combined.groupBy(*USER_ITEM_KEYS, "span", "second").agg(
        F.collect_set("ts").alias("asked"),
        F.sort_array(F.collect_set("offer")).alias("offers"),
        F.min("rival").alias("lowest"),
        F.max("rival.event_id").alias("highest_id"),
    )

    bucket_matches = F.transform(
        "asked",
        lambda lookup_ts: _build_match_struct(
            lookup_ts,
            _find_first_event_at_or_after(F.col("offers"), lookup_ts, bucket_seconds),
        ),
    )
    tie_break_matches = F.array(_build_match_struct(F.col("second"), F.col("lowest")))
    matches = F.when(
        F.col("lowest.event_id") < F.col("highest_id"), tie_break_matches
    ).otherwise(bucket_matches)
    return state.select(*USER_ITEM_KEYS, F.inline(matches)).filter(
        F.col("wait_seconds") <= max_wait
    )


def select_earliest_matches(matches: DataFrame) -> DataFrame:
    """Select each lookup's earliest event from all rows emitted by :func:`next_events`, breaking ties by lowest id."""
    min_matches = matches.groupBy(*LOOKUP_KEYS).agg(
        F.min(F.struct("wait_seconds", "event_id", "rating")).alias("least")
    )
    earliest = materialize(
        min_matches.selectExpr(
            *LOOKUP_KEYS, "least.*", "ts + least.wait_seconds AS second"
        ),
        "answers",
    )
    exact_matches = earliest.filter("wait_seconds = 0").select(
        *USER_ITEM_KEYS, "second", F.struct("event_id", "rating").alias("lowest")
    )
    event = F.coalesce("lowest", F.struct("event_id", "rating")).alias("event")
    resolved = lookup(earliest, exact_matches, [*USER_ITEM_KEYS, "second"]).select(
        *LOOKUP_KEYS, event, "wait_seconds"
    )
    return resolved.select(*LOOKUP_KEYS, "event.*", "wait_seconds")


def _build_match_struct(lookup_ts: Column, event: Column) -> Column:
    values = (lookup_ts, event["event_id"], event["rating"], event["ts"] - lookup_ts)
    return F.struct(
        *(value.alias(name) for name, value in zip(("ts", *MATCH_COLUMNS), values))
    )


def _find_first_event_at_or_after(
    sorted_events: Column, lookup_ts: Column, bucket_seconds: int
) -> Column:
    """Binary search a bucket's sorted events for the first at or after ``lookup_ts``. Return null if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_events, index + step - 1)["ts"] < lookup_ts, index + step
        ).otherwise(index)

    steps = F.lit(
        [
            1 << bit
            for bit in reversed(range(min((2 * bucket_seconds).bit_length(), 31)))
        ]
    )
    return F.get(sorted_events, F.aggregate(steps, F.lit(0), advance))
