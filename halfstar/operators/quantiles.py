"""Compute exact order statistics and quantiles without sorting or shuffling the values.

Spark's exact ``percentile`` holds every distinct value in a single buffer. Here, each pass builds a histogram of a
few thousand buckets over a value range, and the next pass refines only the bucket containing the target rank. Ratings
need one pass, timestamps about three, and 64-bit integers at most six.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)
BUCKET_BITS = 12
# With this many values in the pending ranges, at least two more passes follow, so materializing them is worthwhile.
COPY_CANDIDATES_FROM = 1 << 20


class ValueRange(NamedTuple):
    """An inclusive range ``[low, high]`` within a group, with ``size`` values inside it and ``n_below`` below it."""

    group: int
    low: float
    high: float
    n_below: int = 0
    size: int = 0


def compute_order_statistics(
    values: DataFrame,
    bounds: Mapping[int, tuple[float, float]],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[int, tuple[int, dict[int, float]]]:
    """Return the value count and the value at each requested rank for every non-empty group.

    :param values: an integer ``group`` and a finite bigint or double ``value``. The number of groups should be small.
    :param bounds: lower and upper bounds on the values of each group.
    :param get_ranks: maps a group's value count to the requested 1-based ranks.
    """
    pending: dict[ValueRange, list[int] | None] = {
        ValueRange(group, *limits): None for group, limits in bounds.items()
    }
    results: dict[int, tuple[int, dict[int, float]]] = {}
    while pending:
        if sum(value_range.size for value_range in pending) >= COPY_CANDIDATES_FROM:
            values = materialize(
                values.filter(" OR ".join(map(_contains_sql, pending))), "candidates"
            )
        next_pending = defaultdict(list)
        for value_range, buckets in _compute_histograms(values, list(pending)).items():
            ranks = pending[value_range]
            if ranks is None:
                size = sum(bucket.size for bucket in buckets)
                results[value_range.group], ranks = (size, {}), get_ranks(size)
            for rank in ranks:
                bucket = next(
                    bucket for bucket in buckets if rank <= bucket.n_below + bucket.size
                )
                if bucket.low == bucket.high or rank == bucket.n_below + 1:
                    results[bucket.group][1][rank] = bucket.low
                elif rank == bucket.n_below + bucket.size:
                    results[bucket.group][1][rank] = bucket.high
                else:
                    next_pending[bucket].append(rank)
        pending = next_pending
    return results


def compute_exact_quantiles(
    values: DataFrame,
    bounds: Mapping[int, tuple[float, float]],
    probabilities: Sequence[float] = QUARTILES,
) -> dict[int, list[float]]:
    """Return linearly interpolated quantiles for every non-empty group. See :func:`compute_order_statistics`."""

    def get_adjacent_ranks(size: int, probability: float) -> tuple[int, int, float]:
        position = 1 + (size - 1) * probability
        return math.floor(position), math.ceil(position), position % 1

    def interpolate(
        size: int, value_by_rank: dict[int, float], probability: float
    ) -> float:
        lower_rank, upper_rank, weight = get_adjacent_ranks(size, probability)
        return value_by_rank[lower_rank] + weight * (
            value_by_rank[upper_rank] - value_by_rank[lower_rank]
        )

    order_stats = compute_order_statistics(
        values,
        bounds,
        lambda size: {
            rank for p in probabilities for rank in get_adjacent_ranks(size, p)[:2]
        },
    )
    return {
        group: [interpolate(*stats, p) for p in probabilities]
        for group, stats in order_stats.items()
    }


def _compute_histograms(
    values: DataFrame, ranges: list[ValueRange]
) -> dict[ValueRange, list[ValueRange]]:
    """Return each range's non-empty buckets, ascending and narrowed to their min and max. Ranges must not overlap."""
    bucket_sql = (
        _integer_bucket_sql
        if dict(values.dtypes)["value"] == "bigint"
        else _double_bucket_sql
    )
    range_cases = " ".join(
        f"WHEN {_contains_sql(value_range)} THEN {index}"
        for index, value_range in enumerate(ranges)
    )
    bucket_cases = " ".join(
        f"WHEN {index} THEN {bucket_sql(value_range)}"
        for index, value_range in enumerate(ranges)
    )
    counts = (
        values.selectExpr("value", f"CASE {range_cases} END AS range")
        .filter("range IS NOT NULL")
        .groupBy("range", F.expr(f"CASE range {bucket_cases} END AS bucket"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms: dict[ValueRange, list[ValueRange]] = defaultdict(list)
    for index, _, low, high, size in sorted(counts.collect()):
        value_range, buckets = ranges[index], histograms[ranges[index]]
        n_below = (
            buckets[-1].n_below + buckets[-1].size if buckets else value_range.n_below
        )
        buckets.append(ValueRange(value_range.group, low, high, n_below, size))
    return histograms


def _contains_sql(searched: ValueRange) -> str:
    low, high = (
        f"{limit}L" if isinstance(limit, int) else f"{limit!r}D"
        for limit in (searched.low, searched.high)
    )
    return f"(`group` = {searched.group} AND value >= {low} AND value <= {high})"


def _integer_bucket_sql(searched: ValueRange) -> str:
    return f"shiftright(value, {max(0, (searched.high - searched.low).bit_length() - BUCKET_BITS)})"


def _double_bucket_sql(searched: ValueRange) -> str:
    n_buckets = 1 << BUCKET_BITS
    return f"rint(value / {max(searched.high / n_buckets - searched.low / n_buckets, math.ulp(0.0))!r}D)"
