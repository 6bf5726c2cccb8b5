"""Join keys to all their prefixes in another table, using a sort-merge range join built on window functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_array
from halfstar.llm.rows import sample_by_hash
from halfstar.session import get_shuffle_partitions

# This byte never occurs in UTF-8, so all keys that start with a prefix fall in [prefix, prefix + MAX_BYTE).
MAX_BYTE = b"\xff"
OPEN, KEY, CLOSE = 1, 0, -1

# Range boundaries come from a sample of the keys. Sampling affects only the partitioning, never the result.
SAMPLES_PER_RANGE = 20
MAX_RANGES = 10_000
MAX_BOUNDARY_BYTES = 256


def match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``matches``: the ``value`` of every prefix of the row's ``key``, shortest prefix first.

    Each prefix defines an interval, and any two intervals are either nested or disjoint. The keys are sorted together
    with the intervals' open and close events, then processed by a sweep line with a stack: a running sum gives the
    stack height, and each slot holds the value last opened at that height. The key space is range-partitioned and
    swept in parallel, with each interval replicated to every range it overlaps, so a prefix may cover any fraction
    of the keys without causing skew.

    :param df: a binary UTF-8 ``key`` with few duplicates, plus any other columns. Scanned three times.
    :param prefixes: a unique binary ``key`` and a non-null ``value``.
    """
    partitioner = _RangePartitioner(df.select("key").union(prefixes.select("key")))
    end_key = F.concat("key", F.lit(MAX_BYTE))
    replicated = prefixes.withColumn(
        "range", F.explode(F.sequence(partitioner(F.col("key")), partitioner(end_key)))
    )
    endpoints = [
        F.struct(key.alias("key"), F.lit(step).alias("step"))
        for key, step in ((F.col("key"), OPEN), (end_key, CLOSE))
    ]
    events = replicated.select("range", "value", F.inline(F.array(*endpoints)))

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(running_window).cast("int")
    max_height = (
        events.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    key_events = df.withColumns(
        {"range": partitioner(F.col("key")), "step": F.lit(KEY)}
    )
    all_events = key_events.unionByName(events, allowMissingColumns=True).withColumn(
        "height", height
    )
    pushed_values = (
        F.expr(f"IF(step = {OPEN} AND height = {slot + 1}, value, NULL)")
        for slot in range(max_height)
    )
    stack = F.array(
        *(
            F.last(value, ignorenulls=True).over(running_window)
            for value in pushed_values
        )
    )
    all_events = all_events.withColumn("matches", F.slice(stack, 1, F.col("height")))
    return all_events.filter(f"step = {KEY}").select(*df.columns, "matches")


class _RangePartitioner:
    """Maps keys to range partition ids, with boundaries sampled to give partitions of roughly equal size."""

    def __init__(self, keys: DataFrame):
        n_ranges = min(4 * get_shuffle_partitions(keys.sparkSession), MAX_RANGES)
        sample = sample_by_hash(keys, "key", n_ranges * SAMPLES_PER_RANGE)
        sample = sorted(
            bytes(key)
            for (key,) in sample.select(
                F.substring("key", 1, MAX_BOUNDARY_BYTES)
            ).collect()
        )
        self.splitters = [b"", *sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]]

    def __call__(self, key: Column) -> Column:
        """Binary search for the index of the last boundary that is less than or equal to ``key``."""
        boundaries = F.expr(
            sql_array(f"X'{boundary.hex()}'" for boundary in self.splitters)
        )
        strides = F.array(
            *(
                F.lit(1 << bit)
                for bit in reversed(range(len(self.splitters).bit_length()))
            )
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride) <= key, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)
