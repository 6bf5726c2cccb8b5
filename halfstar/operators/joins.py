"""Skew-aware joins and repartitioning that keep a hot key from overloading a single task."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

log = logging.getLogger(__name__)

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
PROBE_FRACTION = 0.02
# Any key beyond this limit holds under 0.1% of the rows, a skew that adaptive query execution handles on its own.
MAX_HOT_KEYS = 1000

# Lookup tables larger than this multiple of the broadcast threshold are candidates for pruning.
VAST = 100

SALT = "_salt"

# About a million ratings in Parquet. Size estimates tend to be too high, so the bucket count is also capped.
BYTES_PER_BUCKET = 8 << 20
MAX_BUCKETS_PER_PARTITION = 32

# Each bitmap word is stored as an 8-byte index and a 64-bit mask.
BYTES_PER_WORD = 16

# Maximum error of the cutoff between popular and rare keys, as a fraction of the table's rows.
RANK_ERROR = 1e-4


def fits_broadcast(table: DataFrame, n_pieces: int = 1) -> bool:
    """Whether the table's size, as the planner knows it, is within ``spark.sql.autoBroadcastJoinThreshold``.

    :param n_pieces: ask this of one of so many equal pieces of the table.
    """
    return (
        estimate_size_bytes(table)
        <= get_broadcast_threshold(table.sparkSession) * n_pieces
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate, which is measured for files and too high for most derived tables."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize a derived table unless it is known to be small. Size estimates for aggregates are unreliable."""
    return table if fits_broadcast(table) else materialize(table, "lookup-table")


def lookup(
    rows: DataFrame,
    tables: DataFrame | Sequence[DataFrame],
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_null: bool = False,
    keys_from: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to one or more lookup tables with few rows per key; ``how`` is left, inner, semi or anti.

    Tables within the broadcast threshold are broadcast. For larger ones, ``rows`` is shuffled once regardless of the
    number of tables. Rows with a hot key are then salted across all partitions, and the matching lookup rows are
    replicated for each salt.

    :param match_null: whether to compare join keys with null-safe equality.
    :param keys_from: a DataFrame that all keys of ``rows`` come from, used instead if it is cheaper to compute.
    :param counts: the row count ``n`` per key, if known. Avoids sampling the rows, which is not possible on a
        stream. Counts from earlier, similar data are sufficient.
    """
    tables = [tables] if isinstance(tables, DataFrame) else tables
    keys = [on] if isinstance(on, str) else list(on)
    for table in tables if counts is None else [*tables, counts.select(*keys, "n")]:
        _require_same_types(rows, table, keys)

    broadcast_flags = [fits_broadcast(table) for table in tables]
    keys_from = rows if keys_from is None else keys_from
    n_salts = (
        None if all(broadcast_flags) else compute_salts_per_key(keys_from, keys, counts)
    )
    salt_col = _get_unique_salt_name(rows, *tables)
    if n_salts is not None:
        rows = rows.withColumn(salt_col, salt_expr(n_salts))

    for table, can_broadcast in zip(tables, broadcast_flags):
        table = (
            F.broadcast(table)
            if can_broadcast
            else _prepare_for_shuffle(
                prune_lookup_table(keys_from, table, keys), n_salts, salt_col
            )
        )
        rows = _join(
            rows,
            table,
            [*keys, salt_col] if salt_col in table.columns else keys,
            how,
            match_null,
        )
    return rows if n_salts is None else rows.drop(salt_col)


def lookup_with_partial_broadcast(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    *,
    match_null: bool = False,
    probe: bool = False,
) -> DataFrame:
    """Run a left :func:`lookup` on a materialized table with one row per key, shuffling only rows with rare keys.

    If the table is too large to broadcast in full, its most frequent keys are still broadcast.

    :param weight: the non-null column of ``table`` with each key's approximate row count. Excluded from the result.
    :param repartition_fn: repartitions the rows, and may add columns. The result keeps that partitioning. The broadcast
        join runs afterwards, so only rows with rare keys carry the table's columns through the shuffle.
    :param probe: sample ``rows`` to detect hot keys; use this when the weights were computed from other data.
    """

    def shuffle_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        counts = None if probe else lookup_df.select(*keys, F.col(weight).alias("n"))
        return lookup(
            df,
            lookup_df.drop(weight),
            keys,
            match_null=match_null,
            keys_from=rows,
            counts=counts,
        )

    if fits_broadcast(table):
        return lookup(
            repartition_fn(rows), table.drop(weight), keys, match_null=match_null
        )
    broadcast_fraction = (
        get_broadcast_threshold(table.sparkSession) / max(estimate_size_bytes(table), 1)
        - RANK_ERROR
    )
    cutoffs = (
        table.approxQuantile(weight, [1 - broadcast_fraction], RANK_ERROR)
        if broadcast_fraction > 0
        else []
    )
    if not cutoffs:
        return repartition_fn(shuffle_join(rows, table))

    popular_aliases = {
        name: f"_popular_{name}" for name in table.drop(*keys, weight).columns
    }
    popular_table = (
        table.filter(F.col(weight) > cutoffs[0])
        .drop(weight)
        .withColumnsRenamed(popular_aliases)
    )
    popular_keys = F.broadcast(popular_table.select(*keys))
    popular_rows, rare_rows = (
        _join(rows, popular_keys, keys, how, match_null) for how in ("semi", "anti")
    )
    rare_rows = shuffle_join(rare_rows, table.filter(F.col(weight) <= cutoffs[0]))
    repartitioned_df = repartition_fn(
        rare_rows.unionByName(popular_rows, allowMissingColumns=True)
    )
    joined_df = _join(
        repartitioned_df, F.broadcast(popular_table), keys, "left", match_null
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in popular_aliases.items()}
    )
    return filled_df.drop(*popular_aliases.values())


def prune_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a very large table to the keys of a small input, such as a micro-batch, to avoid shuffling all of it."""
    keys_df = rows.select(*keys)
    if (
        rows.isStreaming
        or fits_broadcast(table, n_pieces=VAST)
        or not fits_broadcast(keys_df)
    ):
        return table
    return null_safe_join(table, F.broadcast(keys_df.distinct()), keys, "semi")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` before a shuffle. All matches are kept; false positives may be too."""
    n_words = get_max_bitmap_words(rows.sparkSession)
    return (
        split_by_bitmap(rows, keys_df, n_words)[0]
        if n_words and not fits_broadcast(rows)
        else rows
    )


def get_max_bitmap_words(spark: SparkSession) -> int:
    """Return the number of words in the largest bitmap that can be broadcast."""
    return max(get_broadcast_threshold(spark) // BYTES_PER_WORD, 0)


def split_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a key in ``keys_df`` and those that definitely do not.

    Each key sets one bit in a fixed-size bitmap, like a single-hash Bloom filter. Hash collisions only add false
    positives to the first DataFrame.
    """
    # Cast to a common type, because equal numbers of different types hash differently.
    common_schema = rows.select(*keys_df.columns).union(keys_df).schema
    key_hash = F.xxhash64(
        *(F.col(key.name).cast(key.dataType) for key in common_schema)
    )
    bit_position = {
        "_word": F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    bitmap_df = (
        keys_df.withColumns(bit_position)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _mask"))
    )
    joined_df = rows.withColumns(bit_position).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_set = F.expr("getbit(coalesce(_mask, 0L), _bit) = 1")
    return joined_df.filter(is_set).select(*rows.columns), joined_df.filter(
        ~is_set
    ).select(*rows.columns)


def choose_bucket_count(rows: DataFrame, key: str) -> int | None:
    """Return the number of buckets to use for ``key``, or None if the data is skewed or too small to benefit."""
    return (
        None
        if fits_broadcast(rows) or compute_salts_per_key(rows, [key]) is not None
        else _choose_partition_count(rows)
    )


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a large DataFrame by ``key``, unless it has a hot key.

    Use this before a high-cardinality aggregation on ``key`` and other columns, which then needs no shuffle. Raw rows
    are smaller than partial aggregates and compress better when co-located.
    """
    n_partitions = choose_bucket_count(rows, key)
    return rows.repartition(n_partitions, key) if n_partitions else rows


def _choose_partition_count(rows: DataFrame) -> int:
    """Return one partition per core, or more if the partitions would be too large."""
    spark = rows.sparkSession
    size_based_count = min(
        estimate_size_bytes(rows) // BYTES_PER_BUCKET,
        MAX_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    return max(spark.sparkContext.defaultParallelism, size_based_count)


def repartition_with_salting(
    rows: DataFrame, key: str, keys_from: DataFrame
) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them across partitions.

    Use this before an aggregation with many sums and few rows per key. Without it, map-side aggregation combines
    few rows and shuffles a wide partial aggregate for almost every narrow input row.
    """
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), _choose_partition_count(keys_from)
    )
    n_salts = compute_salts_per_key(keys_from, [key])
    if n_salts is None:
        return rows.repartition(n_partitions, key)
    salt_col = _get_unique_salt_name(rows)
    return (
        rows.withColumn(salt_col, salt_expr(n_salts))
        .repartition(n_partitions, key, salt_col)
        .drop(salt_col)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's key columns."""
    return _join(left, right, keys, how, match_null=True)


def _get_unique_salt_name(*tables: DataFrame) -> str:
    """Return a salt column name that does not collide with any column of the given tables."""
    name = SALT
    existing_columns = {column.lower() for table in tables for column in table.columns}
    while name in existing_columns:
        name += "_"
    return name


def _prepare_for_shuffle(
    table: DataFrame, n_salts: Column | None, salt_col: str
) -> DataFrame:
    """Replicate the table's rows per salt. For small partitions, hint a hash join to avoid sorting the other side."""
    can_hash_join = fits_broadcast(
        table, n_pieces=get_shuffle_partitions(table.sparkSession)
    )
    if n_salts is not None:
        table = table.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return table.hint("shuffle_hash") if can_hash_join else table


def salt_expr(n_salts: Column) -> Column:
    # Unlike a random number, the input partition ID is stable across task retries.
    # Unlike a row hash, it also spreads out duplicate rows.
    return F.spark_partition_id() % n_salts


def compute_salts_per_key(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> Column | None:
    """Return a column with each key's salt count, or None if no key exceeds half an average shuffle partition."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys).alias("hash")
    if counts is None:
        totals = (
            rows.select(key_hash)
            .sample(PROBE_FRACTION, seed=0)
            .rollup("hash")
            .agg(F.count("*").alias("n"))
        )
    else:
        totals = counts.select(key_hash, "n").union(
            counts.agg(F.lit(None), F.coalesce(F.sum("n"), F.lit(0)))
        )
    hot_hashes = _find_hot_key_hashes(
        _KeyCounts(totals.semanticHash(), totals), n_partitions
    )
    return (
        F.when(F.xxhash64(*keys).isin(hot_hashes), n_partitions).otherwise(1)
        if hot_hashes
        else None
    )


@dataclass(frozen=True)
class _KeyCounts:
    """Row count ``n`` per key ``hash``, with the grand total under a null hash. Compared by query plan hash."""

    plan_hash: int
    table: DataFrame = field(compare=False)


# Cached because fitting joins the same rows repeatedly. A stale entry only affects performance, not correctness.
@lru_cache(maxsize=256)
def _find_hot_key_hashes(totals: _KeyCounts, n_partitions: int) -> list[int]:
    counts = dict(
        totals.table.orderBy(F.desc("n"), "hash").limit(MAX_HOT_KEYS + 1).collect()
    )
    avg_partition_rows = counts.pop(None, 0) / n_partitions
    hot_hashes = [
        key_hash for key_hash, count in counts.items() if 2 * count > avg_partition_rows
    ]
    log.debug("found %d hot keys", len(hot_hashes))
    return hot_hashes


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, match_null: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if match_null else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ: equal values would hash differently, so hot keys would not line up."""
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise TypeError(
                f"key {key} is {left_type} in the rows but {right_type} in the table"
            )
