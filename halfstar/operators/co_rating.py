"""Co-rating statistics for movie pairs, computed as a blocked sparse matrix product instead of a self-join on user.

Movies are hash-partitioned into *bands* that fit in a task, and each band's entries are packed into lists and written
once. A task holds one band in memory and streams a *share* (a bounded subset of the bands), one packed list at a time.
It accumulates the products in *blocks* of a few movies and emits only the required totals. Longer user histories
therefore add blocks, but no extra shuffle or disk usage. The trade-off is that every band is read once per band.

A movie with very many users or products is sharded across bands, and its partial totals are summed afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators import block_product
from halfstar.operators.joins import lookup, prefilter_by_keys
from halfstar.operators.tiles import tiled_join
from halfstar.session import session_defaults
from halfstar.sources.scratch import materialize

# Pickle the helper module by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(block_product)

PRODUCT_SCHEMA = (
    "item_a bigint, item_b bigint, n_common bigint, dot double, is_partial boolean"
)
LIST_SCHEMA = (
    "task int, item_id array<bigint>, asks boolean, is_partial boolean, packed binary"
)
# Without this setting, Spark collapses a union of single-partition DataFrames into one partition.
KEEP_PARTITIONS_APART = {"spark.sql.unionOutputPartitioning": "false"}


@dataclass(frozen=True)
class BlockingConfig:
    """Work unit sizes for the blocked product. They affect performance only, never the results.

    :param entries_per_task: the size of a band.
    :param min_users_per_shard: prevents a few extremely active users from causing every movie to be sharded.
    :param entries_per_share: the approximate number of entries that one task reads from other bands.
    """

    entries_per_task: int = 2_000_000
    products_per_block: int = 1 << 17
    products_per_shard: int = 200_000_000
    min_users_per_shard: int = 16
    max_users_per_shard: int = 500_000
    entries_per_list: int = 2_000_000
    entries_per_share: int = 32_000_000


def compute_co_rating_products(
    entries: DataFrame, min_common: int, config: BlockingConfig = BlockingConfig()
) -> DataFrame:
    """Return ``n_common`` and the ``dot`` product for pairs ``item_a < item_b`` with at least ``min_common`` users."""
    products = multiply_in_blocks(entries, block_product.every_pair, min_common, config)
    return (
        products.where("NOT is_partial")
        .drop("is_partial")
        .union(aggregate_shards(products, min_common))
    )


def multiply_in_blocks(
    entries: DataFrame,
    kernel: Callable[[block_product.Matrix, int], Iterator[pa.Table]],
    min_common: int,
    config: BlockingConfig = BlockingConfig(),
    *,
    schema: str = PRODUCT_SCHEMA,
    askers: DataFrame | None = None,
    min_length: float | None = None,
) -> DataFrame:
    """Run a kernel from :mod:`halfstar.operators.block_product` in every task and materialize the result.

    There is one task per band and share, so the kernel's output for a movie may be split across several tasks.

    :param entries: one row per ``user_id`` and ``item_id``, with ``x`` and other value columns. Scanned three times.
    :param askers: distinct ``user_id`` and ``item_id`` query pairs: extra users for the movie's task to look up.
    :param min_length: if set, L2-normalize each movie's ``x`` and keep the original as the next value column. Movies
        whose norm does not exceed this threshold, or that have fewer than ``min_common`` users, are dropped.
    """
    entries = entries.dropna(subset=["user_id", "item_id"])
    size_stats = (
        entries.groupBy("user_id")
        .count()
        .selectExpr("sum(count)", "sum(pow(count, 2)) / sum(count)")
    )
    n_entries, products_per_entry = (size or 1 for size in size_stats.first())
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_shares = math.ceil(n_entries / config.entries_per_share)
    bands_per_share = math.ceil(
        max(n_cores, 2, n_entries / config.entries_per_task) / n_shares
    )
    n_bands = n_shares * bands_per_share
    value_columns = ["x", *entries.drop("user_id", "item_id", "x").columns]
    all_entries = (
        entries
        if askers is None
        else entries.unionByName(askers, allowMissingColumns=True)
    )

    users_per_shard = max(
        config.products_per_shard // products_per_entry, config.min_users_per_shard
    )
    n_shards = F.ceil(
        F.count("*") / min(users_per_shard, config.max_users_per_shard)
    ).alias("n_shards")
    norm_sql = (
        "double(NULL)"
        if min_length is None
        else f"IF(count(x) >= {min_common}, sqrt(sum(x * x)), 0D)"
    )
    large_movies = all_entries.groupBy("item_id").agg(
        F.count("*").alias("n"), n_shards, F.expr(f"{norm_sql} AS length")
    )
    large_movies = materialize(large_movies.where("n_shards > 1"), "large-movies")
    # Keep all shards of a movie in the same share, so that a task that reads one of them reads them all.
    shard_sql = "coalesce(pmod(xxhash64(user_id), n_shards), 0)"
    band_sql = f"(pmod(xxhash64(item_id), {bands_per_share}) + {shard_sql}) % {bands_per_share}"
    task_id = F.expr(
        f"int(pmod(hash(item_id), {n_shares}) * {bands_per_share} + {band_sql})"
    )
    assigned = lookup(
        all_entries, large_movies.drop("n"), "item_id", counts=large_movies
    )
    assigned = assigned.withColumns(
        {"task": task_id, "is_partial": F.isnotnull("n_shards")}
    ).drop("n_shards")
    list_schema, result_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (LIST_SCHEMA, schema)
    )
    entries_per_list = config.entries_per_list
    products_per_block = config.products_per_block

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            table = pa.Table.from_batches(input_batches)
            if min_length is not None:
                table = block_product.with_lengths(table, min_common, min_length)
            for row in block_product.pack_lists(table, value_columns, entries_per_list):
                yield pa.RecordBatch.from_pylist([row], list_schema)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        band_cache = {}
        for (band_id, is_own), group in groupby(rows, itemgetter("task", "is_own")):
            packed = map(itemgetter("is_partial", "packed"), group)
            if is_own:
                if band_id in band_cache:
                    raise RuntimeError("a task must read its own band first")
                band_cache = {band_id: list(packed)}
            elif band_cache.setdefault(band_id, []):
                yield from conform_to_schema(
                    kernel(
                        block_product.Matrix(
                            band_cache[band_id], packed, products_per_block
                        ),
                        min_common,
                    )
                )

    def conform_to_schema(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for totals in filter(len, tables):
            conformed = pa.concat_tables(
                [result_schema.empty_table(), totals], promote_options="permissive"
            )
            yield from conformed.to_batches()

    lists = materialize(
        assigned.repartitionById(n_bands, "task").mapInArrow(
            pack_partition, LIST_SCHEMA
        ),
        "bands",
    )
    products = []
    for first_band in range(0, n_bands, bands_per_share):
        share = lists.where(
            F.col("task").between(first_band, first_band + bands_per_share - 1)
        )
        products.append(
            _histories_per_task(lists, share, n_bands)
            .drop("item_id")
            .mapInArrow(multiply_partition, schema)
        )
    with session_defaults(entries.sparkSession, KEEP_PARTITIONS_APART):
        return materialize(reduce(DataFrame.union, products), "co-ratings")


def aggregate_shards(products: DataFrame, min_common: int) -> DataFrame:
    """Sum the partial totals of sharded movies, keeping pairs with at least ``min_common`` common users."""
    pairs = products.where("is_partial").groupBy("item_a", "item_b")
    return pairs.agg(*(F.sum(name).alias(name) for name in ("n_common", "dot"))).where(
        f"n_common >= {min_common}"
    )


def _histories_per_task(lists: DataFrame, share: DataFrame, n_bands: int) -> DataFrame:
    """Build one partition per band that reads the band's own lists and then the share's, without a shuffle."""
    own_lists = lists.select(
        "task", "is_partial", "packed", F.lit(True).alias("is_own")
    )
    share_lists = share.where("NOT asks").select(
        "item_id", "is_partial", "packed", F.lit(False).alias("is_own")
    )

    def build_partition(band_id: int) -> DataFrame:
        combined = own_lists.where(f"task = {band_id}").unionByName(
            share_lists, allowMissingColumns=True
        )
        return combined.withColumn("task", F.lit(band_id)).coalesce(1)

    return reduce(DataFrame.union, map(build_partition, range(n_bands)))


def join_movie_attributes(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Join a per-movie table on ``item_a`` and ``item_b``, suffixing its columns with ``_a`` and ``_b``."""
    joined = pairs
    for side in "ab":
        renamed = movies.toDF(
            *(f"{column.removesuffix('_id')}_{side}" for column in movies.columns)
        )
        joined = lookup(joined, renamed, f"item_{side}", keys_from=pairs)
    return joined


def find_common_members(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Intersect the given pairs of sets, returning one row per common member with the columns of all three inputs.

    Each pair scans its smaller set and probes the larger one, so a huge set is only scanned if paired with a larger.
    Sets that appear in no pair are filtered out before the shuffle.

    :param pairs: distinct ``left_id`` and ``right_id``, with ``left_size`` and ``right_size``.
    :param left: distinct ``left_id`` and ``member``.
    :param right: distinct ``right_id`` and ``member``.
    """

    def intersect(
        smaller: DataFrame,
        smaller_key: str,
        larger: DataFrame,
        larger_key: str,
        condition: str,
    ) -> DataFrame:
        selected_pairs = pairs.where(condition)
        members = tiled_join(
            selected_pairs,
            prefilter_by_keys(smaller, selected_pairs.select(smaller_key)),
            [smaller_key],
        )
        return lookup(
            members,
            prefilter_by_keys(larger, selected_pairs.select(larger_key)),
            [larger_key, "member"],
            "inner",
        )

    left_matches = intersect(
        left, "left_id", right, "right_id", "left_size <= right_size"
    )
    return left_matches.unionByName(
        intersect(right, "right_id", left, "left_id", "left_size > right_size")
    )
