"""Cache and partition ratings once so that iterative fitting can join against them without reshuffling them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import fits_broadcast, salt_expr, compute_salts_per_key
from halfstar.operators.user_blocks import block_id_expr, choose_block_count
from halfstar.session import session_defaults

# Allow a join on (block, key) to reuse a partitioning by block alone.
CO_PARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class PartitionedRatings:
    """Valid ratings, cached and partitioned by ``block``. Each user maps to one block, except for salted hot users.

    :param routes: routing table mapping each ``item_id`` to every ``block`` that contains a rating for it.
    :param n_salts: number of blocks a ``user_id`` is salted across, or None if there are no hot users.
    """

    rows: DataFrame
    routes: DataFrame
    n_partitions: int
    n_salts: Column | None

    def with_table(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join the ratings to a lookup table unique on ``user_id`` or ``item_id``, without shuffling the ratings."""
        if fits_broadcast(lookup_df):
            return self.rows.join(F.broadcast(lookup_df), key)
        if key == "item_id":
            routed_df = self.routes.join(lookup_df, key)
        else:
            salts = F.sequence(
                F.lit(0), F.lit(0) if self.n_salts is None else self.n_salts - 1
            )
            routed_df = lookup_df.withColumn("block", F.explode(salts))
            routed_df = routed_df.withColumn(
                "block", block_id_expr(F.col("block"), self.n_partitions)
            )
        routed_df = routed_df.repartitionById(self.n_partitions, "block")
        return self.rows.join(routed_df.hint("shuffle_hash"), ["block", key])

    def totals(self, joined_df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Aggregate the :meth:`with_table` result by key, shuffling only partial sums for movies and hot users."""
        if key == "item_id":
            return joined_df.groupBy(key).agg(*aggregates)
        if self.n_salts is None:
            return joined_df.groupBy("block", key).agg(*aggregates).drop("block")
        unsalted_totals = (
            joined_df.filter(self.n_salts == 1)
            .groupBy("block", key)
            .agg(*aggregates)
            .drop("block")
        )
        return unsalted_totals.union(
            joined_df.filter(self.n_salts > 1).groupBy(key).agg(*aggregates)
        )


@contextmanager
def laid_out(ratings: DataFrame) -> Iterator[PartitionedRatings]:
    """Repartition and cache the ratings for the duration of the context. Lost partitions are recomputed."""
    spark = ratings.sparkSession
    ratings = ratings.filter(is_in_rating_range())
    n_partitions = choose_block_count(ratings)
    n_salts = compute_salts_per_key(ratings, ["user_id"])
    block = block_id_expr(
        F.lit(0) if n_salts is None else salt_expr(n_salts), n_partitions
    ).alias("block")
    cached_df = (
        ratings.select("user_id", "item_id", "rating", block)
        .repartitionById(n_partitions, "block")
        .persist()
    )
    routes = (
        cached_df.select("item_id", "block")
        .distinct()
        .repartition(n_partitions, "item_id")
        .persist()
    )
    try:
        # Populate the cache first; the planner ignores its partitioning until then.
        cached_df.count()
        with session_defaults(spark, CO_PARTITIONED_JOIN_CONF):
            yield PartitionedRatings(cached_df, routes, n_partitions, n_salts)
    finally:
        routes.unpersist()
        cached_df.unpersist()
