"""Block-partitioned alternating updates of user and item vectors.

Ratings are partitioned into user blocks and packed once. Each iteration sends an item's vector to every block that
contains a rating for it. Each block computes its user vectors and per-item partial sums, which are then reduced in a
small number of item blocks (the ``shelf`` column). For items with few ratings in a block, the raw ratings are sent
instead, along with one copy of each corresponding user vector. User vectors are not written until fitting completes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators import block_sums
from halfstar.operators.block_sums import (
    Block,
    Rule,
    as_table,
    finish_shelf,
    hot_sums,
    item_parts,
    open_block,
    pack_block,
    user_vectors,
)
from halfstar.operators.joins import salt_expr, compute_salts_per_key
from halfstar.session import session_defaults
from halfstar.sources.scratch import materialize, materialize_and_measure

# Pickle the helper module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(block_sums)

MIN_RATINGS_PER_BLOCK = 150_000
MAX_RATINGS_PER_BLOCK = 2_000_000
# An item block holds the sums for all of its movies in memory: 220 MB for eight factors.
MAX_MOVIES_PER_SHELF = 500_000
# Without this, shuffle files from every iteration stay on disk until the driver runs garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
USER_SCHEMA = "user_id bigint, vector array<double>"


@dataclass(frozen=True)
class UserBlocks:
    """Ratings partitioned by user and cached as one ``packed`` row per ``block``.

    Only hot users span multiple blocks. The ``items_df`` passed to each method must contain the ``item_id`` and
    ``vector`` of every rated movie.

    :param routes: routing table that maps each ``item_id`` to every ``block`` containing a rating for it.
    """

    packed: DataFrame
    routes: DataFrame
    n_blocks: int
    n_shelves: int
    has_hot_users: bool

    def users(self, items_df: DataFrame, rule: Rule) -> DataFrame:
        """Compute the ``vector`` for each ``user_id`` from the given item vectors."""
        hot_vectors = self._hot_users(items_df, rule)

        def compute_user_vectors(block: Block, item_vectors: np.ndarray) -> pa.Table:
            vectors = user_vectors(block, item_vectors, rule, hot_vectors)
            return as_table(
                "user_id", block.users[~block.is_hot], vectors[~block.is_hot]
            )

        users_df = self._in_each_block(items_df, compute_user_vectors, USER_SCHEMA)
        if not hot_vectors:
            return users_df
        hot_users_table = as_table(
            "user_id", list(hot_vectors), np.array([*hot_vectors.values()])
        )
        return users_df.union(items_df.sparkSession.createDataFrame(hot_users_table))

    def refit_items(
        self,
        items_df: DataFrame,
        user_rule: Rule,
        item_rule: Rule,
        **aggregates: Column,
    ) -> tuple[DataFrame, np.ndarray, dict[str, Any]]:
        """Run one iteration: update the user vectors from the items, then the item vectors from those users.

        Returns the materialized item vectors, the sum of the user vectors, and the requested item aggregates.
        """
        hot_vectors = self._hot_users(items_df, user_rule)

        def compute_item_partials(block: Block, item_vectors: np.ndarray) -> pa.Table:
            return item_parts(
                block,
                user_vectors(block, item_vectors, user_rule, hot_vectors),
                item_rule,
            )

        updated_df = (
            self._in_each_block(
                items_df, compute_item_partials, "shelf int, packed binary"
            )
            .repartitionById(self.n_shelves, "shelf")
            .mapInArrow(
                lambda batches: finish_shelf(batches, item_rule),
                "item_id bigint, found array<double>",
            )
            .selectExpr(
                "item_id",
                "IF(item_id IS NULL, NULL, found) AS vector",
                "IF(item_id IS NULL, found, NULL) AS of_users",
            )
        )
        updated_df, metrics = materialize_and_measure(
            updated_df, "movies", of_users=F.collect_list("of_users"), **aggregates
        )
        user_vector_sum = np.sum(
            [*metrics.pop("of_users"), *hot_vectors.values()] or [[0.0]], axis=0
        )
        return (
            updated_df.filter("item_id IS NOT NULL").select("item_id", "vector"),
            user_vector_sum,
            metrics,
        )

    def _hot_users(self, items_df: DataFrame, rule: Rule) -> dict[int, np.ndarray]:
        """Compute the vectors of users salted across blocks. There are at most ``joins.MAX_HOT_KEYS`` such users."""
        if not self.has_hot_users:
            return {}
        partials_df = self._in_each_block(
            items_df, lambda *args: hot_sums(*args, rule), USER_SCHEMA
        )
        sums = (
            partials_df.select("user_id", F.posexplode("vector"))
            .groupBy("user_id", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        sums = sums.toArrow().sort_by([("user_id", "ascending"), ("pos", "ascending")])
        user_ids = sums["user_id"].unique().to_pylist()
        return dict(
            zip(
                user_ids, rule.finish(sums["sum"].to_numpy().reshape(len(user_ids), -1))
            )
        )

    def _in_each_block(
        self,
        items_df: DataFrame,
        func: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        routed_df = self.routes.join(
            items_df.select("item_id", "vector").hint("shuffle_hash"), "item_id"
        )
        cogrouped = self.packed.groupBy("block").cogroup(
            routed_df.repartitionById(self.n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda packed, vectors: func(*open_block(packed, vectors)), schema
        )


@contextmanager
def in_user_blocks(ratings: DataFrame, value: str) -> Iterator[UserBlocks]:
    """Pack ratings into user blocks, casting the ``value`` column to double, and cache them until the context exits."""
    ratings = ratings.dropna(subset=["user_id", "item_id"])
    n_blocks = choose_block_count(ratings)
    n_salts = compute_salts_per_key(ratings, ["user_id"])
    n_item_blocks = _choose_item_block_count(ratings, n_blocks)
    salt, is_hot = (
        (F.lit(0), F.lit(False))
        if n_salts is None
        else (salt_expr(n_salts), n_salts > 1)
    )
    columns = {
        "value": F.col(value).cast("double"),
        "is_hot": is_hot,
        "block": block_id_expr(salt, n_blocks),
    }
    packed_df = (
        ratings.withColumns(columns)
        .select("user_id", "item_id", *columns)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: pack_block(table, n_item_blocks),
            "block int, item_ids array<bigint>, packed binary",
        )
        .repartitionById(n_blocks, "block")
        .persist()
    )
    cached_dfs = [packed_df]
    try:
        routes_df = materialize(
            packed_df.select(F.explode("item_ids").alias("item_id"), "block"), "routes"
        )
        cached_dfs.append(
            routes_df := routes_df.repartition(n_blocks, "item_id").persist()
        )
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        routes_df.count()
        with session_defaults(ratings.sparkSession, FREE_SHUFFLES):
            yield UserBlocks(
                packed_df.drop("item_ids"),
                routes_df,
                n_blocks,
                n_item_blocks,
                n_salts is not None,
            )
    finally:
        for df in cached_dfs:
            df.unpersist()


def choose_block_count(ratings: DataFrame) -> int:
    """Choose the fewest user blocks that parallelism and task memory allow, as popular items are replicated to each."""
    n_ratings = ratings.count()
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(n_cores, n_ratings // MIN_RATINGS_PER_BLOCK),
        -(-n_ratings // MAX_RATINGS_PER_BLOCK),
    )


def _choose_item_block_count(ratings: DataFrame, n_blocks: int) -> int:
    """Choose the fewest item blocks that parallelism and task memory allow, as active users are replicated to each."""
    n_movies = ratings.agg(F.approx_count_distinct("item_id")).first()[0]
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    return max(min(n_blocks, n_cores), -(-n_movies // MAX_MOVIES_PER_SHELF))


def block_id_expr(salt_value: Column, n_blocks: int) -> Column:
    return (
        (F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)) + salt_value) % n_blocks
    ).cast("int")
