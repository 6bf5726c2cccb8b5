"""Approximate maximum inner product search using a forest of random-projection trees.

Only the tree splits are broadcast. Vectors are shuffled to the leaves that contain them and queries to the leaves
that they probe, where the candidates are scored exactly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    lengths_to_offsets,
    list_array,
    offsets_to_segment_ids,
    value_lengths,
    with_arrow_columns,
)
from halfstar.llm.projection_trees import Forest
from halfstar.llm.rows import sample_by_hash, deduplicate_by_id, materialize_and_cleanup
from halfstar.llm.vectors import as_matrix, has_valid_embedding
from halfstar.operators.tiles import TILE_COLUMNS, assign_tiles

log = logging.getLogger(__name__)

N_NEIGHBOURS = 20
N_TREES = 16
LEAF_SIZE = 256
# Maximum number of vector components sampled to fit the splits. Every vector is still indexed.
MAX_SAMPLED_COMPONENTS = 1 << 21
# Number of queries also answered by brute force, to calibrate how many leaves are needed for the target recall.
N_PROBES = 256
TARGET_RECALL = 0.96

# Task and batch sizing. None of these affects the result.
SUBTREE_DEPTH = 6
ROWS_PER_TILE = 32_768
TREES_PER_PASS = 4
SCORES_PER_STEP = 1 << 20

HIT_TYPE = "array<struct<loss: double, vec_id: bigint>>"
HITS_SCHEMA = f"query_id bigint, hits {HIT_TYPE}"


@dataclass(frozen=True)
class ForestIndex:
    """A forest and its indexed ``entries``: ``vec_id``, ``embedding`` and ``leaves`` (one leaf per tree).

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite value, are dropped from both
    the index and the queries. Shorter vectors are zero-padded. Rows are deduplicated by id. Searching an empty index,
    or with no queries, returns no rows.
    """

    forest: Forest
    entries: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, n_trees: int = N_TREES, leaf_size: int = LEAF_SIZE
    ) -> ForestIndex:
        """Build an index with trees deep enough to average at most ``leaf_size`` vectors per leaf."""
        vectors = _get_valid_vectors(embeddings)
        n_vectors, dimension = vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        sample = _sample_vectors(vectors, MAX_SAMPLED_COMPONENTS // dimension)
        depth = (max(n_vectors - 1, 0) // leaf_size).bit_length()
        forest = Forest.grow(as_matrix(sample["embedding"], dimension), n_trees, depth)

        def find_leaves(batch: pa.Array) -> list[pa.Array]:
            leaves = forest.leaves_of(as_matrix(batch, dimension))
            return [list_array(leaves.ravel(), np.arange(len(batch) + 1) * n_trees)]

        entries = with_arrow_columns(
            vectors, find_leaves, [F.col("embedding")], "leaves array<bigint>"
        )
        return cls(forest, materialize_and_cleanup(entries, "forest-entries"))

    def search(
        self,
        queries: DataFrame,
        k: int = N_NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

        A query never matches the entry with its own ``vec_id``. Ties are broken by the smaller id. Trees are searched
        in batches, so that the shuffle never holds more than :data:`TREES_PER_PASS` copies of the vectors.
        """
        queries = _get_valid_vectors(
            queries.withColumn(
                "embedding", F.slice("embedding", 1, self.forest.dimension)
            )
        )
        # Among duplicate vectors, only the k + 1 with the smallest ids can appear in any result.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        entries = materialize_and_cleanup(
            self.entries.withColumn("copy", duplicate_rank).filter(f"copy <= {k + 1}"),
            "entries",
        )
        n_leaves = self._leaves_needed(
            entries, _sample_vectors(queries, N_PROBES), k, target_recall
        )

        plan_fn = partial(_plan_leaf_probes, self.forest, n_leaves)
        components_per_batch = self.forest.dimension * max(
            SCORES_PER_STEP // n_leaves, 1
        )
        visits_schema = "visits array<struct<subtree: bigint, leaves: array<bigint>>>"
        planned = with_arrow_columns(
            queries, plan_fn, [F.col("embedding")], visits_schema, components_per_batch
        )
        visits = materialize_and_cleanup(planned, "visits").selectExpr(
            "vec_id AS query_id", "embedding AS query", "inline(visits)"
        )
        shift = _subtree_shift(self.forest)
        candidates = entries.select(
            "vec_id", "embedding", F.explode("leaves").alias("leaf")
        )
        candidates = candidates.withColumn("subtree", F.shiftright("leaf", shift))
        candidates, visits = assign_tiles(
            candidates, visits, ["subtree"], ROWS_PER_TILE
        )

        top_k = queries.selectExpr(
            "vec_id AS query_id", f"CAST(array() AS {HIT_TYPE}) AS hits"
        ).limit(0)
        for first_tree in range(0, self.forest.n_trees, TREES_PER_PASS):
            in_pass = F.shiftright("subtree", self.forest.depth - shift).between(
                first_tree, first_tree + TREES_PER_PASS - 1
            )
            top_k = self._improve(
                top_k, candidates.filter(in_pass), visits.filter(in_pass), k
            )
        ranked = top_k.select("query_id", F.posexplode("hits").alias("place", "hit"))
        return ranked.selectExpr(
            "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
        )

    def _leaves_needed(
        self, entries: DataFrame, probes: pa.Table, k: int, target_recall: float
    ) -> int:
        """Return how many leaves to search per query to reach ``target_recall`` on the sample queries ``probes``."""
        ids = probes["vec_id"].to_numpy()
        vectors = as_matrix(probes["embedding"], self.forest.dimension)
        search_fn = partial(_brute_force_search, ids, vectors, k)
        hits = entries.mapInArrow(
            search_fn, "probe bigint, loss double, vec_id bigint, leaves array<bigint>"
        )
        rank = F.row_number().over(
            Window.partitionBy("probe").orderBy("loss", "vec_id")
        )
        ground_truth = (
            hits.withColumn("place", rank)
            .filter(f"place <= {k}")
            .select("probe", "leaves")
            .collect()
        )

        neighbours_by_probe_leaf: dict[tuple[int, int], list[int]] = {}
        for neighbour_idx, (probe, leaves) in enumerate(ground_truth):
            for leaf in leaves:
                neighbours_by_probe_leaf.setdefault((probe, leaf), []).append(
                    neighbour_idx
                )
        leaf_iters = [self.forest.nearest_leaves(vector) for vector in vectors]
        recalled = set()
        for n_leaves in count(1):
            for probe, leaf_iter in enumerate(leaf_iters):
                recalled.update(
                    neighbours_by_probe_leaf.get((probe, next(leaf_iter)), ())
                )
            if n_leaves >= self.forest.n_trees and len(recalled) >= min(
                target_recall, 1
            ) * len(ground_truth):
                log.info(
                    "%d leaves hold %d of %d true neighbours",
                    n_leaves,
                    len(recalled),
                    len(ground_truth),
                )
                return n_leaves

    def _improve(
        self, top_k: DataFrame, candidates: DataFrame, visits: DataFrame, k: int
    ) -> DataFrame:
        """Search another batch of trees and merge the results into each query's ``hits``."""
        dimension = self.forest.dimension
        thresholds = top_k.selectExpr("query_id", f"-get(hits, {k - 1}).loss AS floor")
        visits = visits.join(thresholds, "query_id", "left").fillna(-math.inf, "floor")
        # Both sides of the cogroup share lineage, so rename the keys on one side to avoid ambiguous columns.
        key_aliases = {key: f"visited_{key}" for key in ("subtree", *TILE_COLUMNS)}
        tiles = candidates.groupBy(*key_aliases).cogroup(
            visits.withColumnsRenamed(key_aliases).groupBy(*key_aliases.values())
        )
        new_hits = tiles.applyInArrow(
            lambda left, right: _rerank(left, right, dimension, k), HITS_SCHEMA
        )
        # Every tree may return the same neighbour, so keep enough hits to have k left after deduplication.
        top_hits_sql = f"slice(sort_array(flatten(collect_list(hits))), 1, {k * (TREES_PER_PASS + 1)})"
        merged = (
            new_hits.union(top_k)
            .groupBy("query_id")
            .agg(F.expr(f"slice(array_distinct({top_hits_sql}), 1, {k}) AS hits"))
        )
        return materialize_and_cleanup(merged, "neighbours")


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    return deduplicate_by_id(vectors, "vec_id").filter(has_valid_embedding())


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample at most ``size`` vectors deterministically by hashing their ids."""
    sampled_ids = sample_by_hash(vectors.select("vec_id"), "vec_id", size)
    return vectors.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _subtree_shift(forest: Forest) -> int:
    """Return the height of the subtrees whose leaves are searched together in one task."""
    return min(SUBTREE_DEPTH, forest.depth)


def _plan_leaf_probes(
    forest: Forest, n_leaves: int, queries: pa.Array
) -> list[pa.Array]:
    """Return the ``n_leaves`` nearest leaves for each query, grouped by subtree."""
    leaf_iters = map(forest.nearest_leaves, as_matrix(queries, forest.dimension))
    leaves = np.sort([list(islice(leaf_iter, n_leaves)) for leaf_iter in leaf_iters])
    subtrees = leaves >> _subtree_shift(forest)
    is_first = np.diff(subtrees, prepend=-1) != 0
    leaves_by_subtree = list_array(
        leaves.ravel(), np.append(np.flatnonzero(is_first), leaves.size)
    )
    visits = pa.StructArray.from_arrays(
        [subtrees[is_first], leaves_by_subtree], ["subtree", "leaves"]
    )
    return [list_array(visits, lengths_to_offsets(is_first.sum(axis=1)))]


class _TopKAccumulator:
    """Tracks each query's ``k`` largest inner products across successive batches of candidate vectors.

    Rounding in matrix multiplication varies by position, so it is only used to shortlist candidates within a small
    tolerance. The shortlist is rescored with a fixed summation order, so that identical vectors tie exactly.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.leading = np.full((len(queries), k), -np.inf)
        self.slack = (
            1e-13 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
        )
        self.shortlist = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def meet(self, query_idx: np.ndarray, members: np.ndarray) -> None:
        for chunk in np.array_split(
            query_idx, 1 + len(query_idx) * len(members) // SCORES_PER_STEP
        ):
            scores = self.queries[chunk] @ self.vectors[members].T
            is_not_self = self.query_ids[chunk, None] != self.ids[members]
            merged = np.hstack(
                [self.leading[chunk], np.where(is_not_self, scores, -np.inf)]
            )
            self.leading[chunk] = np.partition(merged, -self.k, axis=1)[:, -self.k :]
            rows, columns = np.nonzero(
                is_not_self & (scores >= self._floors(chunk)[:, None])
            )
            self.shortlist.append(
                (chunk[rows], members[columns], scores[rows, columns])
            )

    def winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k query indices, vector indices and negated scores, sorted by query and then best first."""
        query_idx, vector_idx, scores = map(np.concatenate, zip(*self.shortlist))
        meets_threshold = scores >= self._floors(query_idx)
        query_idx = query_idx[meets_threshold]
        vector_idx = vector_idx[meets_threshold]
        losses = scores[meets_threshold]
        for chunk in np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * self.vectors.shape[1] // SCORES_PER_STEP,
        ):
            losses[chunk] = 0 - (
                self.queries[query_idx[chunk]] * self.vectors[vector_idx[chunk]]
            ).sum(axis=1)
        order = np.lexsort((self.ids[vector_idx], losses, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[order], vector_idx[order], losses[order]

    def _floors(self, query_idx: np.ndarray) -> np.ndarray:
        return self.leading[query_idx, 0] - self.slack[query_idx]


def _rerank(candidates: pa.Table, visits: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return the top ``k`` candidates in one tile for each query that probes it, dropping scores below ``floor``."""
    query_ids = visits["query_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    queries = as_matrix(visits["query"], dimension)
    vectors = as_matrix(candidates["embedding"], dimension)
    accumulator = _TopKAccumulator(query_ids, queries, ids, vectors, k)
    accumulator.leading[:] = visits["floor"].to_numpy()[:, None]
    candidate_leaves = candidates["leaf"].to_numpy()
    probed_leaves = pc.list_flatten(visits["leaves"]).to_numpy()
    probing_query_idx = offsets_to_segment_ids(
        lengths_to_offsets(value_lengths(visits["leaves"]))
    )
    for leaf in np.intersect1d(candidate_leaves, probed_leaves):
        accumulator.meet(
            probing_query_idx[probed_leaves == leaf],
            np.flatnonzero(candidate_leaves == leaf),
        )
    query_idx, vector_idx, losses = accumulator.winners()
    matched_query_idx, counts = np.unique(query_idx, return_counts=True)
    hits = pa.StructArray.from_arrays([losses, ids[vector_idx]], ["loss", "vec_id"])
    return pa.table(
        {
            "query_id": query_ids[matched_query_idx],
            "hits": list_array(hits, lengths_to_offsets(counts)),
        }
    )


def _brute_force_search(
    ids: np.ndarray, probes: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        accumulator = _TopKAccumulator(
            ids,
            probes,
            batch["vec_id"].to_numpy(),
            as_matrix(batch["embedding"], probes.shape[1]),
            k,
        )
        accumulator.meet(np.arange(len(probes)), np.arange(len(batch)))
        query_idx, vector_idx, losses = accumulator.winners()
        hit_columns = {
            name: batch[name].take(vector_idx) for name in ("vec_id", "leaves")
        }
        yield pa.record_batch({"probe": query_idx, "loss": losses, **hit_columns})
