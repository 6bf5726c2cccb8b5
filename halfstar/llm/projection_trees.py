"""A forest of random-projection trees, with best-first search across all trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from halfstar.llm.batches import lengths_to_offsets
from halfstar.llm.vectors import normalize_rows

# Nodes with fewer sampled vectors than this share the splits of their nearest ancestor with enough samples.
MIN_SAMPLES_PER_NODE = 16


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over normalized vectors. Leaf ``i`` of tree ``t`` has id ``t << depth | i``.

    All nodes on a level project onto the same random direction, orthogonal to those of the levels above. Each node
    splits at the median projection of its own vectors.

    :param directions: projection directions, indexed by tree, level and component.
    :param splits: split thresholds, indexed by tree, level and node. Nodes deeper than ``fitted_depth`` use the index
        of their ancestor on that level.
    """

    directions: np.ndarray
    splits: np.ndarray
    fitted_depth: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, depth: int, seed: int = 0
    ) -> Forest:
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        n_bases = depth // dimension + 1
        bases = np.linalg.qr(
            rng.normal(size=(n_trees, n_bases, dimension, min(depth + 1, dimension)))
        ).Q
        directions = bases.swapaxes(2, 3).reshape(n_trees, -1, dimension)[:, :depth]
        fitted_depth = min(
            (len(sample) // (2 * MIN_SAMPLES_PER_NODE)).bit_length(), depth
        )
        forest = cls(
            directions, np.zeros((n_trees, depth, 1 << fitted_depth)), fitted_depth
        )

        for projections, splits in zip(
            forest._project(sample).transpose(1, 2, 0), forest.splits
        ):
            nodes = np.zeros(len(sample), np.int64)
            for level, values in enumerate(projections):
                offsets = lengths_to_offsets(
                    np.bincount(nodes, minlength=splits.shape[1])
                )
                sorted_values = values[np.lexsort((values, nodes))]
                median_indices = [
                    (offsets[:-1] + offsets[1:] - delta) // 2 for delta in (1, 0)
                ]
                splits[level] = sorted_values.take(median_indices, mode="clip").mean(
                    axis=0
                )
                if level < fitted_depth:
                    nodes = 2 * nodes + (values > splits[level, nodes])
        return forest

    @property
    def n_trees(self) -> int:
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def dimension(self) -> int:
        return self.directions.shape[2]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector (rows) in each tree (columns)."""
        projections = self._project(vectors)
        trees = np.arange(self.n_trees)
        nodes = np.zeros((len(vectors), self.n_trees), np.int64)
        for level in range(self.depth):
            splits = self.splits[
                trees, level, nodes >> max(level - self.fitted_depth, 0)
            ]
            nodes = 2 * nodes + (projections[:, :, level] > splits)
        return trees << self.depth | nodes

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        A single priority queue holds the unexplored branches of every tree. A branch's cost is the sum of squared
        distances to the splits that the query must cross to reach it, which gives a lower bound on the query's
        distance to any vector in that branch.
        """
        projections = self._project(query[None])[0].tolist()
        depth = self.depth
        get_split = self.splits.item
        shifts = [max(level - self.fitted_depth, 0) for level in range(depth)]
        queue = [(0.0, tree, 0, 0) for tree in range(self.n_trees)]
        while queue:
            cost, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                margin = projections[tree][level] - get_split(
                    tree, level, node >> shifts[level]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (cost + margin * margin, tree, level + 1, node ^ 1)
                )
            yield tree << depth | node

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(normalize_rows(vectors), self.directions, axes=(1, 2))
