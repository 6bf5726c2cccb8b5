"""Exact near-duplicate detection for embeddings using the epsilon grid order join of Böhm et al. (2001).

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart, and the bound also
holds in any projection. Vectors are sorted by their cell in an epsilon-wide grid on the leading principal axes. The
sorted sequence is then self-joined recursively, pruning pairs of intervals whose bounding boxes are too far apart.
Spark runs the recursion down to block level, and tasks continue it within each pair of blocks.

Block pairs are processed in two passes. In the screening pass, a task handles all candidate block pairs between two
*tiles* (groups of blocks) and receives each block once, quantized to two bytes per leading coordinate. It returns the
points that have a neighbour in the other block. The second pass fetches only those vectors and joins them exactly.

Pruning effectiveness depends on the data. If the vectors spread less than epsilon along every axis, the grid cannot
separate them and the cost becomes quadratic, although the work is still evenly distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_array_from_template
from halfstar.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    with_arrow_columns,
)
from halfstar.llm.linkage import find_connected_components, union_roots
from halfstar.llm.rows import (
    repartition_round_robin,
    prefilter_by_keys,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from halfstar.llm.vectors import as_matrix, has_valid_embedding, normalize_rows
from halfstar.operators.joins import lookup

THRESHOLD = 0.95

# Performance tuning parameters. None of them affects the result.
N_AXES = 24
MAX_BLOCK_SIZE = 8_192
MAX_COMPONENTS_PER_BLOCK = 1 << 21
MAX_COORDINATES_PER_TILE = 1 << 24
# Screening uses enough extra axes for the mean squared distance between points to reach this multiple of epsilon^2.
SCREENING_MARGIN = 7
FAN_OUT_BITS = 3
LEAF_SIZE = 256
# Tolerance added to squared distances to absorb float32 rounding error in the coordinates.
SLACK = 1e-4
# Quantization step. Coordinates lie between -2 and 2 and are shuffled as 16-bit multiples of this value.
STEP = 1 / 16_000


@dataclass(frozen=True)
class _Grid:
    """The mean and principal axes (as columns) of the unit vectors, and the cosine similarity threshold for a link."""

    mean: np.ndarray
    axes: np.ndarray
    threshold: float

    @property
    def squared_reach(self) -> float:
        return 2 - 2 * self.threshold + SLACK

    @property
    def squared_rough_reach(self) -> float:
        """The squared search radius, widened to allow for quantization error."""
        return (
            math.sqrt(self.squared_reach) + STEP * math.sqrt(self.axes.shape[1])
        ) ** 2

    def units(self, embeddings: pa.Array) -> np.ndarray:
        return normalize_rows(as_matrix(embeddings, len(self.mean)))

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        return ((unit_vectors - self.mean) @ self.axes).astype(np.float32)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, and return one row per vector.

    The output columns are ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether that is the row's own id). Identical vectors are deduplicated before the join, and tasks emit
    link counts and spanning edges rather than all pairs.

    Vectors that are null, zero or contain a null or non-finite value have no links. Rows without an id also have no
    links, and are kept. Shorter vectors are zero-padded. Rows are deduplicated by id. Empty input gives empty output.

    :param embeddings: DataFrame with ``vec_id`` and ``embedding``; other columns are ignored.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"), "vec_id"
    )
    valid_rows = deduplicated.filter(has_valid_embedding())
    points = materialize_and_cleanup(
        valid_rows.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("n")
        ),
        "points",
    )
    grid = _fit_grid(points, threshold)
    block_size = min(block_size, MAX_COMPONENTS_PER_BLOCK // len(grid.mean))
    ordered, n_blocks = _sort_into_grid_blocks(points, grid, block_size)

    candidates = _screen(
        ordered, _close_blocks(ordered, n_blocks, grid), grid, n_blocks, block_size
    )
    vectors = prefilter_by_keys(
        ordered.select("position", "block", "node", "n", "embedding"),
        "position",
        candidates,
    )
    by_block_pair = candidates.join(vectors, "position").groupBy("a", "b")
    edges = by_block_pair.applyInArrow(
        lambda group: _join_blocks(grid, group), "node bigint, root bigint, n bigint"
    )
    edges = materialize_and_cleanup(edges, "grid-links")

    linked_nodes = edges.groupBy("node").agg(F.sum("n").alias("n_others"))
    linked_nodes = linked_nodes.join(
        find_connected_components(edges.selectExpr("node AS a", "root AS b")), "node"
    )
    components = points.join(linked_nodes, "node", "left").selectExpr(
        "embedding",
        "n - 1 + coalesce(n_others, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    valid_results = lookup(valid_rows, components, "embedding", counts=points).drop(
        "embedding"
    )
    invalid_results = deduplicated.filter(~has_valid_embedding()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _fit_grid(points: DataFrame, threshold: float) -> _Grid:
    """Fit the principal axes from the moments of all points. Only the moment matrix is collected to the driver."""
    dimension = points.agg(F.max(F.size("embedding"))).first()[0] or 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    normalize_rows(as_matrix(batch["embedding"], dimension)),
                    np.ones(len(batch)),
                ]
            )
            total += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": flat_indices, "value": total.flat[flat_indices]})

    sums = points.select("embedding").mapInArrow(
        sum_moments, "cell bigint, value double"
    )
    sums = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((dimension + 1, dimension + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean), UPLO="L")
    n_screening_axes = (
        np.count_nonzero(
            np.cumsum(variances[::-1]) < SCREENING_MARGIN * (1 - threshold)
        )
        + 1
    )
    return _Grid(
        mean, axes[:, ::-1][:, : max(n_screening_axes, N_AXES)].copy(), threshold
    )


def _sort_into_grid_blocks(
    points: DataFrame, grid: _Grid, block_size: int
) -> tuple[DataFrame, int]:
    """Return the points with their ``position`` in grid order and their ``block``, plus the number of blocks.

    Also adds ``coordinates`` (the projection onto the grid axes) and ``steps`` (the quantized projection onto all
    screening axes).
    """

    def project(embeddings: pa.Array) -> list[pa.Array]:
        coordinates = grid.coordinates(grid.units(embeddings))
        row_offsets = np.arange(len(embeddings) + 1)
        quantized = np.rint(coordinates / STEP).astype(np.int16)
        leading = coordinates[:, :N_AXES]
        cells = np.floor(leading / math.sqrt(grid.squared_reach)).astype(np.int32)
        list_columns = [
            list_array(values.ravel(), row_offsets * leading.shape[1])
            for values in (leading, cells)
        ]
        return [
            *list_columns,
            binary_array(quantized.ravel(), row_offsets * quantized.shape[1]),
        ]

    schema = "coordinates array<float>, cells array<int>, steps binary"
    projected = with_arrow_columns(points, project, [F.col("embedding")], schema)
    # The sort is a total order, so a retried task assigns the same row numbers.
    numbered = projected.orderBy("cells", "node").drop("cells")
    numbered = numbered.withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    numbered = materialize_and_cleanup(numbered, "grid-order")
    partition_stats = (
        numbered.groupBy("part")
        .agg(F.min("serial").alias("first"), F.count("*").alias("n"))
        .collect()
    )
    partition_stats.sort()
    offsets = [0, *accumulate(stats.n for stats in partition_stats)]
    shifts_sql = ", ".join(
        f"{stats.part}, {offset - stats.first}L"
        for stats, offset in zip(partition_stats, offsets)
    )
    positioned = numbered.withColumn(
        "position", F.expr(f"serial + map({shifts_sql or '0, 0L'})[part]")
    )
    return positioned.withColumn(
        "block", F.expr(f"position DIV {block_size}")
    ), math.ceil(offsets[-1] / block_size)


def _close_blocks(ordered: DataFrame, n_blocks: int, grid: _Grid) -> DataFrame:
    """Return the block pairs ``a <= b`` that may contain a link, by repeatedly splitting and pruning interval pairs."""
    axes = range(grid.axes.shape[1])[:N_AXES]

    def compute_bounding_boxes(
        df: DataFrame, interval_expr: str, low_col: str, high_col: str
    ) -> DataFrame:
        lows, highs = (
            F.expr(sql_array_from_template(template, len(axes)))
            for template in (f"min({low_col}[{{0}}])", f"max({high_col}[{{0}}])")
        )
        return df.groupBy(F.expr(f"{interval_expr} AS id")).agg(
            lows.alias("low"), highs.alias("high")
        )

    block_boxes = materialize_and_cleanup(
        compute_bounding_boxes(ordered, "block", "coordinates", "coordinates"),
        "block-boxes",
    )
    squared_gaps = (
        f"pow(greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0), 2)"
        for axis in axes
    )
    is_close = f"{' + '.join(squared_gaps)} <= {grid.squared_reach}"
    pairs = ordered.sparkSession.sql("SELECT 0L AS a, 0L AS b")
    for shift in reversed(range(0, max(n_blocks - 1, 1).bit_length(), FAN_OUT_BITS)):
        boxes = compute_bounding_boxes(
            block_boxes, f"shiftright(id, {shift})", "low", "high"
        )
        for side in "ab":
            child_ids = F.sequence(
                F.shiftleft(side, FAN_OUT_BITS),
                F.shiftleft(F.col(side) + 1, FAN_OUT_BITS) - 1,
            )
            pairs = pairs.withColumn(side, F.explode(child_ids)).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = materialize_and_cleanup(
            pairs.filter(f"a <= b AND {is_close}").select("a", "b"), "close-intervals"
        )
    return pairs


def _screen(
    ordered: DataFrame, close: DataFrame, grid: _Grid, n_blocks: int, block_size: int
) -> DataFrame:
    """Return the ``position`` of every point that may have a link within each candidate block pair ``a``, ``b``."""
    # Use the largest tiles that fit in a task, unless that leaves too few tile pairs to keep all cores busy.
    n_tiles = math.ceil(
        math.sqrt(2 * ordered.sparkSession.sparkContext.defaultParallelism)
    )
    blocks_per_tile = max(
        min(
            math.ceil(n_blocks / n_tiles),
            MAX_COORDINATES_PER_TILE // (block_size * grid.axes.shape[1]),
        ),
        1,
    )
    n_tasks = math.comb(math.ceil(n_blocks / blocks_per_tile) + 1, 2)
    tile_row = f"(b DIV {blocks_per_tile})"
    tile_column = f"(a DIV {blocks_per_tile})"
    close = close.withColumn(
        "task", F.expr(f"int({tile_row} * ({tile_row} + 1) DIV 2 + {tile_column})")
    )

    def pack_block(points: pa.Table) -> pa.Table:
        quantized, _ = to_bytes_and_offsets(
            points.sort_by("position")["steps"].combine_chunks()
        )
        return pa.table({"block": points["block"][:1], "steps": [quantized.tobytes()]})

    def screen_block_pairs(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        quantized_by_block = dict(zip(blocks["block"].to_pylist(), blocks["steps"]))
        positions = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            block_arrays = {
                block: np.frombuffer(quantized_by_block[block].as_buffer(), np.int16)
                for block in (a, b)
            }
            coordinates = np.concatenate(list(block_arrays.values())).reshape(
                -1, grid.axes.shape[1]
            ) * np.float32(STEP)
            size_a = len(block_arrays[a]) // grid.axes.shape[1]
            is_candidate = np.zeros(len(coordinates), dtype=bool)
            for rows, columns in _GridSequence(
                coordinates, grid.squared_rough_reach
            ).near_points(size_a):
                is_candidate[rows] = is_candidate[columns] = True
            indices = np.flatnonzero(is_candidate)
            positions.append(
                np.where(
                    indices < size_a,
                    a * block_size + indices,
                    b * block_size + indices - size_a,
                )
            )
        return pa.table(
            {
                "a": pairs["a"],
                "b": pairs["b"],
                "positions": pa.array(positions, pa.list_(pa.int64())),
            }
        )

    blocks = ordered.select("block", "position", "steps").groupBy("block")
    blocks = blocks.applyInArrow(pack_block, "block bigint, steps binary")
    block_assignments = close.selectExpr(
        "task AS receiver", "explode(array(a, b)) AS block"
    ).distinct()
    blocks_by_task = repartition_round_robin(
        block_assignments.join(blocks.hint("merge"), "block"), "receiver", n_tasks
    ).groupBy("receiver")
    cogrouped = (
        repartition_round_robin(close, "task", n_tasks)
        .groupBy("task")
        .cogroup(blocks_by_task)
    )
    candidates = cogrouped.applyInArrow(
        screen_block_pairs, "a bigint, b bigint, positions array<bigint>"
    )
    return materialize_and_cleanup(
        candidates.selectExpr("a", "b", "explode(positions) AS position"), "near-points"
    )


def _join_blocks(grid: _Grid, points: pa.Table) -> pa.Table:
    """Join a block pair exactly, returning each linked point's link count ``n`` and union-find ``root``."""
    points = points.sort_by("position")
    unit_vectors = grid.units(points["embedding"])
    n_copies = points["n"].to_numpy()
    block_ids = points["block"].to_numpy()
    n_links = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    sequence = _GridSequence(grid.coordinates(unit_vectors), grid.squared_reach)
    for rows, columns in sequence.near_points(
        np.count_nonzero(block_ids == block_ids[0])
    ):
        is_link = (unit_vectors[rows] @ unit_vectors[columns].T >= grid.threshold) & (
            rows[:, None] < columns
        )
        n_links[rows] += is_link @ n_copies[columns]
        n_links[columns] += n_copies[rows] @ is_link
        edge_rows, edge_columns = np.nonzero(
            is_link & (roots[rows, None] != roots[columns])
        )
        roots = union_roots(roots, rows[edge_rows], columns[edge_columns])
    nodes = points["node"].to_numpy()
    linked_indices = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[linked_indices],
            "root": nodes[roots[linked_indices]],
            "n": n_links[linked_indices],
        }
    )


class _GridSequence:
    """Recursive distance join over the coordinates of one or two blocks of points in grid order."""

    def __init__(self, coordinates: np.ndarray, squared_reach: float):
        self.coordinates = coordinates
        self.squared_reach = squared_reach
        self.boxes: dict[slice, tuple[np.ndarray, np.ndarray]] = {}
        # The dot product of a left_factors row and a right_factors row is the squared distance between the points.
        squared_norms = (coordinates**2).sum(axis=1)
        self.left_factors = np.column_stack(
            [-2 * coordinates, squared_norms, np.ones_like(squared_norms)]
        )
        self.right_factors = np.column_stack(
            [coordinates, np.ones_like(squared_norms), squared_norms]
        )

    def near_points(
        self, first_block_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per pair of leaves, the indices of the points in each block that have a neighbour in the other.

        A single block is joined with itself.
        """
        n_points = len(self.coordinates)
        return self._join(
            slice(0, first_block_size), slice(first_block_size % n_points, n_points)
        )

    def _join(self, a: slice, b: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (low_a, high_a), (low_b, high_b) = self._box(a), self._box(b)
        gaps = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
        if gaps @ gaps > self.squared_reach:
            return
        child_pairs = [
            (x, y)
            for x in _split_interval(a)
            for y in _split_interval(b)
            if x.start <= y.start
        ]
        if len(child_pairs) > 1:
            for x, y in child_pairs:
                yield from self._join(x, y)
            return
        is_near = self.left_factors[a] @ self.right_factors[b].T <= self.squared_reach
        is_near = np.triu(is_near, 1) if a == b else is_near
        if is_near.any():
            yield a.start + np.flatnonzero(
                is_near.any(axis=1)
            ), b.start + np.flatnonzero(is_near.any(axis=0))

    def _box(self, interval: slice) -> tuple[np.ndarray, np.ndarray]:
        if interval not in self.boxes:
            self.boxes[interval] = self.coordinates[interval].min(
                axis=0
            ), self.coordinates[interval].max(axis=0)
        return self.boxes[interval]


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= LEAF_SIZE
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )
