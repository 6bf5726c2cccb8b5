"""Tests for nearest-neighbour search and near-duplicate detection on embeddings, checked against brute force."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm import grid_join, jobs, jobs_sql, neighbours
from halfstar.llm.grid_join import embedding_components
from halfstar.llm.neighbours import ForestIndex
from halfstar.llm.projection_trees import Forest
from tests.llm.support import VECTORS_SCHEMA, assert_matches_corpus_sql, smallest_linked
from tests.support import assert_same_rows, collect_rows

INVALID_VECTORS = [
    *enumerate([None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], start=-6),
    (None, [1.0]),
]


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def assert_good_neighbours(
    result, vectors: np.ndarray, query_ids: range, k: int
) -> dict[int, list[int]]:
    rows = sorted(collect_rows(result))
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in rows], rel=1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    neighbour_ids = {
        query_id: [row[2] for row in rows if row[0] == query_id]
        for query_id in query_ids
    }
    assert all(
        query_id not in ids and len(set(ids)) == k
        for query_id, ids in neighbour_ids.items()
    )
    assert (
        np.mean(
            [
                len(set(ids) & set(find_exact_neighbours(vectors, query_id, k))) / k
                for query_id, ids in neighbour_ids.items()
            ]
        )
        >= 0.9
    )
    return neighbour_ids


def test_nearest_leaves_starts_at_query_leaves_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(2048, 5))
    forest = Forest.grow(vectors[:512], n_trees=3, depth=7)
    leaves = forest.leaves_of(vectors)
    assert np.bincount(leaves.ravel() >> 3).max() < 2 * 2048 / 16
    visited = list(forest.nearest_leaves(vectors[1000]))
    assert visited[:3] == leaves[1000].tolist() and sorted(visited) == list(
        range(3 * 128)
    )


def test_search_handles_varying_norms_invalid_rows_and_many_duplicates(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE", 500)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    vectors[::3] = 10 * vectors[0]
    rows = [
        (*row, "clash")
        for row in [
            *enumerate(vectors.tolist()),
            *INVALID_VECTORS,
            (7, vectors[7].tolist()),
        ]
    ]
    embeddings = table(rows, f"{VECTORS_SCHEMA}, leaves string").repartition(3)
    index = ForestIndex.build(embeddings, n_trees=6, leaf_size=16)
    assert index.entries.count() == 3000

    result = index.search(embeddings.filter("vec_id % 7 = 0 OR vec_id < 0"), k=5)
    neighbour_ids = assert_good_neighbours(result, vectors, range(0, 3000, 7), k=5)
    assert neighbour_ids[0] == [3, 6, 9, 12, 15] and neighbour_ids[21] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_handles_fewer_than_k_candidates_and_empty_input(table):
    small_df = table([(1, [1.0, 0.0]), (2, [-2.0]), (3, [0.0, 5.0])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    result = ForestIndex.build(small_df, n_trees=2).search(
        small_df.filter("vec_id = 1")
    )
    assert_same_rows(result, [(1, 1, 3, 0.0), (1, 2, 2, -2.0)])
    assert ForestIndex.build(empty_df, n_trees=2).search(empty_df).collect() == []


def test_search_job_meets_recall_threshold(spark, data_root):
    source = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(source["embedding"].to_pylist())
    result = jobs.nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_good_neighbours(result, vectors, range(0, len(vectors), 20), k=20)


def test_grid_join_matches_brute_force_and_prunes_distant_blocks(table, monkeypatch):
    rng = np.random.default_rng(0)
    angles = np.arange(0, 2, 0.25)
    vectors = np.vstack(
        [
            np.pad(rng.normal(size=(1500, 3)), ((0, 0), (0, 27)))
            + 0.08 * rng.normal(size=(1500, 30)),
            np.eye(30)[5] + 0.01 * rng.normal(size=(400, 30)),
            np.tile(rng.normal(size=30), (700, 1)),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (28, 0))
            ),
            np.eye(30)[:1],
        ]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = smallest_linked(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in INVALID_VECTORS]

    original_close_blocks = grid_join._close_blocks
    pair_fractions = []

    def spy_close_blocks(ordered, n_blocks, grid):
        pairs = original_close_blocks(ordered, n_blocks, grid)
        pair_fractions.append(pairs.count() / (n_blocks * (n_blocks + 1) / 2))
        return pairs

    monkeypatch.setattr(grid_join, "_close_blocks", spy_close_blocks)
    monkeypatch.setattr(grid_join, "LEAF_SIZE", 8)
    rows = [
        *enumerate(vectors[:-1].tolist()),
        (len(vectors) - 1, [1e300]),
        (3, vectors[3].tolist()),
        *INVALID_VECTORS,
    ]
    embeddings = table(
        [(*row, 0) for row in rows], f"{VECTORS_SCHEMA}, n int"
    ).repartition(3)
    assert_same_rows(embedding_components(embeddings, block_size=30), expected)
    assert pair_fractions[0] < 0.6


def test_prefilter_keeps_mostly_near_duplicates_among_isotropic_vectors(
    table, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 256))
    vectors[-50:] = vectors[:50] + 0.25 * rng.normal(size=(50, 256))
    original_screen = grid_join._screen
    candidate_dfs = []
    monkeypatch.setattr(
        grid_join,
        "_screen",
        lambda *args: candidate_dfs.append(original_screen(*args)) or candidate_dfs[0],
    )
    result = embedding_components(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA), block_size=64
    )
    assert_same_rows(
        result, [(n, int(n % 1950 < 50), n % 1950, n < 1950) for n in range(2000)]
    )
    assert 100 <= candidate_dfs[0].count() < 120


def test_grid_join_handles_empty_input(table):
    assert embedding_components(table([], VECTORS_SCHEMA)).collect() == []


def test_grid_join_job_matches_sql(spark, data_root):
    result = jobs.near_duplicate_embeddings(spark, str(data_root / "sf0.001"))
    assert_matches_corpus_sql(
        result, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, data_root / "sf0.001"
    )
