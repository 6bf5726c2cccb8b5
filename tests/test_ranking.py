import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import quantiles
from halfstar.operators.ranking import (
    top_k_per_group,
    top_n_with_position,
    top_k_with_ties,
    add_cumulative_count,
)
from tests.support import assert_same_rows, get_physical_plan, settings


def test_top_k_keeps_ties_at_cutoff(table):
    counts_df = table(
        [("a", 5), ("b", 4), (None, 4), ("d", 4), ("e", 3)], "title string, n int"
    )
    assert_same_rows(
        top_k_with_ties(counts_df, "n", 2),
        [("a", 5, 1), ("b", 4, 2), (None, 4, 2), ("d", 4, 2)],
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(df, ["parity"], ["id"], 3)
    )


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_top_n_positions_follow_sort_order(spark, rows_per_task):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        top_df = top_n_with_position(
            spark.range(500), [F.desc("id")], 300, rows_per_task
        )
        assert_same_rows(
            top_df, [(499 - position, position) for position in range(300)]
        )


def test_cumulative_count_carries_across_range_buckets(table):
    counts_df = table(
        [("a", 1.0, 2), ("a", 1.5, 3), ("a", 4.0, 1), ("b", 4.0, 7)],
        "name string, x double, n bigint",
    )
    expected = [
        ("a", 1.0, 2, 2, 6),
        ("a", 1.5, 3, 5, 6),
        ("a", 4.0, 1, 6, 6),
        ("b", 4.0, 7, 7, 7),
    ]
    assert_same_rows(
        add_cumulative_count(counts_df, "name", "x", F.floor("x")), expected
    )


def test_exact_quantiles_match_numpy(table, monkeypatch):
    monkeypatch.setattr(quantiles, "COPY_CANDIDATES_FROM", 1000)
    rng = random.Random(1)
    groups = [
        [1.0, 2.0, 3.0, 4.0],
        [7.0],
        [-1e12, 1e12, *(rng.gauss(0, 1) for _ in range(2000))],
        [*[2.5] * 700, *(rng.uniform(0, 5) for _ in range(1301))],
        [1e18 + 128 * step for step in range(50)],
        [],
    ]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    values_df = table(rows, "group int, value double")
    bounds = {
        group_id: (min(group, default=0.0), max(group, default=1.0))
        for group_id, group in enumerate(groups)
    }
    expected = [
        pytest.approx(np.quantile(group, quantiles.QUARTILES).tolist(), rel=1e-15)
        for group in groups[:-1]
    ]
    assert quantiles.compute_exact_quantiles(values_df, bounds) == dict(
        enumerate(expected)
    )


def test_order_statistics_preserve_bigint_precision(table):
    numbers = [-(2**63), *(2**62 + step for step in range(9)), 2**63 - 1]
    values_df = table([(0, number) for number in numbers], "group int, value bigint")
    actual = quantiles.compute_order_statistics(
        values_df, {0: (numbers[0], numbers[-1])}, lambda size: [1, 5, size]
    )
    assert actual == {0: (11, {1: numbers[0], 5: numbers[4], 11: numbers[10]})}
