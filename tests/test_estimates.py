"""Check approximate and randomized jobs against exact reference values."""

import numpy as np
import pytest

from halfstar.operators.inference import bootstrap_rmse
from halfstar.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    selection,
    shared_sql,
)
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import assert_same_rows, fetch, collect_rows


@pytest.fixture(scope="module")
def errors(odd_dir):
    return np.array(
        fetch(
            odd_dir,
            f"SELECT clamped - rating FROM ({evaluation_sql.VALIDATION_PREDICTIONS})",
        )
    ).ravel()


def assert_near_quantile(values, estimate, probability):
    assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error(spark, odd_dir):
    summary = exploration.approx_column_summary(spark, odd_dir).collect()
    assert [row.column_name for row in summary] == [
        "user_id",
        "item_id",
        "rating",
        "ts",
    ]
    for name, n_values, min_value, *quartiles, max_value in summary:
        values = np.array(
            fetch(odd_dir, f"SELECT {name}::DOUBLE AS x FROM ratings WHERE isfinite(x)")
        ).ravel()
        assert (n_values, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(values, estimate, probability)


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir):
    month, year = (
        f"strftime({shared_sql.RATED_AT}, '{fmt}')" for fmt in ("%Y-%m", "%Y")
    )
    periods = f"[coalesce({month}, 'unknown'), {year}, 'all']"
    exact_counts = fetch(
        odd_dir,
        f"""SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
            FROM (SELECT *, unnest({periods}) AS period FROM ratings) WHERE period IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted(
        collect_rows(exploration.approx_audience_by_period(spark, odd_dir))
    )
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_error_percentiles_are_within_rank_error(spark, odd_dir, errors):
    rows = evaluation.approx_error_quantiles(spark, odd_dir).collect()
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (25, 50, 75, 90, 95, 99)
    ]
    for row in rows:
        assert_near_quantile(np.abs(errors), row.abs_error, row.pct / 100)


def assert_near_normal_interval(result, errors):
    rmse = np.sqrt(np.mean(errors**2))
    standard_error = np.std(errors**2, ddof=1) / (2 * rmse * np.sqrt(len(errors)))
    assert result[:2] == pytest.approx((len(errors), rmse))
    interval = (rmse - 1.96 * standard_error, rmse + 1.96 * standard_error)
    assert result[2:] == pytest.approx(interval, abs=0.5 * standard_error)


def test_bootstrap_interval_matches_normal_approximation(spark, odd_dir, errors):
    assert_near_normal_interval(
        evaluation.rmse_bootstrap_interval(spark, odd_dir).first(), errors
    )


def test_bootstrap_resamples_duplicates_independently_and_ignores_partitioning(table):
    rows = [(1, 1, 1.0, None, 3.0)] * 400 + [(1, 2, 3.5, None, 3.0)] * 600
    scored_df = table(rows, f"{RATING_SCHEMA}, prediction double")
    result = bootstrap_rmse(scored_df).first()
    assert_near_normal_interval(result, np.repeat([2.0, 0.5], [400, 600]))
    assert_same_rows(bootstrap_rmse(scored_df.repartition(3)), [result])
    assert_same_rows(bootstrap_rmse(scored_df.limit(0)), [(0, None, None, None)])


def test_blend_weights_match_least_squares_solution(spark, odd_dir):
    keys = shared_sql.ALL_KEYS
    rows = fetch(
        odd_dir,
        f"""WITH {shared_sql.fit('m')} SELECT 1, {', '.join(f'{key}_effect' for key in keys)}, rating - mu
            FROM {shared_sql.score_rows_sql('m', shared_sql.TUNING, keys)} WHERE {shared_sql.was_fitted_sql(keys)}""",
    )
    weights = np.linalg.lstsq(np.array(rows)[:, :-1], np.array(rows)[:, -1])[0].tolist()
    expected = zip(["intercept", *shared_sql.TERM_NAMES.values()], weights)
    assert_same_rows(
        selection.effect_blend_weights(spark, odd_dir), expected, tolerance=1e-7
    )
