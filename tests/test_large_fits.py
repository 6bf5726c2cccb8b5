"""Test jobs that fit the five-effect model when both the user and movie tables are too large to broadcast."""

import pytest

from halfstar.operators import fitting
from halfstar.plans import (
    evaluation,
    evaluation_sql,
    models,
    models_sql,
    serving,
    serving_sql,
)
from tests.support import LOW_BROADCAST_THRESHOLD_CONF, assert_matches_sql, settings


@pytest.fixture
def check(spark, long_tail_dir, monkeypatch):
    """Check that a job matches its reference SQL and buckets the ratings once per fit, mostly without movie columns."""
    original_fn = fitting.materialize_in_buckets
    bucketed_dfs = []
    monkeypatch.setattr(
        fitting,
        "materialize_in_buckets",
        lambda *args: bucketed_dfs.append(original_fn(*args)) or bucketed_dfs[-1],
    )

    def check_job(job, sql, n_fits):
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
            assert_matches_sql(job(spark, long_tail_dir), sql, long_tail_dir)
        rating_dfs = [df for df in bucketed_dfs if "rating" in df.columns]
        assert len(rating_dfs) == n_fits
        for df in rating_dfs:
            assert 0 < df.selectExpr("count(item_sum) / count(*)").first()[0] < 0.5

    return check_job


def test_single_fit_buckets_ratings_once(check):
    check(models.clamped_evaluation, models_sql.CLAMPED_EVALUATION, n_fits=1)


def test_served_model_buckets_ratings_once_each_for_tuning_and_refit(check):
    check(serving.tuned_model_serving, serving_sql.TUNED_MODEL_SERVING, n_fits=2)


def test_published_model_buckets_ratings_once_each_for_tuning_and_refit(check):
    check(evaluation.final_as_published, evaluation_sql.FINAL_AS_PUBLISHED, n_fits=2)
