"""Test physical plan properties that only matter at scale."""

import re

from halfstar.plans import exploration, models
from halfstar.plans.models_sql import REGULARIZED_PREDICTIONS
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)


def test_rating_histogram_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(exploration.rating_histogram(spark, odd_dir))
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<rating:double>"]


def test_top_titles_aggregates_ratings_before_join(spark, odd_dir):
    plan = get_physical_plan(exploration.top_titles(spark, odd_dir))
    read_schemas = set(re.findall(r"ReadSchema: (\S+)", plan))
    assert read_schemas == {
        "struct<item_id:bigint>",
        "struct<item_id:bigint,title:string>",
    }
    assert re.search(r"Join \[item_id.*\n.*HashAggregate\(keys=\[item_id", plan)


def test_predictions_are_unchanged_with_broadcast_disabled(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        predictions_df = models.regularized_predictions(spark, odd_dir)
        assert "Broadcast" not in get_physical_plan(predictions_df)
        assert "_salt" in get_physical_plan(predictions_df)
        assert_matches_sql(predictions_df, REGULARIZED_PREDICTIONS, odd_dir)
