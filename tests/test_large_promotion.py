import re

from halfstar.operators.revisions import get_current_ratings
from halfstar.plans.serving import model_promotion
from halfstar.plans.serving_sql import MODEL_PROMOTION
from halfstar.sources.tables import read_tables
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)


def test_large_revision_feed_is_shuffled_once_without_partial_aggregation(
    spark, long_tail_dir
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        plan = get_physical_plan(
            get_current_ratings(
                *read_tables(spark, long_tail_dir, "ratings", "rating_feed")
            )
        )
        assert plan.count("Exchange") == 1 and not re.search(
            "Exchange.*Aggregate", plan, re.DOTALL
        )
        assert_matches_sql(
            model_promotion(spark, long_tail_dir), MODEL_PROMOTION, long_tail_dir
        )
