"""Test model sweeps when the sums per genre combination are too large to broadcast."""

import re
from halfstar.plans import selection, selection_sql
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_matches_sql,
    executed_plans,
    settings,
)


def test_model_comparison_does_not_shuffle_user_sums(spark, long_tail_dir):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        result_df = selection.model_comparison(spark, long_tail_dir)
    assert_matches_sql(result_df, selection_sql.MODEL_COMPARISON, long_tail_dir)
    assert not any(
        re.search(r"Exchange hashpartitioning.*\n.*Project.*user_sum", plan)
        for plan in plans
    )
