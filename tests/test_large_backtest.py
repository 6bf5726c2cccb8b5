from halfstar.plans.selection import temporal_backtest
from halfstar.plans.selection_sql import TEMPORAL_BACKTEST
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)


def test_large_backtest_joins_user_effects_without_shuffle(spark, long_tail_dir):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        result_df = temporal_backtest(spark, long_tail_dir)
        assert "Exchange hashpartitioning(user_id" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, TEMPORAL_BACKTEST, long_tail_dir)
