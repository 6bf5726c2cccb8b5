from halfstar.streaming.learning import stream_online_model
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    executed_plans,
    collect_rows,
    settings,
)


def test_large_batch_joins_user_effects_once_with_same_predictions(
    spark, long_tail_dir
):
    expected = collect_rows(stream_online_model(spark, long_tail_dir))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        assert_same_rows(stream_online_model(spark, long_tail_dir), expected)
    assert sum("_table_user_id" in plan and "_table_day" in plan for plan in plans) == 1
