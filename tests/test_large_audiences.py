from halfstar.operators.overlap import find_shared_audiences
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    executed_plans,
    collect_rows,
    settings,
)


def test_user_activity_is_computed_without_join_for_large_input(spark, long_tail_dir):
    ratings_df = read_table(spark, long_tail_dir, "ratings")
    overlapping_df = ratings_df.filter("rating > 2").selectExpr(
        "user_id", "-item_id AS item_id", "rating", "ts"
    )
    ratings_df = materialize(ratings_df.union(overlapping_df), "ratings")
    expected = collect_rows(find_shared_audiences(ratings_df))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        assert_same_rows(find_shared_audiences(ratings_df), expected)
    assert len(expected) > 30
    [sizing_plan] = [plan for plan in plans if "n_from_level" in plan]
    assert "Join" not in sizing_plan
