from halfstar.operators.cross_validation import cross_validate
from tests.support import NO_BROADCAST_CONF, assert_same_rows, executed_plans, settings


def test_bucketed_join_on_user_avoids_shuffle_and_preserves_losses(spark):
    columns = (
        "id % 700 AS user_id",
        "pmod(xxhash64(id), 40) AS item_id",
        "pmod(hash(id), 11) / 2 AS rating",
    )
    ratings = spark.range(0, 7000, 1, 2).selectExpr(*columns)
    with settings(spark, NO_BROADCAST_CONF), executed_plans(spark) as plans:
        losses = cross_validate(ratings, (0.0, 3.0))
    assert "Bucketed: true" in plans[-1] and "hashpartitioning(user_id" not in plans[-1]
    assert "hashpartitioning(_table_user_id" not in plans[-1]
    assert_same_rows(losses, cross_validate(ratings, (0.0, 3.0)))
