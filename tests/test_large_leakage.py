from halfstar.operators import evaluation
from halfstar.plans.evaluation import holdout_leakage
from halfstar.plans.evaluation_sql import HOLDOUT_LEAKAGE
from halfstar.sources.tables import read_valid_ratings
from tests.support import LOW_BROADCAST_THRESHOLD_CONF, assert_matches_sql, settings


def test_large_holdout_join_shuffles_few_training_rows(
    spark, long_tail_dir, monkeypatch
):
    original_fn, lookup_inputs = evaluation.lookup, []
    monkeypatch.setattr(
        evaluation,
        "lookup",
        lambda *args, **kwargs: lookup_inputs.append(args[0])
        or original_fn(*args, **kwargs),
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_matches_sql(
            holdout_leakage(spark, long_tail_dir), HOLDOUT_LEAKAGE, long_tail_dir
        )
    assert (
        0
        < lookup_inputs[0].count()
        < read_valid_ratings(spark, long_tail_dir).count() / 4
    )
