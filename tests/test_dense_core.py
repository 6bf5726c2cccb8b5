import logging
import random
from collections import Counter

from halfstar.operators.dense_core import CHAIN_PRUNING_INTERVAL, flag_core_ratings
from halfstar.plans.quality import dense_rating_core
from halfstar.plans.shared_sql import TRAIN
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import assert_same_rows, fetch


def compute_reference_core(
    ratings: list[tuple], min_movies: int, min_users: int
) -> list[tuple]:
    pairs, n_before = {rating[:2] for rating in ratings}, None
    while len(pairs) != n_before:
        n_before, user_degrees, item_degrees = (
            len(pairs),
            Counter(user for user, _ in pairs),
            Counter(item for _, item in pairs),
        )
        pairs = {
            (user, item)
            for user, item in pairs
            if user_degrees[user] >= min_movies and item_degrees[item] >= min_users
        }
    return [(*rating, rating[:2] in pairs) for rating in ratings]


def test_job_matches_reference_k_core_and_persists_it(spark, odd_dir, tmp_path):
    expected = compute_reference_core(fetch(odd_dir, f"FROM {TRAIN}"), 5, 5)
    core = [rating for *rating, in_core in expected if in_core]
    assert 0 < len(core) < len(expected)
    assert_same_rows(dense_rating_core(spark, odd_dir, str(tmp_path)), expected)
    assert_same_rows(Store(spark, str(tmp_path)).read("core_ratings"), core)


def test_prunes_long_chain_in_few_iterations_and_keeps_ring(table, caplog):
    rng = random.Random(0)
    chain = [(user, user + step) for user in range(1000, 3000) for step in range(3)]
    ring = [(user, (user + step) % 50) for user in range(50) for step in range(3)]
    random_pairs = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(300)
    ]
    ratings = [
        (*pair, 3.0, None)
        for pair in [*chain, *ring, *random_pairs, (2000, 0), *[(-1, -1)] * 9]
    ]
    with caplog.at_level(logging.INFO, "halfstar.operators.dense_core"):
        flagged_df = flag_core_ratings(
            table([*ratings, (1000, 1, None, 1), (1000, 2, 9.0, 1)], RATING_SCHEMA),
            3,
            3,
        )
    assert_same_rows(flagged_df, compute_reference_core(ratings, 3, 3))
    assert flagged_df.filter("in_core AND user_id < 50").count() == len(ring)
    assert caplog.text.count("pairs are left") <= 2 * CHAIN_PRUNING_INTERVAL + 2


def test_empty_input_returns_no_rows(table):
    assert flag_core_ratings(table([], RATING_SCHEMA)).collect() == []
