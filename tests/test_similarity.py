import random
from itertools import combinations

import numpy as np

from halfstar.operators import co_rating
from halfstar.operators.co_rating import BlockingConfig, compute_co_rating_products
from halfstar.operators.components import summarize_rating_components
from halfstar.operators.overlap import find_shared_audiences
from halfstar.plans.shared_sql import TRAIN
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import assert_same_rows, get_physical_plan

ENTRIES_SCHEMA = "user_id bigint, item_id bigint, x double"


def test_co_rating_products_are_exact_with_sharding_chunked_lists_and_user_skew(table):
    rng = random.Random(0)
    histories = [
        range(90),
        range(5, 85),
        *({0, *rng.sample(range(30), 4)} for _ in range(60)),
    ]
    values = {
        (user, item): rng.uniform(-1, 1)
        for user, items in enumerate(histories)
        for item in items
    }
    entries_df = table([(*pair, x) for pair, x in values.items()], ENTRIES_SCHEMA)

    expected = []
    for a, b in combinations(range(90), 2):
        common_users = [
            user for user, items in enumerate(histories) if a in items and b in items
        ]
        products = [values[user, a] * values[user, b] for user in common_users]
        if len(products) >= 3:
            expected.append((a, b, len(products), sum(products)))
    assert_same_rows(
        compute_co_rating_products(
            entries_df, 3, BlockingConfig(max_users_per_shard=9, entries_per_list=2)
        ),
        expected,
    )


def test_bands_scale_with_input_size_and_are_paired_without_shuffle(table, monkeypatch):
    entries_df = table(
        [(user, item, 1.0) for user in range(3) for item in range(400)], ENTRIES_SCHEMA
    )
    n_bands = entries_df.sparkSession.sparkContext.defaultParallelism + 2
    original_fn = co_rating._histories_per_task
    history_dfs = []
    monkeypatch.setattr(
        co_rating,
        "_histories_per_task",
        lambda *args: history_dfs.append(original_fn(*args)) or history_dfs[-1],
    )
    assert (
        compute_co_rating_products(
            entries_df, 3, BlockingConfig(entries_per_task=-(-1200 // n_bands))
        ).count()
        == 400 * 399 // 2
    )
    assert history_dfs[0].select("task").distinct().count() <= n_bands
    assert get_physical_plan(history_dfs[0]).count("Exchange") == 0


def test_shared_audiences_match_brute_force_jaccard(table):
    rng = random.Random(0)
    user_pools = [
        range(start, start + size)
        for start, size in [(0, 18), (10, 30), (40, 80), (100, 200)]
    ]
    audiences = [
        {-1, -2, *rng.sample(pool, rng.randint(6, len(pool) * 2 // 3))}
        for pool in user_pools
        for _ in range(15)
    ]
    ratings = [
        (user, item, 3.0, None)
        for item, users in enumerate(audiences)
        for user in users
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(audiences), 2)
        if min(len(left), len(right)) >= 10
        and 10 * len(left & right) >= 3 * len(left | right)
    ]
    assert len(expected) > 50 and any(row[3] == 0.3 for row in expected)
    assert_same_rows(
        find_shared_audiences(
            table([*ratings, *ratings[::3], (7, 59, None, 1)], RATING_SCHEMA)
        ),
        expected,
    )


def test_connected_components_handle_long_chains_and_overlapping_user_and_item_ids(
    table,
):
    chain = [
        (user, item, 3.0, 1) for user in range(100, 130) for item in (user, user + 1)
    ]
    small_components = [
        (1, 2, 3.0, 1),
        (1, 2, 3.0, 1),
        (2, 1, 3.0, None),
        (3, 1, 5.0, 1),
        (3, -(2**63), 1.0, 1),
    ]
    null_rating_row = (1, 100, None, 1)
    expected = [(100, 30, 31, 60), (2, 1, 1, 2), (-(2**63), 2, 2, 3)]
    assert_same_rows(
        summarize_rating_components(
            table([*chain, *small_components, null_rating_row], RATING_SCHEMA)
        ),
        expected,
    )
