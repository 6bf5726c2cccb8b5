from collections import Counter
from math import nan

import pytest
from halfstar.plans import holdouts
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

DUPLICATED_ROW = (1, 1, 3.0, None)
INVALID_ROWS = [(5, 5, None, 1), (5, 5, nan, 1), (5, 5, 0.0, 1), (5, 5, 5.5, 1)]
VALID_ROWS = [
    *brute_force.generate_random_ratings(2000, n_users=900, n_items=700),
    *[DUPLICATED_ROW] * 1000,
]


@pytest.fixture(scope="module")
def ratings(table):
    return table(VALID_ROWS + INVALID_ROWS, RATING_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(ratings, tmp_path_factory):
    folder = tmp_path_factory.mktemp("splits")
    ratings.write.parquet(str(folder / "ratings.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return collect_rows(holdouts.stratified_sample(spark, data_dir))


def compute_stratum_quotas(sample_divisor):
    sizes = Counter(brute_force.assign_strata([row[2] for row in VALID_ROWS]))
    return {stratum: -(-size // sample_divisor) for stratum, size in sizes.items()}


def get_valid_rows_with_strata():
    return [
        (*row, stratum)
        for row, stratum in zip(
            VALID_ROWS, brute_force.assign_strata([row[2] for row in VALID_ROWS])
        )
    ]


def make_coverage_predicate(train_rows):
    users = {row.user_id for row in train_rows}
    items = {row.item_id for row in train_rows}
    return lambda row: row.user_id in users and row.item_id in items


def test_sample_fills_each_quota_exactly_without_replacement(sample):
    assert Counter(row[4] for row in sample) == compute_stratum_quotas(10)
    assert Counter(sample) <= Counter(get_valid_rows_with_strata())


def test_duplicate_rows_are_sampled_independently(sample):
    assert 70 <= sum(row[:4] == DUPLICATED_ROW for row in sample) <= 130


def test_validation_split_returns_uncovered_rows_to_dev(spark, data_dir):
    rows = holdouts.validation_split(spark, data_dir).collect()
    is_covered = make_coverage_predicate([row for row in rows if not row.drawn])
    assert_same_rows([row[:5] for row in rows], get_valid_rows_with_strata())
    assert Counter(row.stratum for row in rows if row.drawn) == compute_stratum_quotas(
        10
    )
    assert all(
        row.split == ("validation" if row.drawn and is_covered(row) else "dev")
        for row in rows
    )
    assert any(row.drawn and row.split == "dev" for row in rows)


def test_train_test_split_drops_uncovered_rows_and_reports_counts(
    spark, data_dir, tmp_path
):
    rows = holdouts.train_test_split(spark, data_dir, str(tmp_path)).collect()
    is_covered = make_coverage_predicate([row for row in rows if row.split == "train"])
    sampled_rows = [row for row in rows if row.split != "train"]
    assert_same_rows([row[:5] for row in rows], get_valid_rows_with_strata())
    assert Counter(row.stratum for row in sampled_rows) == compute_stratum_quotas(5)
    assert all(
        row.split == ("test" if is_covered(row) else "dropped") for row in sampled_rows
    )
    counts = dict(collect_rows(Store(spark, str(tmp_path)).read("split_counts")))
    assert counts == {
        **Counter(row.split for row in rows),
        "rejected": len(INVALID_ROWS),
    }
