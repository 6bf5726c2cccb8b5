"""Tests for persisted job outputs and rerun behavior."""

import shutil
from pathlib import Path

import pytest
from halfstar.plans import (
    exploration,
    exploration_sql,
    holdouts,
    maintenance,
    maintenance_sql,
    serving,
    serving_sql,
)
from halfstar.plans.shared_sql import IS_VALID_RATING
from halfstar.sources.store import Store
from tests.odd_tables import epoch_to_datetime
from tests.support import assert_matches_sql, assert_same_rows, fetch, collect_rows


def test_exploration_report_stores_each_section_in_sort_order(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    for name in set(exploration.EXPLORATION_TABLES) - {"set_sizes"}:
        assert_matches_sql(
            store.read(name), getattr(exploration_sql, name.upper()), odd_dir
        )
    for name in ("top_titles", "genre_popularity"):
        counts = collect_rows(store.read(name).select("n"))
        assert counts == sorted(counts, reverse=True)


def test_covered_and_uncovered_rows_are_stored_separately(spark, odd_dir, tmp_path):
    holdouts.holdout_coverage(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert {row.status for row in store.read("covered").collect()} == {"covered"}
    assert {row.status for row in store.read("uncovered").collect()} == {
        "new_user",
        "new_movie",
        "both_new",
    }


def test_batch_scoring_is_idempotent_and_does_not_require_ratings(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    serving.model_store(spark, odd_dir, model_dir)
    for name in ("score_requests", "movies"):
        shutil.copy(Path(odd_dir, f"{name}.parquet"), tmp_path)
    for _ in range(2):
        serving.batch_scoring(spark, str(tmp_path), output_dir, model_dir)
    assert_matches_sql(
        Store(spark, output_dir).read("predictions"), serving_sql.BATCH_SCORING, odd_dir
    )


def test_interrupted_rerun_with_new_seed_preserves_previous_split(
    spark, odd_dir, tmp_path, monkeypatch
):
    def read_split_tables():
        split_dfs = Store(spark, str(tmp_path)).read_together(holdouts.SPLIT_TABLES)
        return {name: collect_rows(df) for name, df in split_dfs.items()}

    def interrupt(*_):
        raise InterruptedError

    holdouts.train_test_split(spark, odd_dir, str(tmp_path), seed=1)
    before = read_split_tables()
    assert {name: len(before[name]) for name in holdouts.SPLIT_PARTS}.items() < dict(
        before["split_counts"]
    ).items()
    monkeypatch.setattr(Store, "write_all", interrupt)
    with pytest.raises(InterruptedError):
        holdouts.train_test_split(spark, odd_dir, str(tmp_path), seed=2)
    assert len(list(tmp_path.glob("train/*/_manifest.json"))) == 2
    for name, rows in read_split_tables().items():
        assert_same_rows(rows, before[name])


def test_ratings_upsert_is_idempotent_across_batch_counts(spark, odd_dir, tmp_path):
    maintenance.ratings_upsert(spark, odd_dir, str(tmp_path), n_deliveries=1)
    rerun_df = maintenance.ratings_upsert(
        spark, odd_dir, str(tmp_path), n_deliveries=10
    )
    assert_matches_sql(rerun_df, maintenance_sql.RATINGS_UPSERT, odd_dir)
    invalid_sql = f"""SELECT *, NULL FROM ratings WHERE ({IS_VALID_RATING}) IS NOT TRUE
                  UNION ALL SELECT user_id, item_id, rating, ts, event_id FROM rating_feed WHERE NOT {IS_VALID_RATING}"""
    assert_same_rows(
        Store(spark, str(tmp_path)).read("rejected_ratings"),
        fetch(odd_dir, invalid_sql),
    )
