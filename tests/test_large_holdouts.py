"""Test holdout scoring when both the user and movie tables are too large to broadcast."""

from halfstar.operators import effects
from halfstar.operators.fitting import fit_effects
from halfstar.plans import evaluation, evaluation_sql
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_tables
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sent_to_users,
    settings,
)


def test_validation_rows_of_popular_movies_are_shuffled_without_movie_columns(
    spark, long_tail_dir
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), sent_to_users(
        effects
    ) as shuffled_dfs:
        result_df = evaluation.final_as_published(spark, long_tail_dir)
        assert_matches_sql(result_df, evaluation_sql.FINAL_AS_PUBLISHED, long_tail_dir)
    assert (
        0 < shuffled_dfs[-1].selectExpr("count(item_sum) / count(*)").first()[0] < 0.5
    )


def test_partial_broadcast_of_popular_movies_preserves_columns_and_effects(
    spark, long_tail_dir
):
    train_df, holdout_df, catalog_df = read_tables(
        spark, long_tail_dir, "ratings", "validation_ratings", "movies"
    )
    model = fit_effects(train_df, catalog_df)
    catalog_df = catalog_df.union(catalog_df.filter("item_id % 5 = 0"))
    # Synthetic skew: a third of the rows reference the same unknown movie, and some have a null item_id or user_id.
    item_id_expr = "CASE pmod(hash(ts), 30) div 10 WHEN 0 THEN -1 ELSE nullif(item_id, 2 * 998244353L) END AS item_id"
    input_df = materialize(
        holdout_df.selectExpr("nullif(user_id, 0) AS user_id", item_id_expr, "ts"),
        "rows",
    )
    input_df = input_df.selectExpr("*", "ts AS `sent.at`")
    expected = model.attach(input_df, catalog_df)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        actual = model.attach(input_df, catalog_df)
        assert any("movie-columns" in path for path in actual.inputFiles())
        assert actual.dtypes == expected.dtypes
        actual = collect_rows(actual)
    assert_same_rows(expected, actual)
