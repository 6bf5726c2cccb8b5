import re

from halfstar.operators import effects
from halfstar.operators.effects import ALL_TERMS, GENRES
from halfstar.operators.fitting import fit_variants
from halfstar.operators.joins import fits_broadcast
from halfstar.plans.selection import effect_blend_weights
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_tables
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    executed_plans,
    collect_rows,
    sent_to_users,
    settings,
)


def test_blend_weights_are_unchanged_with_bucketed_ratings(spark, long_tail_dir):
    expected = collect_rows(effect_blend_weights(spark, long_tail_dir))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        assert_same_rows(effect_blend_weights(spark, long_tail_dir), expected)
    assert any("Bucketed: true" in plan for plan in plans)


def test_tuning_rows_of_popular_movies_are_shuffled_without_movie_columns(
    spark, long_tail_dir
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), sent_to_users(
        effects
    ) as shuffled_dfs:
        effect_blend_weights(spark, long_tail_dir)
    assert (
        0 < shuffled_dfs[-1].selectExpr("count(item_sum) / count(*)").first()[0] < 0.5
    )


def shuffles_genres_by_month(plans):
    return any(
        re.search(r"Exchange hashpartitioning\(genres#[^)]*rating_month#", plan)
        for plan in plans
    )


def test_genres_are_aggregated_by_year_and_month_only_for_small_catalog(
    spark, long_tail_dir
):
    with executed_plans(spark) as plans:
        expected = collect_rows(effect_blend_weights(spark, long_tail_dir))
    assert shuffles_genres_by_month(plans)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        assert_same_rows(effect_blend_weights(spark, long_tail_dir), expected)
    assert not shuffles_genres_by_month(plans)


def test_effects_are_unchanged_when_genres_exceed_broadcast_threshold(
    spark, long_tail_dir
):
    ratings_df, catalog_df = read_tables(spark, long_tail_dir, "ratings", "movies")
    # Synthetic high-cardinality data: most movies get a unique genre combination.
    genres_expr = "IF(item_id % 3 = 0, genres, concat(genres, '|', item_id)) AS genres"
    catalog_df = catalog_df.selectExpr("item_id", "title", genres_expr)
    variants = [
        dict.fromkeys(ALL_TERMS, 4.75),
        {term: 2 for term in ALL_TERMS if term != GENRES},
    ]
    fit_args = ratings_df, materialize(catalog_df, "catalog"), ALL_TERMS, variants
    expected_models = fit_variants(*fit_args)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        models = fit_variants(*fit_args)
        assert not fits_broadcast(models[0][GENRES].table)
    for model, expected_model in zip(models, expected_models, strict=True):
        assert model.terms == expected_model.terms
        for term in model.terms:
            assert_same_rows(
                model[term].by_key(), collect_rows(expected_model[term].by_key())
            )
    assert not shuffles_genres_by_month(plans)
