"""Test the report steps that store, split and score ratings at scale."""

from halfstar.operators import joins
from halfstar.operators.catalog import (
    enrich_with_catalog,
    enrich_with_partial_broadcast,
)
from halfstar.operators.effects import ID_TERMS
from halfstar.operators.fitting import fit_variants
from halfstar.sources.tables import read_table, read_tables
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    collect_rows,
    settings,
)


def test_catalog_enrichment_shuffles_only_ratings_of_long_tail_movies(
    spark, long_tail_dir, monkeypatch
):
    ratings_df, catalog_df = read_tables(spark, long_tail_dir, "ratings", "movies")
    expected = collect_rows(enrich_with_catalog(ratings_df, catalog_df))
    original_fn, lookup_inputs = joins.lookup, []
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda *args, **kwargs: lookup_inputs.append(args[0])
        or original_fn(*args, **kwargs),
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_same_rows(
            enrich_with_partial_broadcast(ratings_df, catalog_df), expected
        )
    assert 0 < lookup_inputs[0].count() < len(expected) / 2


def test_selected_model_drops_sums_of_other_variants(spark, long_tail_dir):
    variants = [dict.fromkeys(ID_TERMS, lam) for lam in (0, 3)]
    selected_model = fit_variants(
        read_table(spark, long_tail_dir, "ratings"), None, ID_TERMS, variants
    )[1]
    for standalone_effect, shared_effect in zip(
        selected_model.alone().effects, selected_model.effects, strict=True
    ):
        assert (
            dict(standalone_effect.table.dtypes)[standalone_effect.term.sum_column]
            == "double"
        )
        assert_same_rows(
            standalone_effect.by_key(), collect_rows(shared_effect.by_key())
        )
