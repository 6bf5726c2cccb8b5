"""Fit the additive model defined in :mod:`halfstar.operators.effects`. Four optimizations keep this cheap at scale.

* Consecutive non-user terms share one aggregation of the ratings, so a model needs at most three passes over the
  data. With a large catalog, genres get a fourth pass because they would multiply the number of groups.
* Each term's table stores ``n`` and the sum rather than the effect. Models that differ only in shrinkage are fitted
  in the same passes. Each uses a slot in an array of sums, and models with identical earlier terms share a slot.
* Every table is read from files, so query plans grow linearly rather than exponentially with the number of terms.
* Large ratings tables are shuffled once into buckets by user, which all later passes reuse. Only ratings of rare
  movies carry movie columns through that shuffle. With many models, the per-user totals are larger than the ratings,
  so they are recomputed within each bucket on demand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_array
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import (
    ALL_TERMS,
    DEFAULT_LAM,
    GENRES,
    ITEM,
    MONTH,
    POPULARITY,
    USER,
    YEAR,
    Effect,
    EffectModel,
    Term,
    attach_effects,
    build_feature_tables,
    movie_columns,
    should_partially_broadcast,
    slot_sql,
    add_rating_month,
)
from halfstar.operators.joins import (
    choose_bucket_count,
    fits_broadcast,
    repartition_with_salting,
    lookup_with_partial_broadcast,
)
from halfstar.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_in_buckets,
)

# With at least this many sums, a partial aggregate row is several times larger than an input rating row.
WIDE_FROM_SLOTS = 16
MARGIN = "_margin"


def fit_effects(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    terms: Sequence[Term] = ALL_TERMS,
    lam: float = DEFAULT_LAM,
    base: EffectModel | None = None,
) -> EffectModel:
    """Fit one model with the same shrinkage for all terms. See :func:`fit_variants`."""
    return fit_variants(ratings, catalog, terms, [dict.fromkeys(terms, lam)], base)[0]


def fit_variants(
    ratings: DataFrame,
    catalog: DataFrame | None,
    terms: Sequence[Term],
    variants: Sequence[Mapping[Term, float]],
    base: EffectModel | None = None,
) -> list[EffectModel]:
    """Fit one model per variant, sharing the passes over the data. Out-of-range ratings are ignored.

    :param terms: the terms, in fitting order.
    :param variants: one term-to-shrinkage mapping per model. Terms missing from a mapping are omitted from that model.
    :param base: a model whose mean and effects are kept; ``terms`` are fitted on its residuals.
        It must cover every key value in the ratings.
    """
    if not terms or not variants:
        raise ValueError("at least one term and one variant are needed")
    if any(lam < 0 for variant in variants for lam in variant.values()):
        raise ValueError("shrinkage must not be negative")
    passes = [
        list(pass_terms)
        for _, pass_terms in groupby(terms, key=lambda term: term.key == USER.key)
    ]
    for pass_terms in passes:
        _check_ignored_terms(pass_terms)

    ratings = ratings.filter(is_in_rating_range())
    models = [base] * len(variants) if base else []
    attached_terms: set[Term] = set()
    n_buckets = separate_genre_term = None
    while passes:
        pass_terms, *passes = passes
        if (
            n_buckets
            and len(variants) < WIDE_FROM_SLOTS
            and _should_fit_genres_separately(pass_terms, ratings, catalog)
        ):
            separate_genre_term, *other_terms = pass_terms
            pass_terms, passes = [separate_genre_term], [other_terms, *passes]
        keys = list(dict.fromkeys(term.key for term in pass_terms))
        remaining_keys = [term.key for term in chain.from_iterable(passes)]
        name = pass_terms[0].name if len(pass_terms) == 1 else "cell"
        prior_effects = [
            effect
            for model in models
            for effect in model.effects
            if effect.term not in attached_terms
        ]
        residuals = [f"rating - ({model.sql})" for model in models]
        is_wide = len(set(residuals)) >= WIDE_FROM_SLOTS
        is_user_pass = keys == [USER.key]
        if (
            is_user_pass
            and (is_wide or remaining_keys)
            and not n_buckets
            and (n_buckets := choose_bucket_count(ratings, USER.key))
        ):
            movie_tables = {
                effect.term: effect.table
                for effect in prior_effects
                if effect.term.key == ITEM.key
            }
            required_keys = {
                *keys,
                *remaining_keys,
                *(effect.term.key for effect in prior_effects),
            }
            ratings, attached_terms = _bucket_by_user(
                ratings, movie_tables, catalog, required_keys, n_buckets
            ), set(movie_tables)
            prior_effects = [
                effect for effect in prior_effects if effect.term not in attached_terms
            ]
        regular_effects = [
            effect for effect in prior_effects if effect.term != separate_genre_term
        ]
        rows = attach_effects(
            ratings,
            regular_effects,
            catalog,
            keys,
            were_fitted=not (base and base.effects),
        )
        if genre_effect := next(
            (effect for effect in prior_effects if effect.term == separate_genre_term),
            None,
        ):
            rows = _attach_with_partial_broadcast(rows, genre_effect)
        if is_user_pass and is_wide and not n_buckets:
            rows = repartition_with_salting(rows, USER.key, keys_from=ratings)
        if is_wide and len(keys) > 1:
            cells_df, slots = _aggregate_marginals(rows, keys, residuals)
        elif models and is_user_pass and n_buckets:
            cells_df, slots = _aggregate_bucketed_rows(
                rows, name, residuals, n_buckets, is_wide
            )
        elif models:
            cells_df, slots = _totals(rows, keys, name, "1L", residuals)
        else:
            cells_df, mean_model = _aggregate_centred_totals(rows, keys, name)
            models, slots = [mean_model] * len(variants), [None] * len(variants)
        new_effects = _fit_on_cells(cells_df, slots, pass_terms, variants)
        models = [
            replace(model, effects=(*model.effects, *effects))
            for model, effects in zip(models, new_effects)
        ]
    return models


def _check_ignored_terms(pass_terms: list[Term]) -> None:
    for index, term in enumerate(pass_terms):
        if not set(term.ignores) <= {
            prior_term.name for prior_term in pass_terms[:index]
        }:
            raise ValueError(
                f"term {term.name} can only ignore earlier terms on its side of the user term"
            )


def _should_fit_genres_separately(
    pass_terms: list[Term], ratings: DataFrame, catalog: DataFrame | None
) -> bool:
    """Return whether to fit genres in a separate pass, before the other terms of this pass.

    Year and month have low cardinality, but the number of genre combinations grows with the catalog. Grouping by all
    three makes map-side aggregation less and less effective, until almost every rating shuffles its own partial sum.
    """
    first_term, *other_terms = pass_terms
    if first_term.key != GENRES.key or not other_terms or catalog is None:
        return False
    are_separable = all(
        term.key in (YEAR.key, MONTH.key) and first_term.name not in term.ignores
        for term in other_terms
    )
    return are_separable and should_partially_broadcast(ratings, [catalog])


def _attach_with_partial_broadcast(rows: DataFrame, effect: Effect) -> DataFrame:
    """Join the columns of an effect that was fitted on ``rows``, shuffling at most the rows with rare keys."""
    table = effect.table.withColumn(POPULARITY, F.col(effect.term.count_column))
    return lookup_with_partial_broadcast(
        rows, table, [effect.term.key], POPULARITY, match_null=True
    )


def _bucket_by_user(
    ratings: DataFrame,
    movie_tables: Mapping[Term, DataFrame],
    catalog: DataFrame | None,
    keys: set[str],
    n_buckets: int,
) -> DataFrame:
    """Return each ``rating`` with the key columns and the movie term columns, bucketed by user."""
    missing_keys = keys - set(ratings.columns)
    tables = [*movie_tables.values(), *build_feature_tables(catalog, missing_keys)]
    rows = add_rating_month(ratings, missing_keys)
    rows = rows.select(
        *(name for name in rows.columns if name in {*keys, ITEM.key, "rating"})
    )

    def write_buckets(df: DataFrame) -> DataFrame:
        return materialize_in_buckets(
            df.repartition(n_buckets, USER.key), USER.key, n_buckets, "ratings-by-user"
        )

    if not movie_tables:
        return write_buckets(lookup(rows, tables, ITEM.key))
    movies_df = movie_columns(tables, next(iter(movie_tables)))
    return lookup_with_partial_broadcast(
        rows, movies_df, [ITEM.key], POPULARITY, write_buckets
    )


def _fit_on_cells(
    cells_df: DataFrame,
    cell_slots: list[int | None],
    terms: list[Term],
    variants: Sequence[Mapping[Term, float]],
) -> list[list[Effect]]:
    """Fit each variant's effects from the residual totals per cell (a combination of the terms' key values)."""
    fitted_effects: list[list[Effect]] = [[] for _ in variants]
    for term in terms:
        table, slots = (
            (cells_df, cell_slots)
            if len(terms) == 1
            else _aggregate_cell_residuals(cells_df, cell_slots, term, fitted_effects)
        )
        for effects, variant, slot in zip(fitted_effects, variants, slots):
            if term in variant:
                effects.append(Effect(term, float(variant[term]), table, slot))
    return fitted_effects


def _aggregate_cell_residuals(
    cells_df: DataFrame,
    cell_slots: list[int | None],
    term: Term,
    fitted_effects: list[list[Effect]],
) -> tuple[DataFrame, list[int | None]]:
    """Aggregate a term's totals after subtracting from each cell the effects already fitted on the cells."""
    prior_effects = [
        [effect for effect in effects if effect.term.name not in term.ignores]
        for effects in fitted_effects
    ]
    contributions = [
        [f"cell_n * ({effect.sql})" for effect in effects] for effects in prior_effects
    ]
    sums = [slot_sql("cell_sum", slot) for slot in cell_slots]
    weight = "cell_n"
    if MARGIN in cells_df.columns:
        cells_df = cells_df.filter(f"{MARGIN} IN ('', '{term.key}')")
        weight = f"IF({MARGIN} = '', cell_n, 0)"
        adjustments = (" - ".join(["0D", *parts]) for parts in contributions)
        residuals = [
            f"IF({MARGIN} = '', {adjustment}, {total})"
            for adjustment, total in zip(adjustments, sums)
        ]
    else:
        residuals = [
            " - ".join([total, *parts]) for total, parts in zip(sums, contributions)
        ]
    return _totals(
        attach_effects(cells_df, chain.from_iterable(prior_effects)),
        [term.key],
        term.name,
        weight,
        residuals,
    )


def _aggregate_marginals(
    rows: DataFrame, keys: list[str], value_exprs: list[str]
) -> tuple[DataFrame, list[int | None]]:
    """Aggregate counts per cell and marginal sums per key. The ``MARGIN`` column names the key of a marginal row.

    Cells far outnumber the values of any one key, so summing per cell would make every task shuffle all the sums for
    each cell it reads.
    """
    aliases = {
        expr: f"value_{index}" for index, expr in enumerate(dict.fromkeys(value_exprs))
    }
    rows = rows.selectExpr(
        *keys, *(f"{expr} AS {name}" for expr, name in aliases.items())
    )
    rows = rows.withColumn(MARGIN, F.explode(F.lit(["", *keys])))
    rows = rows.withColumns(
        {key: F.when(F.col(MARGIN).isin("", key), F.col(key)) for key in keys}
    )
    marginal_exprs = [
        f"IF({MARGIN} = '', NULL, {aliases[expr]})" for expr in value_exprs
    ]
    return _totals(rows, [*keys, MARGIN], "cell", "1L", marginal_exprs)


def _aggregate_bucketed_rows(
    rows: DataFrame, name: str, value_exprs: list[str], n_buckets: int, is_wide: bool
) -> tuple[DataFrame, list[int | None]]:
    """Aggregate user-bucketed rows into per-user sums, keeping the same bucketing so that joins avoid a shuffle.

    Wide totals are only materialized if their estimated size is small. The planner sizes an array as a single value,
    and must not broadcast them based on that underestimate.
    """
    totals_df, slots = _sum_by_key(rows, [USER.key], name, "1L", value_exprs)
    if is_wide and not fits_broadcast(totals_df):
        return totals_df, slots
    return (
        materialize_in_buckets(totals_df, USER.key, n_buckets, f"{name}-totals"),
        slots,
    )


def _totals(
    rows: DataFrame, keys: list[str], name: str, weight: str, value_exprs: list[str]
) -> tuple[DataFrame, list[int | None]]:
    totals_df, slots = _sum_by_key(rows, keys, name, weight, value_exprs)
    return materialize(totals_df, f"{name}-totals"), slots


def _sum_by_key(
    rows: DataFrame, keys: list[str], name: str, weight: str, value_exprs: list[str]
) -> tuple[DataFrame, list[int | None]]:
    """Return the per-key sums of the expressions and each expression's slot. Duplicate expressions share a slot."""
    unique_exprs = list(dict.fromkeys(value_exprs))
    if len(unique_exprs) == 1:
        sums = f"sum({unique_exprs[0]})"
        slots = [None] * len(value_exprs)
    else:
        sums = sql_array(f"sum({expr})" for expr in unique_exprs)
        slots = list(map(unique_exprs.index, value_exprs))
    totals_df = rows.groupBy(*keys).agg(
        F.expr(f"sum({weight}) AS {name}_n"), F.expr(f"{sums} AS {name}_sum")
    )
    return totals_df, slots


def _aggregate_centred_totals(
    rows: DataFrame, keys: list[str], name: str
) -> tuple[DataFrame, EffectModel]:
    """Compute the first pass's totals and the global mean together: sum the raw ratings, then subtract the mean."""
    count_col, sum_col = f"{name}_n", f"{name}_sum"
    totals_df = rows.groupBy(*keys).agg(
        F.count("*").alias(count_col), F.sum("rating").alias(sum_col)
    )
    totals_df, metrics = materialize_and_measure(
        totals_df, f"{name}-totals", n=F.sum(count_col), total=F.sum(sum_col)
    )
    mean_model = (
        EffectModel(metrics["total"] / metrics["n"], metrics["n"])
        if metrics["n"]
        else EffectModel(None, 0)
    )
    return (
        totals_df.withColumn(
            sum_col, F.expr(f"{sum_col} - {count_col} * {mean_model.sql}")
        ),
        mean_model,
    )
