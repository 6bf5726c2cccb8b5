"""Estimate movie ratings from genre and decade features (traits), including for cold-start movies with no ratings.

The model is a ridge regression with one weight per trait and one per movie. Given the trait weights, the optimal
movie weight is its shrunken mean residual. Substituting it leaves a small problem over the distinct trait sets, in
which a movie with ``n`` ratings is weighted by ``n * lam / (n + lam)``. The ratings are therefore scanned only once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels, release_year
from halfstar.functions.sql_text import sql_double
from halfstar.operators.effects import DEFAULT_LAM, ITEM
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, materialize_and_measure
from halfstar.sources.tables import small_table

# Up to this many traits, the normal equations are solved on the driver. Above it, a distributed solver is used.
MAX_COLLECTED_TRAITS = 500
TOLERANCE = 1e-12


def estimate_movie_ratings(
    ratings: DataFrame,
    catalog: DataFrame,
    lam: float = DEFAULT_LAM,
    max_collected_traits: int = MAX_COLLECTED_TRAITS,
) -> DataFrame:
    """Return the valid rating count ``n``, ``trait_rating`` and ``estimate`` for each cataloged or rated movie.

    ``trait_rating`` uses only the traits: an intercept, each genre and the release decade. ``estimate`` adds the
    movie's own weight. Both are null if the input contains no valid ratings.
    """
    if lam <= 0:
        raise ValueError("the penalty must be positive")
    model = fit_effects(ratings, terms=[ITEM], lam=lam)
    genres = F.transform(
        genre_labels(F.coalesce("genres", F.lit(""))),
        lambda genre: F.concat(F.lit("genre "), genre),
    )
    decade = F.concat(F.lit("decade "), F.floor(release_year(F.col("title")) / 10))
    traits = F.sort_array(
        F.array_compact(F.concat(F.array(F.lit("all"), decade), genres))
    ).alias("traits")
    movies = (
        model[ITEM]
        .totals()
        .toDF("item_id", "n", "total")
        .join(catalog, "item_id", "full")
    )
    movies = materialize(
        movies.fillna(0, ["n", "total"]).select("item_id", "n", "total", traits),
        "movie-traits",
    )

    shrinkage = lam / (F.col("n") + lam)
    sets = movies.groupBy("traits").agg(
        *(F.sum(shrinkage * F.col(name)).alias(name) for name in ("n", "total"))
    )
    sets = materialize(sets, "trait-sets")
    targets, metrics = materialize_and_measure(
        _sum_by_trait(sets, "total"), "trait-totals", n=F.count("*")
    )
    solve = (
        _solve_directly
        if metrics["n"] <= max_collected_traits
        else _solve_by_conjugate_gradients
    )
    set_weights = materialize(
        _sum_by_trait_set(sets, solve(sets, targets, lam)).drop("n"), "set-weights"
    )
    return lookup(movies, set_weights, "traits").selectExpr(
        "item_id",
        "n",
        f"{sql_double(model.mu)} + value AS trait_rating",
        f"trait_rating + (total - n * value) / (n + {sql_double(lam)}) AS estimate",
    )


def _sum_by_trait(sets: DataFrame, value_expr: str) -> DataFrame:
    """For each ``trait``, sum ``value_expr`` over the trait sets that contain it."""
    return (
        sets.withColumn("trait", F.explode("traits"))
        .groupBy("trait")
        .agg(F.expr(f"sum({value_expr}) AS value"))
    )


def _sum_by_trait_set(sets: DataFrame, trait_values: DataFrame) -> DataFrame:
    """Return each set of ``traits`` with its ``n`` and the sum of ``value`` over its traits."""
    exploded_df = lookup(
        sets.select("traits", "n", F.explode("traits").alias("trait")),
        trait_values,
        "trait",
    )
    return exploded_df.groupBy("traits", "n").agg(F.sum("value").alias("value"))


def _solve_directly(sets: DataFrame, targets: DataFrame, lam: float) -> DataFrame:
    rhs = dict(targets.collect())
    trait_index = {trait: index for index, trait in enumerate(rhs)}
    matrix = lam * np.eye(len(trait_index))
    trait_pairs = sets.withColumn("row", F.explode("traits")).withColumn(
        "column", F.explode("traits")
    )
    for row, column, n in (
        trait_pairs.groupBy("row", "column").agg(F.sum("n")).collect()
    ):
        matrix[trait_index[row], trait_index[column]] += n
    weights = np.linalg.solve(matrix, list(rhs.values()))
    return small_table(
        sets.sparkSession,
        zip(trait_index, weights.tolist()),
        "trait string, value double",
    )


def _solve_by_conjugate_gradients(
    sets: DataFrame, targets: DataFrame, lam: float
) -> DataFrame:
    """Solve the normal equations with a Jacobi (diagonal) preconditioner, which balances common and rare traits."""
    diagonal = _sum_by_trait(sets, "n").selectExpr(
        "trait", f"value + {sql_double(lam)} AS diagonal"
    )
    state = targets.join(diagonal, "trait").selectExpr(
        "trait", "diagonal", "0D AS x", "value AS residual", "0D AS way"
    )
    initial_error = prev_error = None
    while True:
        state, metrics = materialize_and_measure(
            state, "state", error=F.expr("sum(residual * residual / diagonal)")
        )
        error = metrics["error"] or 0.0
        initial_error = initial_error or error
        prev_error = prev_error or error
        if error <= TOLERANCE**2 * initial_error:
            return state.selectExpr("trait", "x AS value")
        state = state.withColumn(
            "way",
            F.expr(f"residual / diagonal + {sql_double(error / prev_error)} * way"),
        )
        matvec_df = _sum_by_trait(
            _sum_by_trait_set(sets, state.selectExpr("trait", "way AS value")),
            "n * value",
        )
        state = state.join(matvec_df, "trait").withColumn(
            "image", F.expr(f"value + {sql_double(lam)} * way")
        )
        state, metrics = materialize_and_measure(
            state, "images", curvature=F.expr("sum(way * image)")
        )
        step_size = sql_double(error / metrics["curvature"])
        prev_error = error
        update_exprs = (
            f"x + {step_size} * way AS x",
            f"residual - {step_size} * image AS residual",
        )
        state = state.selectExpr("trait", "diagonal", *update_exprs, "way")
