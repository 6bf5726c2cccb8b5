"""Jointly fit movie and user effects to minimize the regularized squared error, independent of fitting order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_double
from halfstar.operators.effects import DEFAULT_LAM, ITEM, EffectModel
from halfstar.operators.fitting import fit_effects
from halfstar.operators.layout import PartitionedRatings, laid_out
from halfstar.sources.scratch import (
    RotatingScratch,
    materialize,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

TOLERANCE = 5e-4
MAX_ITERATIONS = 500


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``term``, ``key_id``, ``n`` and ``effect``, with each effect within ``tolerance`` of its conditional optimum.

    User and movie effects are fitted by alternating least squares. That converges slowly on its own, so each new set
    of movie effects is extrapolated from the last two (Anderson acceleration of depth one), which roughly halves the
    number of passes.
    """
    initial_model = fit_effects(ratings, terms=[ITEM], lam=lam)
    with laid_out(ratings) as layout:
        return _iterate_until_converged(
            layout, initial_model, lam, tolerance, max_iterations
        )


def _iterate_until_converged(
    layout: PartitionedRatings,
    initial_model: EffectModel,
    lam: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    def solve_effects(fixed_df: DataFrame, fixed_key: str, key: str) -> DataFrame:
        optimum_sql = f"sum(rating - {sql_double(initial_model.mu)} - effect) / (count(*) + {sql_double(lam)})"
        joined_df = layout.with_table(fixed_df.select(fixed_key, "effect"), fixed_key)
        return layout.totals(
            joined_df, key, F.count("*").alias("n"), F.expr(optimum_sql).alias("best")
        )

    items_df = (
        initial_model[ITEM]
        .by_key()
        .selectExpr("*", "effect AS last_best", "0D AS last_step")
    )
    scratch = RotatingScratch(items_df.sparkSession)
    for iteration in range(max_iterations):
        with scratch.step():
            users_df = materialize(
                solve_effects(items_df, "item_id", "user_id").withColumnRenamed(
                    "best", "effect"
                ),
                "users",
            )
            refit_df = solve_effects(users_df, "user_id", "item_id").join(
                items_df.drop("n"), "item_id"
            )
            refit_df, metrics = materialize_and_measure(
                refit_df.withColumn("step", F.expr("best - effect")),
                "items",
                longest_step=F.expr("coalesce(max(abs(step)), 0D)"),
                along=F.expr(
                    f"sum((n + {sql_double(lam)}) * step * (step - last_step))"
                ),
                change=F.expr(
                    f"sum((n + {sql_double(lam)}) * pow(step - last_step, 2))"
                ),
            )
        log.info(
            "iteration %d moves movie effects by up to %.2g",
            iteration,
            metrics["longest_step"],
        )
        if metrics["longest_step"] <= tolerance:
            return items_df.selectExpr(
                "'item' AS term", "item_id AS key_id", "n", "effect"
            ).union(users_df.selectExpr("'user'", "user_id", "n", "effect"))
        # Blend the current and previous refits with the coefficient that minimizes the weighted norm of their combined step.
        mixing_coef = (
            metrics["along"] / metrics["change"]
            if iteration and metrics["change"]
            else 0.0
        )
        extrapolated_sql = (
            f"best - {sql_double(mixing_coef)} * (best - last_best) AS effect"
        )
        items_df = refit_df.selectExpr(
            "item_id", "n", extrapolated_sql, "best AS last_best", "step AS last_step"
        )
    raise RuntimeError(f"effects did not settle within {max_iterations} iterations")
