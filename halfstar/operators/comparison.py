"""Comparison of the study's eight incremental models, and the three ways of fitting the final one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import score_band
from halfstar.operators.effects import (
    DEFAULT_LAM,
    GENRES,
    ITEM,
    MONTH,
    USER,
    YEAR,
    EffectModel,
)
from halfstar.operators.fitting import fit_effects
from halfstar.operators.tuning import Sweep
from halfstar.sources.tables import small_table

# The names of the eight compared models, in order.
METHODS = (
    "Average rating",
    "Movie effects",
    "Movie + User effects",
    "Movie + User + Genre effects",
    "Movie + User + Genre + Year effects",
    "Movie + User + Genre + Year + Month effects",
    "Regularization",
    "Adjusting max and min values",
)


def build_comparison_table(spark: SparkSession, sweep: Sweep) -> DataFrame:
    """Return ``step``, ``method``, ``mu``, ``lam``, ``rmse`` and ``score`` for the eight models, in step order.

    Steps 1 to 6 start from the mean and add one unregularized effect at a time, step 7 is the tuned model, and step 8
    clamps its predictions. All results come from a single sweep over the five terms, whose grid must start at 0.
    """
    if sweep.lams[0] != 0:
        raise ValueError("the unshrunken models need a sweep whose grid starts at 0")
    lam = sweep.lams[sweep.chosen]
    tuned_loss = sweep.losses[sweep.chosen]
    results = [
        *((0.0, loss.rmse) for loss in sweep.ladder),
        (lam, tuned_loss.rmse),
        (lam, tuned_loss.rmse_clamped),
    ]
    rows = [
        (step, method, sweep.models[0].mu, *result)
        for step, (method, result) in enumerate(
            zip(METHODS, results, strict=True), start=1
        )
    ]
    table = small_table(
        spark, rows, "step int, method string, mu double, lam double, rmse double"
    )
    return table.withColumn("score", score_band(F.col("rmse")))


def fit_as_published(
    development: DataFrame, catalog: DataFrame, train_mean: float | None, lam: float
) -> EffectModel:
    """Fit the five-effect model, reproducing two quirks of the study's published result.

    It reuses the training set's mean and doesn't subtract the genres effect before fitting the month effect.
    Use :func:`halfstar.operators.fitting.fit_effects` unless you need to match the published result.
    """
    terms = (ITEM, USER, GENRES, YEAR, replace(MONTH, ignores=(GENRES.name,)))
    return fit_effects(development, catalog, terms, lam, base=EffectModel(train_mean))


def fit_on_mixed_sources(
    development: DataFrame,
    train: DataFrame,
    catalog: DataFrame,
    lam: float = DEFAULT_LAM,
) -> EffectModel:
    """Fit the mean and movie effect on the development set, and user, genres and year effects on its train split."""
    movie_model = fit_effects(development, terms=[ITEM], lam=lam)
    return fit_effects(train, catalog, (USER, GENRES, YEAR), lam, base=movie_model)
