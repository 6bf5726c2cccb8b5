"""Score holdout ratings or prediction requests with an additive model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import clamp, is_in_rating_range
from halfstar.operators.effects import ID_TERMS, EffectModel, Term, was_fitted


def score_holdout(
    model: EffectModel,
    holdout: DataFrame,
    catalog: DataFrame | None = None,
    *,
    required: Sequence[Term] = ID_TERMS,
    clamped: bool = True,
) -> DataFrame:
    """Return valid rows whose ``required`` keys were seen in training, with model effects and a ``prediction``."""
    scorable_df = model.attach(holdout.filter(is_in_rating_range()), catalog).filter(
        was_fitted(*required)
    )
    return scorable_df.withColumn(
        "prediction", clamp(model.prediction) if clamped else model.prediction
    )


def score_requests(
    model: EffectModel, requests: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add the ``n_unseen`` key count, a ``prediction`` (null if any key is unseen) and a ``fallback`` to each row."""
    n_unseen = F.expr(
        " + ".join(f"int({term.count_column} IS NULL)" for term in model.terms)
    )
    return model.attach(requests, catalog).select(
        *requests.columns,
        n_unseen.alias("n_unseen"),
        clamp(model.prediction).alias("prediction"),
        clamp(model.fallback).alias("fallback"),
    )
