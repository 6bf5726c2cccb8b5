"""Prediction error metrics and scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RMSE grading bands as (lower bound, label), ordered from worst to best.
SCORE_BANDS = (
    (0.9, "5 points"),
    (0.8655, "10 points"),
    (0.865, "15 points"),
    (0.8649, "20 points"),
    (0.0, "25 points"),
)


def squared_error(prediction: Column, label: str = "rating") -> Column:
    return F.pow(prediction - F.col(label), 2)


def rmse(prediction: Column, label: str = "rating") -> Column:
    """Aggregate function: return the root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg(squared_error(prediction, label)))


def count_missing(value: Column) -> Column:
    """Aggregate function: count null values."""
    return F.count_if(value.isNull())


def strict_rmse(prediction: Column, label: str = "rating") -> Column:
    """Aggregate function: like :func:`rmse`, but null if any prediction is null, so skipped rows can't hide errors."""
    return F.when(count_missing(prediction) == 0, rmse(prediction, label))


def round_score(score: Column) -> Column:
    """Round a score to nine decimal places so floating-point summation order doesn't affect ties."""
    return F.rint(score * 1e9) / 1e9


def score_band(error: Column) -> Column:
    """Map an RMSE to its grading band label. Null input returns null."""
    return F.coalesce(
        *(F.when(error >= lower_bound, label) for lower_bound, label in SCORE_BANDS)
    )
