"""Constants and column expressions for the star rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings range from 0.5 to 5 stars in half-star steps; histograms use quarter-star bins.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
BIN_WIDTH = 0.25
# Ratings at or above this threshold count as liked.
MIN_LIKED_RATING = 4.0


def is_in_rating_range(column: str = "rating") -> Column:
    """Check whether a rating is within the scale. NaN returns false and null returns null."""
    return F.col(column).between(MIN_RATING, MAX_RATING)


def clamp(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to ``[low, high]``, leaving null and NaN unchanged."""
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def bin_number(value: Column, width: float = BIN_WIDTH) -> Column:
    """Return the index ``k`` of the right-closed bin, centred on ``k * width``, that contains the value."""
    return F.ceil(value / width - 0.5)


def rating_bucket(column: str = "rating") -> Column:
    """Assign a rating to one of a few thousand ordered buckets, used to range-partition work on sorted ratings."""
    return F.expr(f"floor({column} * 1024)")
