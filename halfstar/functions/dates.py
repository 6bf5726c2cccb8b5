"""Date and time expressions on epoch seconds, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59. Values outside this range have no valid date.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def epoch_day(ts: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return floor_div(ts, SECONDS_PER_DAY)


def epoch_to_timestamp(ts: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(ts)
    )


def epoch_to_utc_date(ts: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.date_from_unix_date(
        F.when(ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_day(ts)).cast(
            "int"
        )
    )


def month_of_year(ts: Column) -> Column:
    """Extract the month (1 to 12) from epoch seconds, or null outside the years 1 to 9999."""
    return F.month(epoch_to_utc_date(ts))


def timestamp_to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date. Unlike ``to_date``, this ignores the session time zone."""
    days = floor_div(F.unix_micros(timestamp), SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_from_unix_date(days.cast("int"))


def is_plausible_epoch(ts: Column) -> Column:
    """Check that epoch seconds are positive and within the date range. Devices without a clock report 0 or -1."""
    return ts.between(1, MAX_EPOCH_SECONDS)
