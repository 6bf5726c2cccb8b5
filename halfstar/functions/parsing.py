"""Strict parsers for text fields. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts also accept exponents, 'NaN', tabs and type suffixes. In Java, \d matches only ASCII digits.
INTEGER = r" *[+-]?\d+ *"
DECIMAL_PATTERN = r" *[+-]?\d+(?:\.\d+)? *"

HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
MINUTE_SECOND_PATTERN = r"[0-5]\d"
TIME_PATTERN = f"{HOUR_PATTERN}:{MINUTE_SECOND_PATTERN}:{MINUTE_SECOND_PATTERN}"
ZONE_OFFSET_PATTERN = rf"(?:Z|[+-](?:(?:0\d|1[0-7]):{MINUTE_SECOND_PATTERN}|18:00))"
TIMESTAMP_FORMAT_PATTERNS = (
    rf"\d\d\d\d-\d\d-\d\d {TIME_PATTERN}",
    rf"\d\d\d\d/\d\d/\d\d {TIME_PATTERN}",
    rf"\d\d\d\d\d\d\d\d{HOUR_PATTERN}{MINUTE_SECOND_PATTERN}{MINUTE_SECOND_PATTERN}",
    rf"\d\d\d\d-\d\d-\d\dT{TIME_PATTERN}{ZONE_OFFSET_PATTERN}?",
)
TIMESTAMP_PATTERN = f"(?!0000)(?:{'|'.join(TIMESTAMP_FORMAT_PATTERNS)})"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Avoids ``$``, which would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, allowing leading and trailing spaces."""
    return F.when(matches(text, INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part as a double."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def split_fields(line: Column, separator: str, at_most: int = -1) -> Column:
    """Split on a literal separator, ignoring quoting. If ``at_most`` is set, the last field holds the remainder."""
    return F.split(line, re.escape(separator), at_most)


def parse_timestamp(text: Column) -> Column:
    """Parse a second-precision timestamp matching ``TIMESTAMP_FORMAT_PATTERNS``. The offset defaults to UTC."""
    trimmed = F.trim(text)
    valid = F.when(matches(trimmed, TIMESTAMP_PATTERN), trimmed)
    digits = F.regexp_replace(valid, r"\D", "")
    year = F.substring(digits, 1, 4).cast("int")
    month_to_second = [
        F.substring(digits, start, 2).cast("int") for start in (5, 7, 9, 11, 13)
    ]
    zone = F.coalesce(
        F.regexp_substr(valid, F.lit(rf"{ZONE_OFFSET_PATTERN}\z")), F.lit("Z")
    )
    return F.try_make_timestamp(year, *month_to_second, zone)
