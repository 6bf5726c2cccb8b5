"""Column expressions for parsing movie titles and genres in the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.parsing import parse_integer

GENRE_SEPARATOR = r"\|"


def release_year(title: Column) -> Column:
    """Parse the year from the four characters before the title's last, as in ``Vorn (1995)``; null if not an integer.

    Extraction is purely positional, so ``Vorn 2149`` yields 214. The catalog audit reports such titles.
    """
    return parse_integer(F.substring(title, -5, 4)).cast("int")


def genre_tokens(genres: Column) -> Column:
    """Split a genres string into raw tokens, including empty and duplicate ones. Null input returns null."""
    return F.split(genres, GENRE_SEPARATOR)


def genre_labels(genres: Column) -> Column:
    """Return the distinct non-empty tokens of a genres string. Null input returns null."""
    return F.array_remove(F.array_distinct(genre_tokens(genres)), "")
