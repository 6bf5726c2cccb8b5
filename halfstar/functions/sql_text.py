"""Helpers for building Spark SQL expression strings.

Expressions with one element per model or factor can contain thousands of operators. They are built as SQL strings
because the ``Column`` API would make a separate JVM call for each operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_double(number: float | None) -> str:
    """Format an exact double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return "CAST(NULL AS DOUBLE)" if number is None else f"{float(number)!r}D"


def sql_array(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"


def sql_array_from_template(template: str, length: int) -> str:
    """Build an array expression by repeating the template, replacing ``{0}`` with each element's index."""
    return sql_array(template.format(index) for index in range(length))
