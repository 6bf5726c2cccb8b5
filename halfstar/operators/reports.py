"""Combine separately computed results into a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by column name, prepending a ``label_column`` with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()),
    )


def union_with_missing_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def merge_single_rows(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Merge single-row DataFrames into one row, taking each of ``columns`` from the DataFrame that contains it."""
    return union_with_missing_columns(dfs).selectExpr(
        *(f"max({column}) AS {column}" for column in columns)
    )
