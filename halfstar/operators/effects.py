"""The additive rating model: a global mean plus one regularized effect per term.

Terms are fitted once each, in order. The effect of a key value with ``n`` rows is::

    sum(rating - mu - earlier effects) / (n + lam)

This module defines fitted models and applies them to rows; see :mod:`halfstar.operators.fitting` for training.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import release_year
from halfstar.functions.dates import month_of_year
from halfstar.functions.sql_text import sql_double
from halfstar.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    lookup,
    lookup_with_partial_broadcast,
    materialize_unless_small,
)
from halfstar.sources.scratch import materialize

# Default shrinkage (regularization strength) for jobs that don't tune it.
DEFAULT_LAM = 4.75

ID_KEYS = ("item_id", "user_id")
CATALOG_KEYS = ("genres", "release_year")

POPULARITY = "_popularity"


@dataclass(frozen=True)
class Term:
    """A model term with one effect per value of the column ``key``. Null is a regular value, except in id columns.

    :param ignores: names of earlier terms that are not subtracted when this one is fitted.
    """

    name: str
    key: str
    ignores: tuple[str, ...] = ()

    @property
    def count_column(self) -> str:
        return f"{self.name}_n"

    @property
    def sum_column(self) -> str:
        return f"{self.name}_sum"


ITEM = Term("item", "item_id")
USER = Term("user", "user_id")
GENRES = Term("genres", "genres")
YEAR = Term("year", "release_year")
MONTH = Term("month", "rating_month")

ID_TERMS = (ITEM, USER)
ALL_TERMS = (ITEM, USER, GENRES, YEAR, MONTH)


@dataclass(frozen=True)
class Effect:
    """A fitted term. ``table`` has one row per key value, with the term's key, count and sum columns.

    :param slot: this model's index in the sum column, if that column is an array shared by several models.
    """

    term: Term
    lam: float
    table: DataFrame
    slot: int | None = None

    @property
    def sum_sql(self) -> str:
        return slot_sql(self.term.sum_column, self.slot)

    @property
    def sql(self) -> str:
        return f"{self.sum_sql} / ({self.term.count_column} + {sql_double(self.lam)})"

    def totals(self) -> DataFrame:
        """Return the table with only this model's sum."""
        return self.table.selectExpr(
            self.term.key,
            self.term.count_column,
            f"{self.sum_sql} AS {self.term.sum_column}",
        )

    def by_key(self) -> DataFrame:
        """Return one row per fitted key value, with the key, ``n`` and ``effect``."""
        return self.table.selectExpr(
            self.term.key, f"{self.term.count_column} AS n", f"{self.sql} AS effect"
        )


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. Its column expressions apply to DataFrames returned by :meth:`attach`.

    ``mu`` is the mean of ``n_rows`` ratings, or None if there were no ratings.
    """

    mu: float | None
    n_rows: int | None = None
    effects: tuple[Effect, ...] = ()

    def __getitem__(self, term: Term) -> Effect:
        return {effect.term.name: effect for effect in self.effects}[term.name]

    @property
    def terms(self) -> tuple[Term, ...]:
        return tuple(effect.term for effect in self.effects)

    def first(self, n_terms: int) -> EffectModel:
        """Return the model truncated to ``n_terms`` terms. Later terms never affect earlier ones, so it needs no refit."""
        return replace(self, effects=self.effects[:n_terms])

    def alone(self) -> EffectModel:
        """Return a standalone copy whose tables omit the sums of the other models fitted with it."""
        effects = (
            replace(effect, table=materialize_unless_small(effect.totals()), slot=None)
            for effect in self.effects
        )
        return replace(self, effects=tuple(effects))

    def attach(self, rows: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
        return attach_effects(rows, self.effects, catalog)

    @property
    def mean(self) -> Column:
        return F.expr(sql_double(self.mu))

    @property
    def sql(self) -> str:
        return " + ".join(
            [sql_double(self.mu), *(effect.sql for effect in self.effects)]
        )

    @property
    def prediction(self) -> Column:
        """The mean plus all effects, unclamped; null if any key was unseen in training."""
        return F.expr(self.sql)

    @property
    def fallback(self) -> Column:
        """Like :attr:`prediction`, but the effect of an unseen key defaults to 0."""
        return F.expr(
            " + ".join(
                [
                    sql_double(self.mu),
                    *(f"coalesce({effect.sql}, 0D)" for effect in self.effects),
                ]
            )
        )

    @property
    def residual(self) -> Column:
        return F.expr(f"rating - ({self.sql})")


def slot_sql(column: str, slot: int | None) -> str:
    return column if slot is None else f"{column}[{slot}]"


def was_fitted(*terms: Term) -> Column:
    """Return whether the row's key for every given term was seen in training. Requires attached effects."""
    return F.expr(" AND ".join(f"{term.count_column} IS NOT NULL" for term in terms))


def extract_catalog_features(catalog: DataFrame) -> DataFrame:
    """Return each movie's model features. Titles are parsed once per movie and never joined to the ratings."""
    return catalog.select(
        "item_id", "genres", release_year(F.col("title")).alias("release_year")
    )


def build_feature_tables(catalog: DataFrame | None, keys: set[str]) -> list[DataFrame]:
    """Return a list with one per-movie table of the catalog-derived ``keys``, or an empty list if there are none."""
    catalog_keys = [key for key in CATALOG_KEYS if key in keys]
    if catalog_keys and catalog is None:
        raise ValueError(f"a catalog is needed to derive {' and '.join(catalog_keys)}")
    return (
        [extract_catalog_features(catalog).select("item_id", *catalog_keys)]
        if catalog_keys
        else []
    )


def movie_columns(tables: Sequence[DataFrame], popularity_term: Term) -> DataFrame:
    """Outer-join and materialize per-movie tables, adding the count of ``popularity_term`` as ``POPULARITY``."""
    movies = reduce(lambda left, right: left.join(right, ITEM.key, "full"), tables)
    return materialize(
        movies.withColumn(POPULARITY, F.zeroifnull(popularity_term.count_column)),
        "movie-columns",
    )


def add_rating_month(rows: DataFrame, keys: set[str]) -> DataFrame:
    """Add the rating month column if it is in ``keys``."""
    return (
        rows.withColumn(MONTH.key, month_of_year(F.col("ts")))
        if MONTH.key in keys
        else rows
    )


def attach_effects(
    rows: DataFrame,
    effects: Iterable[Effect],
    catalog: DataFrame | None = None,
    extra_keys: Iterable[str] = (),
    were_fitted: bool = False,
) -> DataFrame:
    """Left-join the columns that the effects' expressions need onto ``rows``.

    The effects may belong to several models that were fitted together; each table is still joined only once.
    Keys missing from ``rows``, including ``extra_keys``, are derived from ``ts`` and the catalog.

    If the movie tables are too large to broadcast, only the popular movies are broadcast. Their rows are shuffled at
    most for the user join, and the movie columns are added after it.

    :param were_fitted: whether the effects were fitted on ``rows``, in which case their counts identify the hot keys.
        For streaming input the counts are always used, as the best available estimate.
    """
    tables: dict[str, list[DataFrame]] = {}
    counts: dict[str, DataFrame] = {}
    tables_by_term = {effect.term: effect.table for effect in effects}
    for term, table in tables_by_term.items():
        tables.setdefault(term.key, []).append(table)
        if were_fitted or rows.isStreaming:
            counts[term.key] = table.selectExpr(term.key, f"{term.count_column} AS n")

    missing_keys = {*tables, *extra_keys} - set(rows.columns)
    if features := build_feature_tables(catalog, missing_keys):
        tables = {"item_id": [*features, *tables.pop("item_id", [])], **tables}

    joined = add_rating_month(rows, missing_keys)
    key_sources = dict.fromkeys(rows.columns, rows)
    added_columns = [
        name
        for key in tables
        for table in tables[key]
        for name in table.columns
        if name != key
    ]
    output_columns, join_order = [*joined.columns, *added_columns], _choose_join_order(
        tables
    )
    item_term = next((term for term in tables_by_term if term.key == ITEM.key), None)
    if item_term and should_partially_broadcast(rows, tables[ITEM.key]):

        def join_user_effects(df: DataFrame) -> DataFrame:
            return lookup(
                df,
                tables.get(USER.key, []),
                USER.key,
                keys_from=rows,
                counts=counts.get(USER.key),
            )

        movies = movie_columns(tables[ITEM.key], item_term)
        joined = lookup_with_partial_broadcast(
            joined,
            movies,
            [ITEM.key],
            POPULARITY,
            join_user_effects,
            probe=not were_fitted,
        )
        join_order = [key for key in join_order if key not in ID_KEYS]
    for key in join_order:
        # Hot keys are cheapest to detect in the earliest DataFrame that has the join key.
        key_sources = dict.fromkeys(joined.columns, joined) | key_sources
        skew_hints = {"keys_from": key_sources[key], "counts": counts.get(key)}
        joined = lookup(
            joined, tables[key], key, match_null=key not in ID_KEYS, **skew_hints
        )
    return (
        joined
        if join_order == list(tables)
        else joined.select(*(f"`{name}`" for name in output_columns))
    )


def should_partially_broadcast(rows: DataFrame, tables: Sequence[DataFrame]) -> bool:
    """Return whether to broadcast part of the tables: batch input, broadcasts enabled, and neither side is small."""
    if rows.isStreaming or get_broadcast_threshold(rows.sparkSession) <= 0:
        return False
    return not all(map(fits_broadcast, tables)) and not fits_broadcast(rows)


def _choose_join_order(tables: dict[str, list[DataFrame]]) -> list[str]:
    """Order the join keys. If only the user tables need a shuffle, join them first, while the rows are still narrow."""
    shuffle_keys = [
        key
        for key, key_tables in tables.items()
        if not all(map(fits_broadcast, key_tables))
    ]
    return list(
        dict.fromkeys(
            [*shuffle_keys, *tables] if shuffle_keys == [USER.key] else tables
        )
    )
