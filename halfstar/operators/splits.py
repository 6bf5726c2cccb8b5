"""Create holdout splits in which every user and movie also appears in the training data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import lookup, materialize_unless_small
from halfstar.operators.sampling import DEFAULT_SEED, mark_stratified_draw
from halfstar.sources.scratch import materialize

VALIDATION_FRACTION = 0.1
TEST_FRACTION = 0.2
COVERED = "covered"


class Split(NamedTuple):
    """Unsampled and sampled rows. Both have the rating columns, ``stratum``, ``drawn`` and the ``split`` name."""

    undrawn: DataFrame
    drawn: DataFrame

    def rows(self) -> DataFrame:
        return self.undrawn.union(self.drawn)


def coverage_status(user_is_known: Column, movie_is_known: Column) -> Column:
    return (
        F.when(user_is_known & movie_is_known, COVERED)
        .when(movie_is_known, "new_user")
        .when(user_is_known, "new_movie")
        .otherwise("both_new")
    )


def add_coverage_status(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add a ``status`` column indicating whether a row's user and movie each appear in the valid rows of ``train``.

    Flagging identifies covered and uncovered rows in one pass. Deriving the uncovered rows by set difference would
    require another null-safe join on all columns.
    """
    keys = train.filter(is_in_rating_range()).selectExpr(
        "stack(2, true, user_id, false, item_id) AS (is_user, id)"
    )
    keys = materialize(keys.distinct(), "known-keys")
    users = keys.filter("is_user").selectExpr("id AS user_id", "true AS user_id_known")
    # The movies are usually small enough to broadcast, but the planner needs a separate table to estimate their size.
    movies = materialize_unless_small(keys.filter("NOT is_user")).selectExpr(
        "id AS item_id", "true AS item_id_known"
    )
    flagged_df = lookup(
        lookup(holdout, movies, "item_id"), users, "user_id", keys_from=holdout
    )
    status = coverage_status(
        F.expr("user_id_known IS NOT NULL"), F.expr("item_id_known IS NOT NULL")
    )
    return flagged_df.select(*holdout.columns, status.alias("status"))


def split_off_validation(
    ratings: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> Split:
    """Split into ``dev`` and ``validation``. Sampled rows with an unseen user or movie are reassigned to ``dev``."""
    return _split(
        ratings, fraction, seed, undrawn="dev", covered="validation", uncovered="dev"
    )


def split_off_test(
    ratings: DataFrame, fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Split:
    """Split into ``train`` and ``test``. Sampled rows with an unseen user or movie are labeled ``dropped``."""
    return _split(
        ratings, fraction, seed, undrawn="train", covered="test", uncovered="dropped"
    )


def _split(
    ratings: DataFrame,
    fraction: float,
    seed: int,
    undrawn: str,
    covered: str,
    uncovered: str,
) -> Split:
    flagged_df = mark_stratified_draw(ratings, fraction, seed, purpose=covered)
    train = flagged_df.filter("NOT drawn")
    split_expr = f"IF(status = '{COVERED}', '{covered}', '{uncovered}') AS split"
    holdout = add_coverage_status(flagged_df.filter("drawn"), train).selectExpr(
        *flagged_df.columns, split_expr
    )
    return Split(train.withColumn("split", F.lit(undrawn)), holdout)
