"""K-fold cross-validation of the movie and user model, evaluating all folds and shrinkage values in the same passes.

Each movie's row holds its out-of-fold totals for every fold. A rating is exploded into the folds that it helps to
predict only after the shuffles, just before a partial aggregation. Large inputs are bucketed by user, so that the wide
per-user totals can be joined without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.sql_text import sql_array, sql_double, sql_array_from_template
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import (
    choose_bucket_count,
    repartition_with_salting,
    lookup,
)
from halfstar.operators.layout import CO_PARTITIONED_JOIN_CONF
from halfstar.operators.tuning import LAM_GRID, Loss
from halfstar.session import session_defaults
from halfstar.sources.scratch import materialize_and_measure, materialize_in_buckets

N_FOLDS = 5


def cross_validate(
    ratings: DataFrame, lams: Sequence[float] = LAM_GRID, n_folds: int = N_FOLDS
) -> list[Loss]:
    """Return the unclamped loss per shrinkage value, pooled over all folds and excluding cold-start rows.

    The fold is derived from the user and movie ids, so duplicate ratings of a pair never leak from train to test.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_sql = f"int((pmod(user_id, {n_folds}) + pmod(item_id, {n_folds})) % {n_folds}) AS fold"
    with_folds = ratings.filter(is_in_rating_range()).selectExpr(
        "user_id", "item_id", "rating", fold_sql
    )
    movie_totals, means = _compute_out_of_fold_totals(with_folds, n_folds)
    joined = lookup(with_folds, movie_totals, "item_id")
    if n_buckets := choose_bucket_count(ratings, "user_id"):
        partitioned = joined.drop("item_id").repartition(n_buckets, "user_id")
        partitioned = joined = materialize_in_buckets(
            partitioned, "user_id", n_buckets, "ratings-by-user"
        )
    else:
        partitioned = repartition_with_salting(joined, "user_id", keys_from=with_folds)

    all_folds = F.expr(f"explode(sequence(0, {n_folds - 1}))")
    train_df = partitioned.withColumn("held_out", all_folds).filter("held_out != fold")
    user_sums_sql = sql_array(
        f"sum(deviation - item_sum / (item_n + {sql_double(lam)}))" for lam in lams
    )
    user_totals = (
        _centre_on_training_mean(train_df, "held_out", means)
        .groupBy("user_id", "fold")
        .agg(F.count("*").alias("user_n"), F.expr(user_sums_sql).alias("user_sum"))
    )

    test_df = _centre_on_training_mean(joined, "fold", means).filter("item_n > 0")
    effects = F.expr("item_sum / (item_n + lam) + user_sum[slot] / (user_n + lam)")
    metrics = (
        lookup(test_df, user_totals, ["user_id", "fold"], "inner", keys_from=with_folds)
        .selectExpr(
            "*", f"posexplode({sql_array(map(sql_double, lams))}) AS (slot, lam)"
        )
        .groupBy("slot")
        .agg(F.count("*"), rmse(effects, label="deviation"))
    )
    with session_defaults(ratings.sparkSession, CO_PARTITIONED_JOIN_CONF):
        losses = {slot: Loss(n, error) for slot, n, error in metrics.collect()}
    return [losses.get(slot, Loss()) for slot in range(len(lams))]


def _compute_out_of_fold_totals(
    df: DataFrame, n_folds: int
) -> tuple[DataFrame, list[float | None]]:
    """Return per-movie ``counts`` and ``totals`` arrays and the global means, where index ``i`` excludes fold ``i``."""
    movie_totals = df.groupBy("item_id").agg(
        F.expr(sql_array_from_template("count_if(fold != {0})", n_folds)).alias(
            "counts"
        ),
        F.expr(
            sql_array_from_template("sum(IF(fold != {0}, rating, 0))", n_folds)
        ).alias("totals"),
    )
    movie_totals, metrics = materialize_and_measure(
        movie_totals,
        "movie-totals",
        counts=F.expr(sql_array_from_template("sum(counts[{0}])", n_folds)),
        totals=F.expr(sql_array_from_template("sum(totals[{0}])", n_folds)),
    )
    return movie_totals, [
        total / n if n else None
        for n, total in zip(metrics["counts"], metrics["totals"])
    ]


def _centre_on_training_mean(
    df: DataFrame, fold_col: str, means: Sequence[float | None]
) -> DataFrame:
    """Centre the rating and movie totals on the training mean that excludes the fold in ``fold_col``."""
    mu = f"{sql_array(map(sql_double, means))}[{fold_col}]"
    return df.selectExpr(
        "user_id",
        f"{fold_col} AS fold",
        f"rating - {mu} AS deviation",
        f"counts[{fold_col}] AS item_n",
        f"totals[{fold_col}] - counts[{fold_col}] * {mu} AS item_sum",
    )
