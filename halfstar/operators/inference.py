"""Statistical inference on holdout results: confidence intervals, significance, regression weights and noise."""

from __future__ import annotations

import math
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import squared_error
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import EffectModel
from halfstar.operators.sampling import (
    DEFAULT_SEED,
    HASH_RANGE,
    number_copies,
    random_key,
)
from halfstar.operators.scoring import score_holdout
from halfstar.session import get_shuffle_partitions
from halfstar.sources.tables import RATING_COLUMNS, small_table

N_RESAMPLES = 500
# The probability of drawing a row more than this many times in one resample is below 1e-10.
MAX_DRAWS = 12


def bootstrap_rmse(
    scored_df: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with ``n``, ``rmse`` and the bootstrap percentile interval from ``ci_low`` to ``ci_high``.

    Uses a Poisson bootstrap: each row's draw count is sampled independently, so all resamples are computed in one
    pass and each task shuffles only one partial sum per resample.
    """
    errors_df = scored_df.select(
        *RATING_COLUMNS, squared_error(F.col("prediction")).alias("squared_error")
    )
    key = random_key([*RATING_COLUMNS, "copy_no"], seed, "bootstrap")
    keyed_df = number_copies(errors_df).select("squared_error", key.alias("key"))
    keyed_df = keyed_df.repartition(
        get_shuffle_partitions(scored_df.sparkSession), "key"
    )

    hash_min, hash_max = HASH_RANGE
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(MAX_DRAWS)
    )
    when_clauses = " ".join(
        f"WHEN luck < {hash_min + int(p * (hash_max - hash_min))}L THEN {draws}"
        for draws, p in enumerate(poisson_cdf)
    )
    # Resample 0 is the original sample, with every row drawn exactly once.
    resamples_df = (
        keyed_df.withColumn("resample", F.expr(f"explode(sequence(0, {n_resamples}))"))
        .withColumn("luck", F.xxhash64("key", "resample"))
        .withColumn(
            "draws",
            F.expr(
                f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE {MAX_DRAWS} END"
            ),
        )
        .groupBy("resample")
        .agg(
            F.sum("draws").alias("n"),
            F.expr("sqrt(try_divide(sum(draws * squared_error), sum(draws))) AS rmse"),
        )
    )
    tail_prob = (1 - confidence) / 2
    return resamples_df.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample = 0), 0) AS n",
        "max(rmse) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(IF(resample > 0, rmse, NULL), {tail_prob!r}D) AS ci_low",
        f"percentile(IF(resample > 0, rmse, NULL), {1 - tail_prob!r}D) AS ci_high",
    )


def compute_gain_per_term(
    model: EffectModel, holdout: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Compute the MSE reduction from adding each ``term``, with its ``standard_error`` and ``z`` score.

    The comparison is paired: models with and without the term are scored on the same rows, which cancels most of the
    noise. A user's rows are not independent, so the standard error is clustered by user.
    """
    error_exprs = [
        f"pow(rating - ({model.first(n_terms).sql}), 2)"
        for n_terms in range(len(model.terms) + 1)
    ]
    gain_entries = ", ".join(
        f"'{term.name}', sum({a} - {b})"
        for term, (a, b) in zip(model.terms, pairwise(error_exprs))
    )
    user_gains_df = (
        score_holdout(model, holdout, catalog, required=model.terms)
        .groupBy("user_id")
        .agg(F.count("*").alias("size"), F.expr(f"map({gain_entries}) AS gains"))
        .selectExpr("size", "explode(gains) AS (term, gain)")
    )
    mean = "(sum(gain) / sum(size))"
    sum_of_squares = f"sum(gain * gain) - 2 * {mean} * sum(gain * size) + pow({mean}, 2) * sum(pow(size, 2))"
    variance = f"greatest({sum_of_squares}, 0) * try_divide(count(*), count(*) - 1)"
    return (
        user_gains_df.groupBy("term")
        .agg(
            F.sum("size").alias("n"),
            F.count("*").alias("n_users"),
            F.expr(mean).alias("mse_gain"),
            F.expr(f"sqrt({variance}) / sum(size)").alias("standard_error"),
        )
        .withColumn("z", F.try_divide("mse_gain", "standard_error"))
    )


def fit_blend_weights(
    model: EffectModel, holdout: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Fit an intercept and a least-squares ``weight`` per ``term`` to predict a rating's deviation from mu.

    The rows are reduced to the normal equations in one pass. The minimum-norm solution is used because it exists
    even if an effect is constant or collinear with another.
    """
    names = ["intercept", *(term.name for term in model.terms)]
    value_exprs = [
        "1D",
        *(effect.sql for effect in model.effects),
        f"rating - {model.first(0).sql}",
    ]
    design_df = score_holdout(model, holdout, catalog, required=model.terms).selectExpr(
        *(f"{expr} AS x{index}" for index, expr in enumerate(value_exprs))
    )
    index_pairs = list(combinations_with_replacement(range(len(value_exprs)), 2))
    means = design_df.selectExpr(
        *(f"avg(x{row} * x{column})" for row, column in index_pairs)
    ).first()

    weights = [None] * len(names)
    if means[0] is not None:
        moments = np.zeros((len(value_exprs), len(value_exprs)))
        for (row, column), mean in zip(index_pairs, means):
            moments[row, column] = moments[column, row] = mean
        weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[
            0
        ].tolist()
    return small_table(
        holdout.sparkSession, zip(names, weights), "term string, weight double"
    )


def estimate_noise_floor(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_pairs``, ``n_changed`` and ``noise_rmse`` for user-movie pairs rated more than once.

    ``noise_rmse`` is the pooled within-pair standard deviation. Exact duplicate rows are not independent ratings,
    so they are deduplicated first.
    """
    deduplicated_df = (
        ratings.filter(is_in_rating_range()).select(*RATING_COLUMNS).distinct()
    )
    pair_stats_df = deduplicated_df.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"), F.var_samp("rating").alias("variance")
    )
    return pair_stats_df.filter("n > 1").selectExpr(
        "count(*) AS n_pairs",
        "count_if(variance > 0) AS n_changed",
        "sqrt(sum((n - 1) * variance) / sum(n - 1)) AS noise_rmse",
    )
