"""Overall and segmented model error metrics. ``scored_df`` inputs come from :mod:`halfstar.operators.scoring`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels
from halfstar.functions.metrics import count_missing, rmse, score_band, strict_rmse
from halfstar.functions.stars import (
    BIN_WIDTH,
    MAX_RATING,
    MIN_RATING,
    bin_number,
    clamp,
    is_in_rating_range,
)
from halfstar.operators.effects import (
    DEFAULT_LAM,
    ID_TERMS,
    ITEM,
    USER,
    EffectModel,
    Term,
    was_fitted,
)
from halfstar.operators.fitting import fit_variants
from halfstar.operators.joins import (
    fits_broadcast,
    lookup,
    prefilter_by_keys,
    materialize_unless_small,
)
from halfstar.operators.profiling import QUANTILE_ACCURACY
from halfstar.operators.reports import merge_single_rows
from halfstar.operators.scoring import score_holdout
from halfstar.operators.splits import coverage_status
from halfstar.sources.scratch import materialize

ERROR_PERCENTILES = (25, 50, 75, 90, 95, 99)


def summarize_error(scored_df: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``n_missing`` predictions, the strict ``rmse``, ``rmse_scored`` and ``score``.

    ``rmse_scored`` excludes rows with a missing prediction.
    """
    prediction = F.col("prediction")
    return scored_df.agg(
        F.count("*").alias("n"),
        count_missing(prediction).alias("n_missing"),
        strict_rmse(prediction).alias("rmse"),
        rmse(prediction).alias("rmse_scored"),
    ).withColumn("score", score_band(F.col("rmse")))


def evaluate_clamping(train: DataFrame, unclamped_df: DataFrame) -> DataFrame:
    """Return one row with the training rating range, the prediction range, and the raw and clamped RMSE."""
    rating_range_df = train.filter(is_in_rating_range()).selectExpr(
        "min(rating) AS min_rating", "max(rating) AS max_rating"
    )
    prediction = F.col("prediction")
    metrics_df = unclamped_df.agg(
        F.count("*").alias("n"),
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
        F.count_if(prediction < MIN_RATING).alias("n_below"),
        F.count_if(prediction > MAX_RATING).alias("n_above"),
        strict_rmse(prediction).alias("rmse_raw"),
        strict_rmse(clamp(prediction)).alias("rmse_clamped"),
    )
    return merge_single_rows(
        [metrics_df, rating_range_df],
        ["n", *rating_range_df.columns, *metrics_df.columns[1:]],
    )


def compute_error_by_genre(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per individual ``genre``. Rows without a genre are grouped under null."""
    exploded_df = scored_df.withColumn(
        "genre", F.explode_outer(genre_labels(F.col("genres")))
    )
    return exploded_df.groupBy("genre").agg(
        F.count("*").alias("n"),
        rmse(F.col("prediction")).alias("rmse"),
        F.expr("avg(abs(prediction - rating)) AS mae"),
        F.expr("avg(prediction - rating) AS mean_error"),
    )


def compute_error_by_support(
    train: DataFrame, holdout: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute the RMSE of the movie and user model with and without shrinkage.

    Rows are grouped by the order of magnitude of the movie's and the user's training rating counts.
    """
    unregularized_model, regularized_model = fit_variants(
        train, None, ID_TERMS, [dict.fromkeys(ID_TERMS, value) for value in (0, lam)]
    )

    def support_bin_sql(term: Term) -> str:
        """Return SQL that rounds the count down to a power of ten. Counting digits is exact, unlike a logarithm."""
        return f"bigint(rpad('1', length(string({term.count_column})), '0'))"

    scored_df = score_holdout(regularized_model, holdout, clamped=False)
    return scored_df.groupBy(
        F.expr(f"{support_bin_sql(ITEM)} AS movie_support"),
        F.expr(f"{support_bin_sql(USER)} AS user_support"),
    ).agg(
        F.count("*").alias("n"),
        rmse(unregularized_model.prediction).alias("rmse_plain"),
        rmse(regularized_model.prediction).alias("rmse_shrunk"),
    )


def compute_error_by_coverage(
    model: EffectModel, holdout: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Compare model and global-mean RMSE on all valid rows, by whether the user and movie were seen in training."""
    status = coverage_status(was_fitted(USER), was_fitted(ITEM)).alias("status")
    enriched_df = model.attach(holdout.filter(is_in_rating_range()), catalog)
    return enriched_df.groupBy(status).agg(
        F.count("*").alias("n"),
        rmse(model.mean).alias("rmse_mean"),
        rmse(clamp(model.fallback)).alias("rmse_model"),
    )


def compute_error_by_overlap(train: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute the RMSE of scored holdout rows, grouped by their ``overlap`` with the training set.

    ``overlap`` is ``same_rating`` if the training set has the same user, movie and rating, ``same_pair`` if it has
    the user-movie pair with different ratings only, and ``none`` otherwise.
    """
    pair_keys = ["user_id", "item_id"]
    scored_df = materialize(
        scored_df.select(*pair_keys, "rating", "prediction"), "scored"
    )
    holdout_pairs_df = materialize_unless_small(scored_df.select(*pair_keys).distinct())
    train = train.filter(is_in_rating_range())
    candidates_df = (
        train
        if fits_broadcast(holdout_pairs_df)
        else prefilter_by_keys(train, holdout_pairs_df)
    )
    overlap_df = (
        lookup(candidates_df, holdout_pairs_df, pair_keys, "semi", keys_from=train)
        .select(*pair_keys, "rating")
        .distinct()
    )
    overlap_df = materialize(overlap_df, "repeated")

    same_pair_df = (
        overlap_df.select(*pair_keys)
        .distinct()
        .withColumn("by_pair", F.lit("same_pair"))
    )
    same_rating_df = overlap_df.withColumn("by_rating", F.lit("same_rating"))
    flagged_df = lookup(
        lookup(scored_df, same_pair_df, pair_keys),
        same_rating_df,
        [*pair_keys, "rating"],
        keys_from=scored_df,
    )
    overlap = F.expr("coalesce(by_rating, by_pair, 'none') AS overlap")
    return flagged_df.groupBy(overlap).agg(
        F.count("*").alias("n"), rmse(F.col("prediction")).alias("rmse")
    )


def compute_calibration(scored_df: DataFrame, width: float = BIN_WIDTH) -> DataFrame:
    """Compare the mean prediction with the mean rating in each non-empty prediction bin."""
    prediction = F.col("prediction")
    return scored_df.groupBy(
        (bin_number(prediction, width) * float(width)).alias("bin_center")
    ).agg(
        F.count("*").alias("n"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        rmse(prediction).alias("rmse"),
    )


def compute_error_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Return one row per percentile ``pct`` with the total row count ``n`` and the approximate ``abs_error``."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles_df = scored_df.agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            F.expr("abs(prediction - rating)"), probabilities, QUANTILE_ACCURACY
        ).alias("errors"),
    )
    exploded_df = quantiles_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct")
    )
    return exploded_df.selectExpr("pct", "n", "errors[position] AS abs_error")
