"""Model evaluation jobs. Most use ``validation_ratings``, which is held out from training and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import is_in_rating_range
from halfstar.operators import evaluation
from halfstar.operators.comparison import fit_as_published, fit_on_mixed_sources
from halfstar.operators.effects import (
    ALL_TERMS,
    DEFAULT_LAM,
    ITEM,
    USER,
    EffectModel,
    was_fitted,
)
from halfstar.operators.fitting import fit_effects
from halfstar.operators.inference import bootstrap_rmse, estimate_noise_floor
from halfstar.operators.joins import lookup
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.scoring import score_holdout
from halfstar.operators.tuning import sweep_shrinkage
from halfstar.sources.tables import read_table, read_tables


def final_consistent(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Fit the mean and all five effects on the combined train and tuning sets, and report the validation RMSE."""
    train_df, tuning_df, catalog_df = _read_inputs(spark, data_dir)
    model = fit_effects(train_df.union(tuning_df), catalog_df, lam=lam)
    return _compute_final_error(spark, data_dir, model).select(
        "mu", "n", "n_missing", "rmse"
    )


def final_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune shrinkage, refit with the published model's two inconsistencies, and report validation RMSE and score."""
    train_df, tuning_df, catalog_df = _read_inputs(spark, data_dir)
    sweep = sweep_shrinkage(train_df, tuning_df, catalog_df)
    lam = sweep.lams[sweep.chosen]
    model = fit_as_published(
        train_df.union(tuning_df), catalog_df, sweep.models[0].mu, lam
    )
    return _compute_final_error(spark, data_dir, model).select(
        "mu", F.lit(lam).alias("lam"), "n", "n_missing", "rmse", "score"
    )


def final_mixed_sources(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Report the validation RMSE of a four-effect model where only the mean and movie effect also use the tuning set.

    Users who appear only in the tuning set count as known but get no prediction, so the strict RMSE is usually
    null. ``rmse_scored`` is computed over the rows that have a prediction.
    """
    train_df, tuning_df, catalog_df = _read_inputs(spark, data_dir)
    model = fit_on_mixed_sources(train_df.union(tuning_df), train_df, catalog_df, lam)
    validation_df = read_table(spark, data_dir, "validation_ratings")
    tuning_users_df = (
        tuning_df.filter(is_in_rating_range())
        .select("user_id")
        .distinct()
        .withColumn("in_tuning", F.lit(True))
    )
    scored_df = score_holdout(model, validation_df, catalog_df, required=[ITEM])
    scored_df = lookup(
        scored_df, tuning_users_df, "user_id", keys_from=validation_df
    ).filter(was_fitted(USER) | F.col("in_tuning"))
    return evaluation.summarize_error(scored_df).select(
        model.mean.alias("mu"), "n", "n_missing", "rmse", "rmse_scored"
    )


def error_by_genre(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute the five-effect model's validation error for each individual genre."""
    return evaluation.compute_error_by_genre(_score_validation(spark, data_dir, lam))


def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare unregularized and regularized effects on the tuning set, bucketed by movie and user rating counts."""
    train_df, tuning_df, _ = _read_inputs(spark, data_dir)
    return evaluation.compute_error_by_support(train_df, tuning_df, lam)


def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare the mean validation rating with the mean prediction in each quarter-star prediction bin."""
    return evaluation.compute_calibration(_score_validation(spark, data_dir, lam))


def cold_start_evaluation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Report the validation error separately for cold-start users and movies, which other evaluations exclude."""
    train_df, _, catalog_df = _read_inputs(spark, data_dir)
    validation_df = read_table(spark, data_dir, "validation_ratings")
    return evaluation.compute_error_by_coverage(
        fit_effects(train_df, catalog_df, lam=lam), validation_df, catalog_df
    )


def holdout_leakage(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Count validation rows whose user-movie pair is in the train set, and show how this leakage lowers the error."""
    return evaluation.compute_error_by_overlap(
        read_table(spark, data_dir, "ratings"), _score_validation(spark, data_dir, lam)
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute approximate percentiles of the absolute validation error, including the tail."""
    return evaluation.compute_error_quantiles(_score_validation(spark, data_dir, lam))


def rmse_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the validation RMSE, to show whether an improvement is significant."""
    return bootstrap_rmse(_score_validation(spark, data_dir, lam), seed=seed)


def rating_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lowest achievable RMSE from repeated ratings of the same user-movie pair."""
    return estimate_noise_floor(read_table(spark, data_dir, "ratings"))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ratings", "tuning_ratings", "movies")


def _compute_final_error(
    spark: SparkSession, data_dir: str, model: EffectModel
) -> DataFrame:
    validation_df, catalog_df = read_tables(
        spark, data_dir, "validation_ratings", "movies"
    )
    return evaluation.summarize_error(
        score_holdout(model, validation_df, catalog_df)
    ).withColumn("mu", model.mean)


def _score_validation(spark: SparkSession, data_dir: str, lam: float) -> DataFrame:
    """Fit on ``ratings`` and return clamped predictions for validation rows with all five keys seen in training."""
    train_df, _, catalog_df = _read_inputs(spark, data_dir)
    validation_df = read_table(spark, data_dir, "validation_ratings")
    return score_holdout(
        fit_effects(train_df, catalog_df, lam=lam),
        validation_df,
        catalog_df,
        required=ALL_TERMS,
    )
