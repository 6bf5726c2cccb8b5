"""Model selection jobs that fit on ``ratings`` and evaluate on ``tuning_ratings`` or on held-out splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import tuning
from halfstar.operators.backtest import backtest_by_year
from halfstar.operators.comparison import build_comparison_table
from halfstar.operators.cross_validation import N_FOLDS, cross_validate
from halfstar.operators.effects import DEFAULT_LAM
from halfstar.operators.fitting import fit_effects
from halfstar.operators.inference import fit_blend_weights, compute_gain_per_term
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, read_tables


def lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-effect model at each lambda from 0 to 10 in steps of 0.25, and flag the best."""
    sweep = tuning.sweep_shrinkage(*_read_inputs(spark, data_dir))
    return tuning.loss_curve(spark, sweep.lams, sweep.losses)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lambda with the lowest tuning RMSE along with that RMSE, or no rows if every RMSE is null."""
    return lambda_curve(spark, data_dir).filter("is_best").select("lam", "rmse")


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare eight models, from the global mean baseline to the tuned and clamped five-effect model.

    Writes ``model_comparison`` and the ``loss_curve`` used to select lambda.
    """
    sweep = tuning.sweep_shrinkage(*_read_inputs(spark, data_dir))
    tables = {
        "model_comparison": build_comparison_table(spark, sweep).drop("mu"),
        "loss_curve": tuning.loss_curve(spark, sweep.lams, sweep.losses),
    }
    return Store(spark, output_dir).write_all(tables)["model_comparison"]


def per_effect_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the movie and user model over all pairs of integer lambdas from 0 to 10, and flag the best."""
    train, holdout, _ = _read_inputs(spark, data_dir)
    return tuning.separate_shrinkage_grid(train, holdout)


def cross_validated_lambda(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Cross-validate the movie and user model on ``ratings`` at each lambda, and flag the best."""
    losses = cross_validate(
        read_table(spark, data_dir, "ratings"), tuning.LAM_GRID, n_folds
    )
    return tuning.loss_curve(spark, tuning.LAM_GRID, losses)


def temporal_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Evaluate the movie and user model on each year after fitting it on all prior years."""
    return backtest_by_year(read_table(spark, data_dir, "ratings"), lam)


def effect_ablation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Measure the contribution of each of the five effects by the RMSE of a model refitted without it."""
    return tuning.leave_one_term_out(*_read_inputs(spark, data_dir), lam)


def effect_significance(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Test each effect's incremental MSE gain on the tuning set. A z-score above 2 suggests it is significant."""
    train, holdout, catalog = _read_inputs(spark, data_dir)
    return compute_gain_per_term(fit_effects(train, catalog, lam=lam), holdout, catalog)


def effect_order_comparison(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Evaluate all six fit orders of the movie, user and genre effects."""
    return tuning.compare_fit_orders(*_read_inputs(spark, data_dir), lam)


def effect_blend_weights(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Regress the tuning ratings on the five effects. A weight far from 1 means an effect is over- or understated."""
    train, holdout, catalog = _read_inputs(spark, data_dir)
    return fit_blend_weights(fit_effects(train, catalog, lam=lam), holdout, catalog)


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ratings", "tuning_ratings", "movies")
