"""Jobs that fit the additive model on ``ratings`` and report its effects or its predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_utc_date
from halfstar.functions.metrics import rmse
from halfstar.operators import insights
from halfstar.operators.effects import (
    ALL_TERMS,
    CATALOG_KEYS,
    DEFAULT_LAM,
    GENRES,
    ID_TERMS,
    ITEM,
    MONTH,
    USER,
    YEAR,
    EffectModel,
    Term,
    attach_effects,
)
from halfstar.operators.evaluation import evaluate_clamping
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joint_effects import fit_jointly
from halfstar.operators.scoring import score_holdout
from halfstar.operators.splits import COVERED, add_coverage_status
from halfstar.operators.traits import estimate_movie_ratings
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_table,
    read_tables,
    read_valid_ratings,
)


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating for every tuning row with a known user and movie, and report the RMSE."""
    train = read_valid_ratings(spark, data_dir)
    mean = EffectModel(train.agg(F.avg("rating")).first()[0]).mean
    covered = add_coverage_status(
        read_valid_ratings(spark, data_dir, "tuning_ratings"), train
    ).filter(f"status = '{COVERED}'")
    return covered.agg(
        mean.alias("mu"), F.count("*").alias("n"), rmse(mean).alias("rmse")
    )


def item_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate each movie's deviation from the global mean rating."""
    return _fit_term_effects(spark, data_dir, ITEM, lam)


def user_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate each user's rating bias, controlling for movie effects."""
    return _fit_term_effects(spark, data_dir, USER, lam)


def genre_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate the effect of each distinct ``genres`` string, controlling for movie and user effects."""
    return _fit_term_effects(spark, data_dir, GENRES, lam)


def year_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate the effect of each release year, controlling for movie, user and genre effects."""
    return _fit_term_effects(spark, data_dir, YEAR, lam)


def month_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate the effect of each rating month, controlling for all other effects."""
    return _fit_term_effects(spark, data_dir, MONTH, lam)


def new_movie_estimates(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Estimate each movie's rating from its genres and release decade, including cold-start movies."""
    return estimate_movie_ratings(
        *read_tables(spark, data_dir, "ratings", "movies"), lam
    )


def movie_age_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Estimate the effect of a movie's age in years at rating time, controlling for the five standard effects."""
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movies")
    age_term = Term("age", "movie_age")
    enriched = attach_effects(ratings, [], catalog, extra_keys=CATALOG_KEYS)
    with_age = enriched.withColumn(
        age_term.key, F.year(epoch_to_utc_date(F.col("ts"))) - F.col("release_year")
    )
    base_model = fit_effects(ratings, terms=ID_TERMS, lam=lam)
    return fit_effects(
        with_age, terms=(GENRES, YEAR, MONTH, age_term), lam=lam, base=base_model
    )[age_term].by_key()


def converged_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Alternately refit movie and user effects until convergence, so the result is independent of fit order."""
    return fit_jointly(read_table(spark, data_dir, "ratings"), lam)


def regularized_predictions(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the regularized five-effect model's unclamped predictions for tuning rows with a known user and movie."""
    model, _, catalog = _load_and_fit(spark, data_dir, ALL_TERMS, lam)
    scored = score_holdout(
        model, read_table(spark, data_dir, "tuning_ratings"), catalog, clamped=False
    )
    return scored.select(*RATING_COLUMNS, "prediction")


def clamped_evaluation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Report how far predictions fall outside the rating scale, and the RMSE before and after clamping."""
    return evaluate_clamping(
        read_table(spark, data_dir, "ratings"),
        regularized_predictions(spark, data_dir, lam),
    )


def best_and_worst_movies(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Rank the top and bottom ten movies by regularized mean rating, so that small samples don't dominate."""
    model, _, catalog = _load_and_fit(spark, data_dir, [ITEM], lam)
    return insights.rank_best_and_worst_movies(model, catalog)


def single_genre_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Estimate the effect of each individual genre, both raw and controlling for movie and user effects."""
    return insights.compute_single_genre_effects(
        *_load_and_fit(spark, data_dir, ID_TERMS, lam), lam
    )


def user_genre_affinity(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Estimate each user's affinity for each genre from the residuals of the movie and user model."""
    return insights.compute_genre_affinity(
        *_load_and_fit(spark, data_dir, ID_TERMS, lam), lam
    )


def _fit_term_effects(
    spark: SparkSession, data_dir: str, term: Term, lam: float
) -> DataFrame:
    model, _, _ = _load_and_fit(
        spark, data_dir, ALL_TERMS[: ALL_TERMS.index(term) + 1], lam
    )
    return model[term].by_key()


def _load_and_fit(
    spark: SparkSession, data_dir: str, terms: Sequence[Term], lam: float
) -> tuple[EffectModel, DataFrame, DataFrame]:
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movies")
    return fit_effects(ratings, catalog, terms, lam), ratings, catalog
