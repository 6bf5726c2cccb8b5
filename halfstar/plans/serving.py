"""Jobs that persist and serve additive models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import timestamp_to_utc_date
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.comparison import fit_as_published
from halfstar.operators.effects import (
    ALL_TERMS,
    DEFAULT_LAM,
    ID_KEYS,
    ID_TERMS,
    MONTH,
    EffectModel,
    Term,
)
from halfstar.operators.evaluation import summarize_error
from halfstar.operators.fitting import fit_effects
from halfstar.operators.insights import compare_effects, list_effects
from halfstar.operators.revisions import get_current_catalog, get_current_ratings
from halfstar.operators.saved_models import load_model, model_notes, save_model
from halfstar.operators.scoring import score_holdout, score_requests
from halfstar.operators.tuning import sweep_shrinkage
from halfstar.sources.scratch import materialize
from halfstar.sources.store import MissingVersionError, Store
from halfstar.sources.tables import (
    RATING_COLUMNS,
    fingerprint_files,
    read_table,
    read_tables,
    small_table,
)

TRIAL_DAYS = 7
# A candidate's RMSE improvement must exceed floating-point error.
MIN_GAIN = 1e-9
DECISION_SCHEMA = (
    "model string, n_fit bigint, mu double, n bigint, rmse double, is_current boolean"
)


def publish_model(
    store: Store,
    data_dir: str,
    terms: Sequence[Term] = ALL_TERMS,
    lam: float = DEFAULT_LAM,
) -> EffectModel:
    """Fit a model on ``ratings``, save it as the store's current model, and return the reloaded model."""
    save_model(
        fit_effects(
            *read_tables(store.spark, data_dir, "ratings", "movies"), terms, lam
        ),
        store,
    )
    return load_model(store)


def get_or_publish_model(
    store: Store, data_dir: str, terms: Sequence[Term], lam: float = DEFAULT_LAM
) -> EffectModel:
    """Return the store's current model, which must have the given terms. Publish one first if none exists."""
    try:
        return load_model(store, terms=terms)
    except MissingVersionError:
        return publish_model(store, data_dir, terms, lam)


def model_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Fit and save the five-effect model, and return the saved effects, global mean and lambda."""
    model = publish_model(Store(spark, output_dir), data_dir, lam=lam)
    constants = [
        ("mu", None, model.n_rows, model.mu),
        ("lam", None, model.n_rows, model.effects[0].lam),
    ]
    effects = list_effects(model)
    return effects.union(
        small_table(
            spark, constants, "term string, key_value string, n bigint, effect double"
        )
    )


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score all requests with a saved model and write the ``predictions`` table.

    Loads the five-effect model from ``model_dir``, or any model saved there as ``model_name``. Without ``model_dir``,
    a model is first fitted and saved alongside the predictions. If ``model_dir`` has its own catalog, as a study's
    output directory does, that catalog is used instead of ``movies``.
    """
    store = Store(spark, output_dir)
    source_store = Store(spark, model_dir) if model_dir else store
    if not model_dir:
        publish_model(store, data_dir)
    model = (
        load_model(source_store, model_name)
        if model_name
        else load_model(source_store, terms=ALL_TERMS)
    )
    has_catalog = model_dir and source_store.table("catalog").newest()
    catalog = (
        source_store.read("catalog")
        if has_catalog
        else read_table(spark, data_dir, "movies")
    )
    scored = score_requests(
        model, read_table(spark, data_dir, "score_requests"), catalog
    )
    return store.write("predictions", scored.drop("ts", "client_time"))


def tuned_model_serving(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, refit, evaluate and save the study's published model, and write its predictions for all requests.

    The model is committed only if it reproduces the validation predictions after being reloaded. Unseen keys have
    zero effect. Each row of ``predictions`` also includes the model's global mean, lambda and validation RMSE.
    """
    store = Store(spark, output_dir)
    train, tuning, catalog = read_tables(
        spark, data_dir, "ratings", "tuning_ratings", "movies"
    )
    sweep = sweep_shrinkage(train, tuning, catalog)
    fitted_model = fit_as_published(
        train.union(tuning), catalog, sweep.models[0].mu, sweep.lams[sweep.chosen]
    )
    scored = score_holdout(
        fitted_model, read_table(spark, data_dir, "validation_ratings"), catalog
    )
    scored = materialize(
        scored.select(*ID_KEYS, MONTH.key, "rating", "prediction"), "judged"
    )
    with store.unit() as txn:
        save_model(
            fitted_model, txn, validation_rmse=summarize_error(scored).first().rmse
        )
        rescored = score_requests(
            load_model(txn), scored.withColumnRenamed("prediction", "before"), catalog
        )
        if not rescored.filter("NOT prediction <=> before").isEmpty():
            raise RuntimeError(
                "the saved model doesn't reproduce the validation predictions"
            )

    model = load_model(store)
    constants = {"mu": model.mu, "lam": model.effects[0].lam, **model_notes(store)}
    predictions = score_requests(
        model, read_table(spark, data_dir, "score_requests"), catalog
    ).select(
        *(
            "request_id",
            "user_id",
            "item_id",
            "n_unseen",
            F.col("fallback").alias("prediction"),
        ),
        *(F.lit(value).cast("double").alias(name) for name, value in constants.items()),
    )
    return store.write("predictions", predictions)


def model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Refit and publish the movie and user model on history plus feed, and report the change in each effect.

    The baseline is the history-only model, which is published first unless the store already has it, so a retry
    returns the same report. Fails if the store's model has different terms. The refresh is a full refit because new
    ratings shift the global mean and movie effects, and therefore every user effect. Old versions remain loadable.
    """
    store = Store(spark, output_dir)
    history, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    all_ratings = history.union(
        feed.select("event_id", *RATING_COLUMNS).distinct().drop("event_id")
    )
    origin = f"ratings {fingerprint_files(spark, f'{data_dir}/ratings.parquet')}, lam {float(lam)}"

    def get_or_publish_baseline() -> int:
        if latest_version := store.table("model").newest():
            load_model(store, terms=ID_TERMS)
            if (metadata := model_notes(store)).get("origin") == origin:
                return metadata.get("baseline", latest_version.number)
        return save_model(
            fit_effects(history, terms=ID_TERMS, lam=lam), store, origin=origin
        )

    baseline_version, new_model = run_concurrently(
        spark,
        [
            get_or_publish_baseline,
            partial(fit_effects, all_ratings, terms=ID_TERMS, lam=lam),
        ],
    )
    save_model(new_model, store, origin=origin, baseline=baseline_version)
    return compare_effects(
        load_model(store, number=baseline_version), load_model(store)
    )


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_days: int = TRIAL_DAYS,
) -> DataFrame:
    """Promote a refitted model only if its RMSE beats the serving model's on the feed's last ``trial_days`` UTC days.

    The serving model is fitted on the history. The candidate also includes rating updates, deletes and catalog changes
    from before the trial window. Each is saved with its catalog, as ``serving_model`` or ``candidate_model``, and
    evaluated after reloading. A promotion updates ``model`` and ``catalog`` atomically with the ``decision`` table.
    """
    store = Store(spark, output_dir)
    history, feed, movies, changes = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies", "movie_changes"
    )
    received_day, changed_day = (
        F.unix_date(timestamp_to_utc_date(F.col(name)))
        for name in ("received_at", "changed_at")
    )
    last_day = feed.agg(F.max(received_day)).first()[0]
    first_day = math.inf if last_day is None else last_day - trial_days + 1
    holdout = materialize(
        feed.filter(is_in_rating_range() & (received_day >= first_day)).distinct(),
        "trial",
    )

    def promote(txn: Store, role: str) -> None:
        save_model(load_model(store, f"{role}_model"), txn)
        txn.write("catalog", store.read(f"{role}_catalog"))

    def fit_and_evaluate(role: str, ratings: DataFrame, catalog: DataFrame) -> tuple:
        with store.unit() as txn:
            save_model(
                fit_effects(ratings, txn.write(f"{role}_catalog", catalog)),
                txn,
                f"{role}_model",
            )
        model = load_model(store, f"{role}_model")
        scored = score_requests(model, holdout, store.read(f"{role}_catalog"))
        metrics = scored.selectExpr(
            "count(*)", "sqrt(avg(pow(fallback - rating, 2)))"
        ).first()
        return role, model.n_rows, model.mu, *metrics

    def run_serving() -> tuple:
        result = fit_and_evaluate("serving", history, movies)
        with store.unit() as txn:
            promote(txn, "serving")
        return result

    def run_candidate() -> tuple:
        ratings = materialize(
            get_current_ratings(history, feed.filter(received_day < first_day)),
            "standing-ratings",
        )
        return fit_and_evaluate(
            "candidate",
            ratings,
            get_current_catalog(movies, changes.filter(changed_day < first_day)),
        )

    serving, candidate = run_concurrently(spark, [run_serving, run_candidate])
    should_promote = (
        None not in (serving[-1], candidate[-1])
        and serving[-1] - candidate[-1] > MIN_GAIN
    )
    with store.unit() as txn:
        if should_promote:
            promote(txn, "candidate")
        return txn.write(
            "decision",
            small_table(
                spark,
                [(*serving, not should_promote), (*candidate, should_promote)],
                DECISION_SCHEMA,
            ),
        )
