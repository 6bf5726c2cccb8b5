"""End-to-end study pipeline, from zip archives to the final RMSE. Each stage persists its output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.operators.catalog import (
    extract_catalog,
    enrich_with_catalog,
    enrich_with_partial_broadcast,
    get_latest_entries,
)
from halfstar.operators.comparison import (
    build_comparison_table,
    fit_as_published,
    fit_on_mixed_sources,
)
from halfstar.operators.evaluation import summarize_error
from halfstar.operators.fitting import fit_effects
from halfstar.operators.reports import union_with_label
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.saved_models import load_model, save_model
from halfstar.operators.scoring import score_holdout, score_requests
from halfstar.operators.splits import TEST_FRACTION, split_off_validation
from halfstar.operators.tuning import loss_curve, sweep_shrinkage
from halfstar.plans.exploration import EXPLORATION_TABLES, write_exploration
from halfstar.plans.holdouts import SPLIT_PARTS, SPLIT_TABLES, write_train_and_test
from halfstar.session import session_defaults
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    UnpackedArchives,
    fingerprint_archive_folder,
    read_archive_folder,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    RATING_COLUMNS,
    read_tables,
)
from halfstar.sources.text import STATUS_LOADED, check_rating_lines, parse_catalog_lines

log = logging.getLogger(__name__)

SETS = ("dev", "validation")
# A stored dataset may also include sampling metadata columns.
SET_SCHEMAS = (FACT_SCHEMA, f"{FACT_SCHEMA}, stratum int, drawn boolean")
# Ratings are stored several times, and Parquet falls back to plain encoding once titles exceed the dictionary size.
COMPACT_FILES = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
}

DELIVERY_ORDER = ("archive_id", "file_name", "member_no", "line_no")
LINE_ORIGIN = ("archive_id", "file_name", "member", "line_no")

PREPARATION_TABLES = ("broken_archives", "rejected_lines", "catalog", *SETS)
COMPARISON_TABLES = ("loss_curve", "model_comparison", "test_predictions")
FINAL_TABLES = ("model", "validation_predictions", "results")

# Maps each variant of the final model to the name it is saved under.
FINAL_MODELS = {
    "published": "model",
    "mixed": "model_mixed",
    "consistent": "model_consistent",
}
VARIANT_TABLES = (
    "model_mixed",
    "model_consistent",
    "final_predictions",
    "final_models",
)


def prepare_datasets(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load a folder of zip archives into the ``dev`` and ``validation`` tables, and return their union.

    Invalid input is quarantined in ``broken_archives`` and ``rejected_lines``, with a reason for each record.
    """
    store = Store(spark, output_dir)
    _run_stage(store, PREPARATION_TABLES, _run_preparation, archive_dir, seed)
    combined_df = union_with_label(store.read_together(SETS, *SET_SCHEMAS), "split")
    return combined_df.select(*FACT_COLUMNS, "stratum", "drawn", "split")


def report_on_datasets(
    spark: SparkSession,
    dataset_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the study on a store containing ``dev`` and ``validation``, and return the nine result rows.

    Explores and splits dev, compares eight models, refits the tuned model on all of dev, and evaluates it on
    validation. Every stage writes its tables, and the final model is saved for ``batch_scoring``.
    """
    input_store = Store(spark, dataset_dir)
    store = Store(spark, output_dir)
    dev, validation = (
        df.select(*FACT_COLUMNS)
        for df in input_store.read_together(SETS, *SET_SCHEMAS).values()
    )
    _run_analysis(
        store,
        dev,
        validation,
        materialize(extract_catalog(dev.union(validation)), "catalog"),
        seed,
    )
    return store.read("results")


def report_from_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Store ``ratings`` as dev and ``validation_ratings`` as validation, and run the study on that store."""
    store = Store(spark, output_dir)
    dev, validation, catalog = read_tables(
        spark, data_dir, "ratings", "validation_ratings", "movies"
    )
    with session_defaults(spark, COMPACT_FILES):
        store.write_all(
            {
                "dev": enrich_with_partial_broadcast(dev, catalog),
                "validation": enrich_with_partial_broadcast(validation, catalog),
            }
        )
        return report_on_datasets(spark, store.root.path, store.root.path, seed)


def study_end_to_end(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the study on a folder of zip archives, and return every rating with its split and prediction, if any.

    The final RMSE and its score band are step 9 of the ``results`` table, and ``batch_scoring`` can serve the final
    model from the output folder. A rerun with the same archives, output folder and seed skips completed stages.
    """
    store = _run_study(spark, archive_dir, output_dir, seed)
    scored_splits = {
        "test": store.read("test_predictions"),
        "validation": store.read("validation_predictions"),
    }
    return _union_splits_with_predictions(store, scored_splits, ["prediction"])


def study_final_models(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run or reuse the study, and compare the published final model with the mixed and consistent variants.

    Returns every rating with its split, plus each model's prediction for validation rows. The models are saved as
    ``model``, ``model_mixed`` and ``model_consistent``; ``final_models`` holds their parameters and error metrics.
    """
    store = _run_study(spark, archive_dir, output_dir, seed)
    _run_stage(store, VARIANT_TABLES, _evaluate_variants)
    scored_splits = {"validation": store.read("final_predictions")}
    return _union_splits_with_predictions(
        store, scored_splits, [f"prediction_{variant}" for variant in FINAL_MODELS]
    )


def _run_study(
    spark: SparkSession, archive_dir: str, output_dir: str | None, seed: int
) -> Store:
    store = Store(
        spark,
        output_dir,
        stamp=f"archives {fingerprint_archive_folder(spark, archive_dir)}, seed {seed}",
    )
    _run_stage(store, PREPARATION_TABLES, _run_preparation, archive_dir, seed)
    _run_analysis(store, *store.read_together([*SETS, "catalog"]).values(), seed)
    return store


def _union_splits_with_predictions(
    store: Store, scored_splits: Mapping[str, DataFrame], prediction_cols: Sequence[str]
) -> DataFrame:
    """Union all splits and add the tuned shrinkage. Prediction columns are null outside ``scored_splits``."""
    null_exprs = [f"double(NULL) AS {name}" for name in prediction_cols]
    splits = {
        name: df.selectExpr(*RATING_COLUMNS, *null_exprs)
        for name, df in store.read_together(SPLIT_PARTS).items()
    }
    final_result = _read_last_step(store, "results")
    log.info(
        "the final RMSE is %s (%s), at lam %s",
        final_result.rmse,
        final_result.score,
        final_result.lam,
    )
    enriched_df = enrich_with_catalog(
        union_with_label({**splits, **scored_splits}, "split"), store.read("catalog")
    )
    return enriched_df.select(
        *FACT_COLUMNS, "split", F.lit(final_result.lam).alias("lam"), *prediction_cols
    )


def _run_stage(
    store: Store, tables: Sequence[str], stage: Callable[..., object], *args: object
) -> None:
    """Run a stage and commit its tables atomically. Skip it if they were already written from the same inputs."""
    if store.has_finished(tables):
        log.info("keeping the finished tables %s", ", ".join(tables))
    else:
        with store.unit() as group_store:
            stage(group_store, *args)


def _run_preparation(store: Store, archive_dir: str, seed: int) -> None:
    """Write the ``PREPARATION_TABLES``. Titles are joined last so that sampling only shuffles four numeric columns."""
    archives = UnpackedArchives(read_archive_folder(store.spark, archive_dir))
    catalog_entries = parse_catalog_lines(archives.lines(MOVIES_MEMBER))
    checked_df = check_rating_lines(archives.lines(RATINGS_MEMBER))
    line_if_rejected = F.when(F.col("status") != STATUS_LOADED, F.col("line"))
    checked_df, catalog, _ = run_concurrently(
        store.spark,
        [
            partial(
                materialize,
                checked_df.withColumn("line", line_if_rejected),
                "checked-lines",
            ),
            partial(
                store.write,
                "catalog",
                get_latest_entries(catalog_entries, DELIVERY_ORDER),
            ),
            partial(store.write, "broken_archives", archives.broken()),
        ],
    )
    rejected_ratings = checked_df.filter(F.col("status") != STATUS_LOADED).selectExpr(
        *LINE_ORIGIN, "line", "status AS reason"
    )
    rejected_entries = catalog_entries.filter("item_id IS NULL").selectExpr(
        *LINE_ORIGIN, "line", "'bad_number' AS reason"
    )

    split = split_off_validation(checked_df, seed=seed)
    ratings = split.undrawn.union(materialize(split.drawn, "drawn"))

    def build_fact_table(name: str) -> DataFrame:
        return enrich_with_catalog(
            ratings.filter(F.col("split") == name), catalog
        ).select(*FACT_COLUMNS, "stratum", "drawn")

    store.write_all(
        {
            "rejected_lines": rejected_ratings.union(rejected_entries),
            **{name: build_fact_table(name) for name in SETS},
        }
    )


def _run_analysis(
    store: Store, dev: DataFrame, validation: DataFrame, catalog: DataFrame, seed: int
) -> None:
    """Run all stages after preparation. Exploration and modelling are independent, so they run concurrently."""
    dev, validation = dev.select(*RATING_COLUMNS), validation.select(*RATING_COLUMNS)

    def run_exploration() -> None:
        _run_stage(
            store, EXPLORATION_TABLES, write_exploration, dev, validation, catalog
        )

    def run_modelling() -> None:
        _run_stage(store, SPLIT_TABLES, write_train_and_test, dev, TEST_FRACTION, seed)
        _run_stage(store, COMPARISON_TABLES, _compare_models, catalog)
        _run_stage(store, FINAL_TABLES, _evaluate_final_model, dev, validation, catalog)

    run_concurrently(store.spark, [run_exploration, run_modelling])


def _compare_models(store: Store, catalog: DataFrame) -> None:
    test = store.read("test")
    sweep = sweep_shrinkage(store.read("train"), test, catalog)
    predictions = score_holdout(sweep.models[sweep.chosen].alone(), test, catalog)
    store.write_all(
        {
            "loss_curve": loss_curve(store.spark, sweep.lams, sweep.losses),
            "model_comparison": build_comparison_table(store.spark, sweep),
            "test_predictions": predictions.select(*RATING_COLUMNS, "prediction"),
        }
    )


def _evaluate_final_model(
    store: Store, dev: DataFrame, validation: DataFrame, catalog: DataFrame
) -> None:
    tuned_result = _read_last_step(store, "model_comparison")
    save_model(fit_as_published(dev, catalog, tuned_result.mu, tuned_result.lam), store)
    model = load_model(store)
    predictions = score_holdout(model, validation, catalog).select(
        *RATING_COLUMNS, "prediction"
    )
    final_result_df = summarize_error(
        store.write("validation_predictions", predictions)
    ).select(
        F.lit(tuned_result.step + 1),
        F.lit("Final"),
        model.mean,
        F.lit(tuned_result.lam),
        "rmse",
        "score",
    )
    results_df = store.read("model_comparison").union(final_result_df)
    store.write("results", results_df.coalesce(1).sortWithinPartitions("step"))


def _evaluate_variants(store: Store) -> None:
    dev, validation, catalog = store.read_together([*SETS, "catalog"]).values()
    dev, eval_df, train = (
        df.select(*RATING_COLUMNS) for df in (dev, validation, store.read("train"))
    )
    run_concurrently(
        store.spark,
        [
            lambda: save_model(
                fit_on_mixed_sources(dev, train, catalog), store, FINAL_MODELS["mixed"]
            ),
            lambda: save_model(
                fit_effects(dev, catalog), store, FINAL_MODELS["consistent"]
            ),
        ],
    )
    models = {
        variant: load_model(store, name) for variant, name in FINAL_MODELS.items()
    }
    for variant, model in models.items():
        eval_df = score_requests(model, eval_df, catalog).selectExpr(
            *eval_df.columns, f"prediction AS prediction_{variant}"
        )
    eval_df = store.write("final_predictions", eval_df)
    metrics = {
        variant: summarize_error(
            eval_df.withColumnRenamed(f"prediction_{variant}", "prediction")
        ).select(model.mean.alias("mu"), F.lit(model.effects[0].lam).alias("lam"), "*")
        for variant, model in models.items()
    }
    store.write("final_models", union_with_label(metrics, "model"))


def _read_last_step(store: Store, table: str) -> Row:
    return store.read(table).orderBy(F.desc("step")).first()
