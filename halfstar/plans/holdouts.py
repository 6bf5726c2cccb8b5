"""Jobs that sample, write and check the train, test and validation splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators import sampling
from halfstar.operators.audits import compare_distributions
from halfstar.operators.catalog import enrich_with_catalog
from halfstar.operators.reports import union_with_label
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.operators.splits import (
    COVERED,
    TEST_FRACTION,
    VALIDATION_FRACTION,
    split_off_test,
    split_off_validation,
    add_coverage_status,
)
from halfstar.sources.scratch import materialize, materialize_and_measure
from halfstar.sources.store import Store
from halfstar.sources.tables import FACT_SCHEMA, read_table, small_table

# Maps each predefined split to its input table.
SET_TABLES = {
    "train": "ratings",
    "test": "tuning_ratings",
    "validation": "validation_ratings",
}
SPLIT_PARTS = ("train", "test", "dropped")
SPLIT_TABLES = (*SPLIT_PARTS, "split_counts")
COUNT_SCHEMA = "split string, n bigint"


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take a deterministic sample of valid ratings, stratified by rating quartile with an exact size per stratum."""
    return sampling.stratified_sample(
        read_table(spark, data_dir, "ratings"), fraction, seed
    )


def validation_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split valid ratings into dev and validation, ensuring every validation user and movie also appears in dev."""
    return split_off_validation(
        read_table(spark, data_dir, "ratings"), fraction, seed
    ).rows()


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label each valid rating as train, test or dropped, and write each split to a table of the same name.

    Sampled rows are dropped if their user or movie is missing from train. ``split_counts`` records the row count of
    each split and the number of rows rejected for an invalid rating.
    """
    store = Store(spark, output_dir)
    write_train_and_test(store, read_table(spark, data_dir, "ratings"), fraction, seed)
    splits_df = union_with_label(store.read_together(SPLIT_PARTS), "split")
    return splits_df.select(*splits_df.columns[1:], "split")


def write_train_and_test(
    store: Store, ratings: DataFrame, fraction: float, seed: int
) -> None:
    """Sample the test set and write the ``SPLIT_TABLES`` in a single commit."""
    split = split_off_test(ratings, fraction, seed)
    count_exprs = {
        name: F.count_if(F.col("split") == name) for name in ("test", "dropped")
    }
    train_observation = Observation()
    train_df = split.undrawn.drop("drawn", "split").observe(
        train_observation, F.count("*").alias("train")
    )
    with store.unit() as transaction:
        _, (sampled_df, counts), n_rejected = run_concurrently(
            store.spark,
            [
                partial(transaction.write, "train", train_df),
                partial(materialize_and_measure, split.drawn, "drawn", **count_exprs),
                ratings.filter(~is_in_rating_range().eqNullSafe(True)).count,
            ],
        )
        counts = small_table(
            store.spark,
            {**train_observation.get, **counts, "rejected": n_rejected}.items(),
            COUNT_SCHEMA,
        )
        split_dfs = {
            name: sampled_df.filter(F.col("split") == name).drop("drawn", "split")
            for name in count_exprs
        }
        transaction.write_all({**split_dfs, "split_counts": counts})


def holdout_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label tuning rows by whether their user and movie appear in train, and write ``covered`` and ``uncovered``."""
    coverage_df = add_coverage_status(
        read_table(spark, data_dir, "tuning_ratings"),
        read_table(spark, data_dir, "ratings"),
    )
    coverage_df = materialize(coverage_df, "coverage")
    is_covered = F.col("status") == COVERED
    output_dfs = {
        "covered": coverage_df.filter(is_covered),
        "uncovered": coverage_df.filter(~is_covered),
    }
    stored_dfs = Store(spark, output_dir).write_all(output_dfs)
    return stored_dfs["covered"].union(stored_dfs["uncovered"])


def set_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating distributions of the test and validation sets against the train set."""
    split_dfs = {
        name: read_table(spark, data_dir, table) for name, table in SET_TABLES.items()
    }
    return compare_distributions(split_dfs, baseline="train")


def split_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched train, test and validation sets, read them back, and report control totals."""
    store = Store(spark, output_dir)
    catalog_df = read_table(spark, data_dir, "movies")
    store.write_all(
        {
            name: enrich_with_catalog(read_table(spark, data_dir, table), catalog_df)
            for name, table in SET_TABLES.items()
        }
    )
    control_totals = [
        F.count("*").alias("n"),
        F.count_if(is_in_rating_range()).alias("n_rated"),
        F.coalesce(
            F.sum(F.when(is_in_rating_range(), F.col("rating"))), F.lit(0.0)
        ).alias("rating_sum"),
        F.expr("min(ts) AS min_ts"),
        F.expr("max(ts) AS max_ts"),
        F.expr("count_if(genres IS NULL) AS n_null_genres"),
        F.expr("count_if(genres = '') AS n_empty_genres"),
        F.expr("coalesce(sum(length(title)), 0) AS title_chars"),
    ]
    stored_dfs = store.read_together(list(SET_TABLES), FACT_SCHEMA)
    return union_with_label(
        {name: df.agg(*control_totals) for name, df in stored_dfs.items()}, "split"
    )
