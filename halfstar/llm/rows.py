"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import math
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.session import session_defaults, get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_and_measure

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Caps the size of the broadcast in prefilter_by_keys().
N_KEY_BUCKETS = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def temp_column_name(label: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex}"


def materialize_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately instead of at the next garbage collection."""
    with session_defaults(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(df, label)


def materialize_and_aggregate(
    df: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize_and_cleanup`, but also return an aggregate computed during the write."""
    with session_defaults(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        materialized, metrics = materialize_and_measure(df, label, value=aggregate)
    return materialized, metrics["value"]


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id, choosing the one that sorts first when cast to a string. Rows with a null id are all kept.

    If there are no duplicates, only the ids are shuffled.
    """
    duplicate_ids = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    duplicate_rows, unique_rows = (
        lookup(df, duplicate_ids.select(key), key, how, counts=duplicate_ids)
        for how in ("semi", "anti")
    )
    grouped = duplicate_rows.select(key, F.struct("*").alias("row")).groupBy(key)
    deduplicated = grouped.agg(
        F.min_by("row", F.col("row").cast("string")).alias("least")
    ).select("least.*")
    return materialize_and_cleanup(unique_rows.union(deduplicated), "distinct-ids")


def sample_by_hash(keys: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows: those whose unique ``key`` has the lowest hashes.

    Rows are prefiltered by a hash threshold. Otherwise every task would send its top ``size`` rows to one final task.
    """
    fraction = (2 * size + 100) / max(keys.count(), 1)
    candidates = keys.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(F.xxhash64(key), key).limit(size)


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents by id hash and return their rows with ``label`` attached.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text.

    :param labels: ``doc_id`` and ``label`` columns. Nulls are ignored, and each document gets its maximum label.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return df.drop("label").join(
        F.broadcast(sample_by_hash(doc_labels, "doc_id", max_examples)), "doc_id"
    )


def prefilter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` before a shuffle, keeping every row whose ``key`` is in ``keys_df`` plus some false positives.

    Only the keys' hash buckets are broadcast, so ``keys_df`` can be any size. False positives are rare if it is small.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(N_KEY_BUCKETS))
    buckets = keys_df.select(bucket.alias("wanted_bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket == F.col("wanted_bucket"), "semi")


def compute_num_chunks(total: float | None, chunk_size: int) -> int:
    """Return the number of chunks of ``chunk_size`` needed to cover ``total``, with a minimum of one."""
    return max(math.ceil((total or 0) / chunk_size), 1)


def repartition_round_robin(df: DataFrame, chunk_col: str, n_chunks: int) -> DataFrame:
    """Assign numbered chunks to partitions round-robin. Hash partitioning a few expensive chunks would cause skew."""
    return df.repartitionById(
        max(min(n_chunks, get_shuffle_partitions(df.sparkSession)), 2), chunk_col
    )


def hash_chunk_id(key: Column | str, n_chunks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_chunks)).cast("int")
