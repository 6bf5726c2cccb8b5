"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources.filesystem import Location, TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar(
    "scoped_scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope` or the application exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    schema: StructType | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet in scratch space and read it back, so that it is computed only once.

    This truncates the lineage and is resilient to executor loss. Unlike a checkpoint, it also allows column
    pruning and gives downstream plans accurate size statistics for choosing a join strategy.

    :param reader: the session to read the table with; defaults to the session of ``rows``.
    :param schema: the read schema; defaults to the schema of ``rows``.
    :param options: Parquet writer options.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options or {}).parquet(path)
    return (
        (reader or rows.sparkSession)
        .read.schema(schema or rows.schema)
        .parquet(escape_glob(path))
    )


def materialize_in_buckets(
    rows: DataFrame, key: str, n_buckets: int, label: str
) -> DataFrame:
    """Like :func:`materialize`, but use bucketing to preserve a preceding ``repartition(n_buckets, key)``.

    This avoids a shuffle in downstream joins and aggregations on the key. Spark only tracks bucketing for catalog
    tables, so the data is saved as an external table whose catalog entry is dropped immediately.
    """
    spark = rows.sparkSession
    table_name = f"halfstar_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, label)
    if escape_glob(path) != path:
        # Skip bucketing, because the table location would be interpreted as a glob pattern.
        return materialize(rows, label)
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_measure(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        label,
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Intended for long-running applications."""
    folder = TemporaryFolder(Location(spark, _get_application_folder(spark)), "scope")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


class RotatingScratch:
    """Scratch space for iterative algorithms that retains only the tables of the last two steps."""

    def __init__(self, spark: SparkSession):
        self._parent = Location(spark, new_scratch_path(spark, "steps"))
        self._folders: list[TemporaryFolder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        self._folders.append(TemporaryFolder(self._parent, "step"))
        with _use_scratch_folder(self._folders[-1]):
            yield
        if len(self._folders) > 2:
            self._folders.pop(0).remove()


@contextmanager
def _use_scratch_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scoped_folder.set(folder.location.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(
            Location(spark, shared_folder), "halfstar"
        ).location.path
    return _application_folders[key]
