"""Helpers shared by the tests."""

from __future__ import annotations

import datetime
import io
import math
import warnings
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with every input table found in ``data_dir``.

    The tables are materialized because, with views, DuckDB would rely on Parquet statistics, which ignore NaN.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
    return connection


def fetch(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def build_zip(*members: tuple[str, bytes]) -> bytes:
    """Build a zip archive from (path, content) pairs. Short members are stored uncompressed, and paths may repeat."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for path, content in members:
            archive.writestr(
                path,
                content,
                zipfile.ZIP_DEFLATED if len(content) > 20 else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC to match DuckDB."""

    def normalize(value: object) -> object:
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    return list(
        zip(*(map(normalize, column.to_pylist()) for column in df.toArrow().columns))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets. Doubles may differ by ``tolerance``, and NaN equals NaN."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_match
        ), f"got {actual_row} instead of {expected_row}, in {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL query run in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_type_names = {"INTEGER": "int", "VARCHAR": "string"}
        types = [
            spark_type_names.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sent_to_users(module: ModuleType) -> Iterator[list[DataFrame]]:
    """Yield a list that captures each DataFrame the module passes to ``lookup`` with ``user_id`` as the join key."""
    original_lookup, captured_dfs = module.lookup, []

    def spy_lookup(
        rows: DataFrame, tables: object, on: str, *args: object, **kwargs: object
    ) -> DataFrame:
        if on == "user_id":
            captured_dfs.append(rows)
        return original_lookup(rows, tables, on, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "lookup", spy_lookup)
        yield captured_dfs


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[Callable], None]
) -> dict[Callable, Future]:
    """Run ``check`` in a thread pool for each ``job`` parameter selected in the requesting module."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    jobs = [
        item.callspec.params["job"] for item in cases if "job" in item.callspec.params
    ]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(check, job) for job in jobs}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    plans = []
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't reorder rows that differ in other columns."""
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
