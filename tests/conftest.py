from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from halfstar.sources.tables import small_table
from tests.long_tail import write_long_tail_tables
from tests.odd_tables import write_edge_case_tables

TEST_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so the tests use one that is far from UTC.
    "spark.sql.session.timeZone": "Pacific/Marquesas",
    # The tests run many tiny queries, so startup time matters more than peak throughput.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("local[*]", TEST_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory of the smallest sample tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def long_tail_dir(tmp_path_factory) -> str:
    """Directory of tables with too many users and movies to broadcast under ``LOW_BROADCAST_THRESHOLD_CONF``."""
    data_dir = tmp_path_factory.mktemp("long-tail")
    write_long_tail_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Factory that creates a DataFrame from rows and a schema."""
    return partial(small_table, spark)
