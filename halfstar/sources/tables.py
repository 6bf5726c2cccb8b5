"""Input tables of the rating service, each stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from halfstar.functions.stars import is_in_rating_range
from halfstar.sources.filesystem import Location, escape_glob

RATING_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}
RATING_COLUMNS = tuple(RATING_TYPES)
CATALOG_COLUMNS = ("item_id", "title", "genres")
FACT_COLUMNS = (*RATING_COLUMNS, "title", "genres")

RATING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RATING_TYPES.items())
CATALOG_SCHEMA = "item_id bigint, title string, genres string"
FACT_SCHEMA = f"{RATING_SCHEMA}, title string, genres string"
LINE_SCHEMA = "file_name string, line string"

# Stored timestamps are timezone-naive UTC. Declaring them as TIMESTAMP makes them independent of the session time zone.
SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "tuning_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "movies": CATALOG_SCHEMA,
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, received_at timestamp",
    "movie_changes": f"change_id bigint, {CATALOG_SCHEMA}, is_removal boolean, changed_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint, client_time string",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id bigint, zip_bytes binary",
}

MAX_BYTES_PER_BATCH = 64 << 30
# By default, a file stream ignores new files whose modification time is over a week older than the latest file's.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read the rows of a ratings table whose rating is in the valid range. Duplicates are kept."""
    return read_table(spark, data_dir, name).where(is_in_rating_range())


def check_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise ``ValueError`` if a table is missing a column, which Spark would otherwise silently read as null."""
    for name, schema in SCHEMAS.items():
        if Location(spark, data_dir).contains(f"{name}.parquet"):
            actual_columns = spark.read.parquet(
                escape_glob(f"{data_dir}/{name}.parquet")
            ).columns
            if missing := [
                column
                for column in StructType.fromDDL(schema).names
                if column not in actual_columns
            ]:
                raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")


def fingerprint_files(spark: SparkSession, path: str, pattern: str = "*") -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Reads file metadata only."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escape_glob(path))
    )
    hashes = files.selectExpr("xxhash64(path, length, modificationTime) AS hash")
    return hashes.selectExpr("concat_ws('-', count(*), hex(bit_xor(hash)))").first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    path = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxFileAge", MAX_FILE_AGE).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, preserving their order. Uses Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
