"""Read and parse rating and catalog files: ``::``-delimited UTF-8 text with no header or quoting.

Lines are split with SQL expressions because Spark's CSV reader would merge fields after a quote, drop extra fields and
accept numbers such as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER,
    matches,
    parse_decimal,
    parse_integer,
    split_fields,
)
from halfstar.functions.stars import is_in_rating_range
from halfstar.sources.filesystem import Location, escape_glob
from halfstar.sources.tables import RATING_COLUMNS, RATING_TYPES, file_stream_reader

FIELD_SEPARATOR = "::"
RATING_LINE_PATTERN = FIELD_SEPARATOR.join([INTEGER, INTEGER, DECIMAL_PATTERN, INTEGER])
STATUS_LOADED = "loaded"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

Reader = DataFrameReader | DataStreamReader


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the files in a directory as ``file_name`` and ``line`` rows. Lines may end in LF or CRLF.

    Large files are split across tasks. Alternatively, all files can be delivered as part files in
    ``file_name=<name>`` partition directories, which is the layout Spark itself writes.
    """
    return _load_lines(spark.read, Location(spark, directory))


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Each new file is processed once."""
    return _load_lines(file_stream_reader(spark), Location(spark, directory))


def list_file_names(spark: SparkSession, directory: str) -> DataFrame:
    """List each distinct ``file_name`` that :func:`read_lines` would read, without opening any files."""
    reader, file_name_expr = _get_reader_and_file_name_expr(
        spark.read.format("binaryFile"), Location(spark, directory), FILE_SCHEMA
    )
    return (
        reader.load(escape_glob(directory))
        .selectExpr(f"{file_name_expr} AS file_name")
        .distinct()
    )


def _load_lines(reader: Reader, location: Location) -> DataFrame:
    reader, file_name_expr = _get_reader_and_file_name_expr(
        reader, location, "value string"
    )
    lines = reader.option("lineSep", "\n").text(escape_glob(location.path))
    strip_cr_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return lines.selectExpr(
        f"{file_name_expr} AS file_name", f"{strip_cr_expr} AS line"
    )


def _get_reader_and_file_name_expr(
    reader: Reader, location: Location, schema: str
) -> tuple[Reader, str]:
    """Return a directory's reader and a SQL expression for the file name. Filters on that name enable file pruning."""
    if location.contains("file_name=*"):
        return reader.schema(f"{schema}, file_name string"), "coalesce(file_name, '')"
    # The name is percent-encoded. Escape literal plus signs so that url_decode doesn't turn them into spaces.
    return reader, "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Leniently parse ``line`` and replace it with the four rating columns.

    Blank lines are skipped, extra fields are ignored, and missing or malformed fields become null.
    """
    fields = split_fields(F.col("line"), FIELD_SEPARATOR)
    parsers = (parse_integer, parse_integer, parse_decimal, parse_integer)
    columns_with_fallback = {
        name: F.coalesce(name, parse(F.get(fields, index)))
        for index, (name, parse) in enumerate(zip(RATING_COLUMNS, parsers))
    }
    return (
        _parse_well_formed_lines(lines.filter("trim(line) != ''"))
        .withColumns(columns_with_fallback)
        .drop("line")
    )


def check_rating_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding its ``status`` and the four rating columns, which are null for invalid lines.

    No lines are dropped. The status is the first match among ``bad_shape``, ``bad_number``, ``off_scale`` and ``loaded``.
    """
    all_fields_parsed = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in RATING_COLUMNS)
    )
    status = (
        F.when(
            all_fields_parsed,
            F.when(is_in_rating_range(), STATUS_LOADED).otherwise("off_scale"),
        )
        .when(
            F.size(split_fields(F.col("line"), FIELD_SEPARATOR)) == len(RATING_COLUMNS),
            "bad_number",
        )
        .otherwise("bad_shape")
    )
    rating_exprs = [
        f"IF(status = '{STATUS_LOADED}', {column}, NULL) AS {column}"
        for column in RATING_COLUMNS
    ]
    return (
        _parse_well_formed_lines(lines)
        .withColumn("status", status)
        .selectExpr(*lines.columns, "status", *rating_exprs)
    )


def _parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Add the rating columns for lines of four plain numbers. This fast path parses most lines with one regex match."""

    def build_field_expr(position: int) -> str:
        return f"substring_index(substring_index(numbers, '{FIELD_SEPARATOR}', {position}), '{FIELD_SEPARATOR}', -1)"

    columns = [
        f"try_cast({build_field_expr(n)} AS {dtype}) AS {name}"
        for n, (name, dtype) in enumerate(RATING_TYPES.items(), 1)
    ]
    well_formed_line = F.when(
        matches(F.col("line"), RATING_LINE_PATTERN), F.col("line")
    )
    return lines.withColumn("numbers", well_formed_line).selectExpr(
        *lines.columns, *columns
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Add ``item_id``, ``title`` and ``genres`` parsed from ``line``, without dropping any rows.

    Text fields are kept verbatim and default to an empty string. ``genres`` is everything after the second separator.
    """
    fields = split_fields(F.col("line"), FIELD_SEPARATOR, at_most=3)
    return lines.withColumns(
        {
            "item_id": parse_integer(F.get(fields, 0)),
            "title": F.coalesce(F.get(fields, 1), F.lit("")),
            "genres": F.coalesce(F.get(fields, 2), F.lit("")),
        }
    )
