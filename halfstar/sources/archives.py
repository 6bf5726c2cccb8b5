"""Read zip archives of rating and catalog files, of any size and from any storage that Spark supports.

Archives are read in chunks. A single-chunk archive is unpacked directly. For a larger archive, the central directory
is read first, and each *section* (a group of members) is then processed in its own task with only the chunks it needs.
A compressed member is not splittable, so that task only decompresses it as a stream and cuts the text into blocks.
The blocks are then repartitioned across the cluster, split into lines and parsed.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources import unzip
from halfstar.sources.chunks import CHUNK_BYTES, read_chunks
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import fingerprint_files

# Pickle the helper module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(unzip)

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
BASE_NAMES = (RATINGS_MEMBER, MOVIES_MEMBER)
ZIP_PATTERN = "*.[zZ][iI][pP]"
# Members whose start offsets fall in the same bin of this size form one section.
SECTION_BYTES = 32 << 20

CHUNK_COLUMNS = ("size", "offset", "content")
COUNT_SCHEMA = (
    "damage string, member string, base_name string, member_no int, is_shadowed boolean, "
    "lines_before bigint, n_lines bigint"
)
BLOCK_SCHEMA = f"{COUNT_SCHEMA}, text string"
# Matches the last number in a file name, as in 1004.zip or export-1004.zip.
ARCHIVE_ID_PATTERN = r"(?:^-)?\d+(?=\D*$)"


def read_archive_folder(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each ``*.zip`` file in a folder with :func:`read_chunks`, and add an ``archive_id`` column.

    The id is the last number in the file name, or null. Later deliveries are expected to have higher ids.
    """
    archive_id = (
        F.regexp_substr("file_name", F.lit(ARCHIVE_ID_PATTERN))
        .try_cast("long")
        .alias("archive_id")
    )
    return read_chunks(spark, folder, ZIP_PATTERN, chunk_bytes).select(archive_id, "*")


def fingerprint_archive_folder(spark: SparkSession, folder: str) -> str:
    return fingerprint_files(spark, folder, ZIP_PATTERN)


def unpack(
    archives: DataFrame, with_text: bool = True, block_bytes: int = unzip.BLOCK_BYTES
) -> DataFrame:
    """Unpack the complete archive in ``zip_bytes``, replacing that column with the ``BLOCK_SCHEMA`` columns.

    Each archive yields one row per block of lines in its rating and catalog members, plus a status row with a null
    ``member`` whose ``damage`` describes the corruption, if any. Blocks from a corrupt archive are unreliable. A
    member is shadowed if a later member has the same path.
    """

    def unpack_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from unzip.unpack_archive(
                io.BytesIO(row["zip_bytes"]), BASE_NAMES, block_bytes
            )

    return _map_consecutive_groups(
        archives,
        ["zip_bytes"],
        unpack_rows,
        BLOCK_SCHEMA if with_text else COUNT_SCHEMA,
    )


def unpack_in_sections(
    chunks: DataFrame, block_bytes: int, section_bytes: int
) -> DataFrame:
    """Like :func:`unpack`, but for multi-chunk archives. Emits one ``damage`` row per corrupt section."""
    archive_keys = chunks.drop(*CHUNK_COLUMNS).columns

    def explode_bins_expr(start: str, stop: str) -> str:
        return f"explode(sequence({start} DIV {section_bytes}, ({stop} - 1) DIV {section_bytes})) AS stretch"

    def join_overlapping_chunks(ranges: DataFrame) -> DataFrame:
        """Range-join chunks to byte ranges (start as ``section``), deduplicating pairs on their first shared bin."""
        binned_ranges = ranges.selectExpr(
            *archive_keys,
            "start AS section",
            "stop",
            explode_bins_expr("start", "stop"),
        )
        binned_chunks = chunks.selectExpr(
            "*", explode_bins_expr("offset", "offset + length(content)")
        )
        joined_df = lookup(
            binned_chunks,
            binned_ranges,
            [*archive_keys, "stretch"],
            "inner",
            match_null=True,
        )
        joined_df = joined_df.where(
            "offset < stop AND offset + length(content) > section"
        )
        return joined_df.where(
            f"stretch = greatest(offset, section) DIV {section_bytes}"
        ).drop("stop", "stretch")

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        keys = [column for column in df.columns if column in (*archive_keys, "section")]
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        ).sortWithinPartitions(*keys, "offset")

    tail_chunks = repartition_and_sort(
        chunks.where(f"offset + length(content) > size - {unzip.TAIL_BYTES}")
    )
    directory_ranges = _map_consecutive_groups(
        tail_chunks, CHUNK_COLUMNS, unzip.find_directory, "start long, stop long"
    )
    plan_fn = partial(unzip.plan_sections, section_bytes=section_bytes)
    directory_chunks = repartition_and_sort(
        join_overlapping_chunks(materialize(directory_ranges, "directories")).drop(
            "section"
        )
    )
    sections = _map_consecutive_groups(
        directory_chunks,
        CHUNK_COLUMNS,
        plan_fn,
        "start long, stop long, members binary, damage string",
    )
    sections = materialize(sections, "sections")

    valid_sections = sections.where("damage IS NULL")
    # A section's metadata row has a null offset, so it sorts before the section's chunks.
    section_inputs = valid_sections.selectExpr(
        *archive_keys, "start AS section", "members"
    ).unionByName(join_overlapping_chunks(valid_sections), True)
    unpack_fn = partial(
        unzip.unpack_section, base_names=BASE_NAMES, block_bytes=block_bytes
    )
    blocks = _map_consecutive_groups(
        repartition_and_sort(section_inputs),
        ["members", *CHUNK_COLUMNS],
        unpack_fn,
        BLOCK_SCHEMA,
    ).drop("section")
    return blocks.unionByName(
        sections.where("damage IS NOT NULL").select(*archive_keys, "damage"), True
    )


class UnpackedArchives:
    """Archives decompressed once into scratch space, so that their lines can be read repeatedly.

    :param archives: the output of :func:`read_archive_folder`, or a DataFrame of ``archive_id`` and ``zip_bytes``.
    """

    def __init__(
        self,
        archives: DataFrame,
        block_bytes: int = unzip.BLOCK_BYTES,
        section_bytes: int = SECTION_BYTES,
    ):
        self._identity = [
            column
            for column in ("archive_id", "file_name")
            if column in archives.columns
        ]
        if "zip_bytes" in archives.columns:
            blocks = unpack(archives, block_bytes=block_bytes)
        else:
            single_chunk_df = archives.where("length(content) = size").selectExpr(
                *self._identity, "content AS zip_bytes"
            )
            blocks, multi_chunk_df = unpack(
                single_chunk_df, block_bytes=block_bytes
            ), archives.where("length(content) < size")
            if not archives.where("offset > 0").isEmpty():
                blocks = blocks.unionByName(
                    unpack_in_sections(multi_chunk_df, block_bytes, section_bytes)
                )
        blocks = materialize(
            blocks.repartition(*self._identity, "member_no", "lines_before"),
            "archive-blocks",
        )
        corrupt_df = (
            blocks.where("damage IS NOT NULL")
            .groupBy(*self._identity)
            .agg(F.min("damage").alias("reason"))
        )
        self._broken = materialize(corrupt_df, "broken-archives")
        join_condition = [
            blocks[column].eqNullSafe(self._broken[column]) for column in self._identity
        ]
        self._blocks = blocks.join(self._broken, join_condition, "anti")

    def broken(self) -> DataFrame:
        """Return the corrupt archives, each with a ``reason``. They are excluded from :meth:`lines`."""
        return self._broken

    def lines(self, *base_names: str) -> DataFrame:
        """Return each ``line`` of the members with these base names, with ``member``, ``member_no`` and ``line_no``."""
        blocks = self._blocks.where(F.col("base_name").isin(*base_names)).where(
            "NOT is_shadowed"
        )
        lines = blocks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        line_no_expr = "lines_before + position + 1 AS line_no"
        return lines.selectExpr(
            *self._identity, "member", "member_no", line_no_expr, "line"
        )


def _map_consecutive_groups(
    df: DataFrame, input_cols: Sequence[str], handle: Callable, output_ddl: str
) -> DataFrame:
    """Group consecutive rows by all columns except ``input_cols``, and replace those with the output of ``handle``."""
    keys_df = df.drop(*input_cols)
    schema = StructType([*keys_df.schema, *StructType.fromDDL(output_ddl)])
    map_fn = partial(
        unzip.for_each_run,
        keys=keys_df.columns,
        handle=handle,
        schema=to_arrow_schema(schema),
    )
    return df.mapInArrow(map_fn, schema)
