"""Read files of any type and size as byte chunks, in parallel, through Spark's file systems.

Spark's binary reader loads a whole file into one row. Its text reader instead splits a file across tasks and returns
the bytes between line feeds unchanged, so rejoining the lines reconstructs the file. Compressed data contains a line
feed every few hundred bytes, and only the bytes between two line feeds have to fit in memory.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup
from halfstar.sources.filesystem import escape_glob
from halfstar.sources.scratch import materialize

CHUNK_BYTES = 1 << 20
# Limit the batch size, or readers would hold thousands of chunks in memory at once.
CHUNKS_PER_BATCH = 16

# ``split`` is the start offset of a task's input split; ``at`` is the chunk's offset within the bytes that task read.
SPLIT_SCHEMA = "file_name string, size bigint, split bigint, at bigint, content binary"


def read_chunks(
    spark: SparkSession, folder: str, pattern: str = "*", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's files as one row per chunk, with ``file_name``, file ``size``, ``offset`` and ``content``.

    The files are read once and materialized in scratch space. An empty file yields one empty chunk. Files whose
    extension matches a Spark compression codec, such as ``.gz``, are not supported.
    """
    text_df = spark.read.options(lineSep="\n", pathGlobFilter=pattern).text(
        escape_glob(folder)
    )
    metadata_exprs = (
        "_metadata.file_name",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
    )
    chunks = _concat_lines_into_chunks(
        text_df.selectExpr(*metadata_exprs, "binary(value) AS line"), chunk_bytes
    )
    chunks = materialize(
        chunks, "chunks", options={"parquet.block.row.count.limit": CHUNKS_PER_BATCH}
    )
    all_single_chunk = chunks.where(
        "split + at > 0 OR length(content) < size"
    ).isEmpty()
    chunks_with_offsets = (
        chunks.withColumnRenamed("at", "offset")
        if all_single_chunk
        else _add_offsets(chunks)
    )
    # Truncate to the file size, because a line feed was appended to the last line even if it had none.
    content_expr = (
        "substring(content, 1, int(least(size - offset, length(content)))) AS content"
    )
    empty_files = (
        _list_input_files(text_df)
        .join(chunks, "file_name", "anti")
        .selectExpr("file_name", "0L", "0L", "X''")
    )
    all_chunks = chunks_with_offsets.selectExpr(
        "file_name", "size", "offset", content_expr
    ).union(empty_files)
    return all_chunks.withColumn(
        "file_name", F.expr("url_decode(replace(file_name, '+', '%2B'))")
    )


def _concat_lines_into_chunks(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(SPLIT_SCHEMA))

    def concat_lines_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            split_keys = np.column_stack(
                [batch["file_name"].dictionary_encode().indices, batch["split"]]
            )
            group_starts = np.flatnonzero(
                np.diff(split_keys, axis=0, prepend=-1).any(axis=1)
            )
            line_groups = pa.ListArray.from_arrays(
                [*group_starts, len(batch)], batch["line"].cast(pa.binary())
            )
            splits = batch.drop_columns("line").take(group_starts)
            yield from zip(
                splits.to_pylist(), pc.binary_join(line_groups, b"\n").to_pylist()
            )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split, segments in groupby(
            concat_lines_by_split(batches), lambda segment: segment[0]
        ):
            buffer, offset = bytearray(), 0
            for _, content in segments:
                buffer += content
                while len(buffer) > chunk_bytes:
                    yield split | {"at": offset, "content": buffer[:chunk_bytes]}
                    del buffer[:chunk_bytes]
                    offset += chunk_bytes
                buffer += b"\n"
            yield split | {"at": offset, "content": buffer}

    def build_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(iter_chunks(batches), CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunks, schema)

    return lines.mapInArrow(build_chunk_batches, SPLIT_SCHEMA)


def _add_offsets(chunks: DataFrame) -> DataFrame:
    """Compute file offsets from cumulative split sizes, and restore any byte order mark the text reader stripped."""
    splits = chunks.groupBy("file_name", "size", "split").agg(
        F.sum(F.length("content")).alias("n")
    )
    splits = splits.selectExpr(
        "file_name",
        "split",
        "sum(n) OVER (PARTITION BY file_name ORDER BY split) - n AS n_before",
        "sum(n) OVER (PARTITION BY file_name) < size AS lacks_mark",
    )
    joined_df = lookup(chunks, materialize(splits, "splits"), ["file_name", "split"])
    bom = F.when(F.col("lacks_mark"), codecs.BOM_UTF8).otherwise(b"")
    offset = F.col("n_before") + F.col("at")
    content = F.when(offset == 0, F.concat(bom, "content")).otherwise(F.col("content"))
    return joined_df.withColumns(
        {
            "offset": F.when(offset == 0, offset).otherwise(offset + F.length(bom)),
            "content": content,
        }
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """List the names in Spark's file index, including empty files (such as failed uploads) that the scan skips."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(
        "substring_index(value, '/', -1) AS file_name"
    )
