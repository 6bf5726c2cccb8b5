"""Exact substring deduplication: remove every long passage that occurred earlier, using suffix arrays.

A single suffix array would be several times the size of the corpus, so suffixes are sharded by a hash of their
anchor (see :mod:`halfstar.llm.fragments`). Suffixes with a unique anchor can't repeat and are never shuffled. Each
shard inserts its text in batches, in corpus order, into the log-structured suffix arrays of
:mod:`halfstar.llm.suffix_levels`. Hashes are used only for partitioning; every match is a byte-for-byte comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    list_array,
    offsets_to_segment_ids,
    value_lengths,
    with_arrow_columns,
)
from halfstar.llm.fragments import (
    ANCHOR_SCHEMA,
    FRAGMENT_SCHEMA,
    MARK_SCHEMA,
    RepeatedWindowFinder,
    merge_spans,
)
from halfstar.llm.rows import (
    compute_num_chunks,
    deduplicate_by_id,
    materialize_and_cleanup,
    temp_column_name,
)
from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions

MIN_BYTES = 100
# Shard sizing only; this doesn't affect the result.
WINDOWS_PER_SHARD = 1 << 20
# Ids below this value are reserved for earlier texts.
MIN_DOC_ID_AFTER_HISTORY = -(1 << 63) + (1 << 56)

SPAN_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id`` and ``marks`` (possibly overlapping UTF-8 byte spans) for each document with repeats.

    :param docs: must have ``doc_id`` (unique or null) and ``text`` columns.
    """
    finder = RepeatedWindowFinder(min_bytes)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    ).dropna()
    anchors = texts.mapInArrow(finder.find_anchors, ANCHOR_SCHEMA)

    # Estimate each anchor's distinct fragment count from the lowest unset bit (Flajolet-Martin). If there are too
    # many for one shard, the fragments are split and sharded by longer cores, down to single windows.
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.bit_or("variety").alias("bits")
    )
    step_expr = f"greatest(least({windows_per_shard // 8} DIV (~bits & (bits + 1)), {finder.n_offsets}), 1) AS step"
    repeated_anchors = materialize_and_cleanup(
        anchor_stats.filter("n > 1").selectExpr("anchor", "n", step_expr),
        "shared-anchors",
    )
    n_windows = repeated_anchors.agg(F.sum("n") * finder.n_offsets / 2).first()[0]
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_shards = n_tasks * compute_num_chunks(n_windows, n_tasks * windows_per_shard)

    positions = lookup(
        anchors, repeated_anchors.drop("n"), "anchor", "inner", counts=repeated_anchors
    )
    positions = positions.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "step"))).alias("places")
    )
    candidates = texts.join(
        materialize_and_cleanup(positions, "places"), "doc_id"
    ).sortWithinPartitions("doc_id")
    fragments = candidates.mapInArrow(finder.cut_fragments, FRAGMENT_SCHEMA)

    core_expr = "nvl2(fragment, hash(substring(fragment, core_start + 1, core_length)), hash(doc_id)) AS core"
    sharded = fragments.selectExpr(
        core_expr,
        f"pmod(core, {n_shards}) AS shard",
        "doc_id",
        "start",
        "end",
        "fragment",
    )
    sorted_fragments = sharded.repartitionById(n_tasks, "shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )
    marks = sorted_fragments.mapInArrow(finder.mark_repeats, MARK_SCHEMA).groupBy(
        "doc_id"
    )
    return materialize_and_cleanup(
        marks.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("marks")
        ),
        "marks",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    windows_per_shard: int = WINDOWS_PER_SHARD,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add or replace ``spans``, the maximal byte spans to remove from ``text``, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, either in a document
    with a smaller ``doc_id`` or in the same document. Matches may overlap, never cross document boundaries, and are
    evaluated against the original input. Null text is treated as empty. Rows are deduplicated by id (see
    :func:`deduplicate_by_id`), and rows with a null id are excluded from matching and keep their full text. Long
    texts are searched without truncation, and empty input gives empty output.

    :param whole_characters: keep characters that are only partly repeated, so that ``kept`` is valid UTF-8.
    :param earlier: additional ``text`` rows that are treated as preceding all documents.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    marks_col = temp_column_name("marks")
    texts = docs if earlier is None else _prepend_earlier_texts(earlier, docs)
    repeats = find_repeats(texts, min_bytes, windows_per_shard).withColumnRenamed(
        "marks", marks_col
    )
    inputs = [F.coalesce("text", F.lit("")).cast("binary"), F.col(marks_col)]
    remove_spans = partial(_remove_marked_spans, whole_characters)
    return with_arrow_columns(
        docs.join(repeats, "doc_id", "left"),
        remove_spans,
        inputs,
        f"spans {SPAN_TYPE}, kept binary",
    ).drop(marks_col)


def _prepend_earlier_texts(earlier: DataFrame, docs: DataFrame) -> DataFrame:
    """Union ``earlier`` and ``docs`` as ``doc_id`` and ``text``, giving earlier texts ids below every document id."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    min_doc_id = texts.agg(F.min("doc_id")).first()[0] or 0
    if min_doc_id < MIN_DOC_ID_AFTER_HISTORY:
        raise ValueError(
            f"documents that follow earlier texts need ids of at least {MIN_DOC_ID_AFTER_HISTORY}"
        )
    doc_id = (F.lit(min_doc_id - 1) - F.monotonically_increasing_id()).alias("doc_id")
    return materialize_and_cleanup(
        earlier.select(doc_id, F.col("text").cast("binary")), "earlier-texts"
    ).union(texts)


def _remove_marked_spans(
    whole_characters: bool, texts: pa.Array, marks: pa.Array
) -> list[pa.Array]:
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends = (field.to_numpy() for field in marks.flatten().flatten())
    row_indices, starts, ends = merge_spans(
        offsets_to_segment_ids(lengths_to_offsets(value_lengths(marks))), starts, ends
    )
    starts, ends = starts + offsets[row_indices], ends + offsets[row_indices]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )

    # Span boundaries split the concatenated texts into alternating kept and removed segments.
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    fields = [
        (boundary - offsets[row_indices]).astype(np.int32)
        for boundary in (starts, ends)
    ]
    spans = list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), span_offsets
    )
    return [
        spans,
        binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    ]
