"""Utilities for running NumPy code over Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.rows import temp_column_name

T = TypeVar("T")

BYTES_PER_CHUNK = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    bytes_per_chunk: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are sent to Python.

    :param compute: takes one Arrow array per input and returns one array per output column. It is called on chunks
        of whole rows, each holding about ``bytes_per_chunk`` of the first input.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for start, stop in split_by_size(
                value_lengths(batch.field(0)), bytes_per_chunk
            ):
                results = compute(*batch[start:stop].flatten())
                arrays = [
                    _to_arrow(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    compute_udf = F.arrow_udf(compute_chunks, return_type)
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Wrapping the UDF in a generator (explode) stops the optimizer from duplicating the call in a downstream filter.
    result_col = temp_column_name("result")
    result_df = df.withColumn(result_col, F.explode(F.array(compute_udf(input_struct))))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and reuses the result across a stage's tasks."""
    # A worker keeps its own copy of a broadcast value until it runs a task that doesn't use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at each allocator's high-water mark."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield each batch, releasing unused memory before reading the next."""
    for batch in batches:
        yield batch
        release_memory()


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return string lengths in bytes or list lengths in elements, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ``(start, stop)`` ranges. A range may exceed ``limit`` by less than its last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(sizes)])


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, spreading each input bit across the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, dtype=np.int32), values)


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
