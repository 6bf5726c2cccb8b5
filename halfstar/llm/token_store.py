"""Storage for a tokenized corpus: a single stream of token ids, ordered by ``doc_id`` and split into bit-packed files.

``<path>/ids`` holds files in the :mod:`halfstar.llm.bit_packing` format; documents never span files. ``<path>/index``
is a Parquet table with each file's ``file_name``, ``first_id``, ``last_id``, ``n_ids`` and ``start`` offset in the
stream. The index is written last, so its presence marks the store as complete. All I/O goes through Spark, so any
file system that Spark supports will work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    split_by_size,
    cache_per_worker,
    release_memory,
    iter_with_memory_release,
    value_lengths,
)
from halfstar.llm.bit_packing import (
    HEADER_BYTES,
    CorruptTokenFileError,
    TokenFile,
    required_bits,
    build_token_file,
)
from halfstar.llm.encoders import Encode, Encoder
from halfstar.llm.rows import sanitize_text, materialize_and_cleanup
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import add_cumulative_count
from halfstar.session import session_defaults
from halfstar.sources.filesystem import escape_glob

IDS_PER_FILE = 1 << 22
TEXT_BYTES_PER_CHUNK = 2 << 20
IDS_PER_BATCH = 1 << 18
# Limit the Arrow batch size: the JVM and the Python worker hold several off-heap copies of each batch of texts.
WRITE_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * TEXT_BYTES_PER_CHUNK)
}

HEADER_SCHEMA = "part int, number int, n_ids bigint, first_id bigint, last_id bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: Encoder,
        end_id: int,
        ids_per_file: int = IDS_PER_FILE,
    ) -> TokenStore:
        """Tokenize each ``text`` in full, append ``end_id``, and write the stream to ``path``, which must not exist.

        Null or empty text produces only the end id, and invalid UTF-8 bytes become the Unicode replacement character.
        Every row is written, including duplicates. Rows with a null ``doc_id`` come first, and ties on ``doc_id`` are
        broken by a hash of the text. A very long text can make its file exceed ``ids_per_file``. Empty input produces
        an empty store. Other columns are ignored.
        """
        if end_id < 0:
            raise ValueError("the end id must not be negative")
        bits = required_bits(max(len(encoder.spellings()), end_id + 1))
        id_dtype = np.min_scalar_type((1 << bits) - 1)
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        # Including the input partition id lets the sort spread identical rows across tasks, avoiding skew.
        tiebreakers = {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
        sorted_texts = (
            texts.withColumns(tiebreakers)
            .orderBy("doc_id", *tiebreakers)
            .drop(*tiebreakers)
        )
        get_encode_fn = cache_per_worker(docs.sparkSession, encoder.start)

        def encode_into_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _build_files(
                id_dtype,
                bits,
                ids_per_file,
                _encode_batches(get_encode_fn(), end_id, id_dtype, batches),
            )
            release_memory()

        files = sorted_texts.mapInArrow(encode_into_files, "content binary")
        # The text writer stores each value's bytes verbatim, plus a trailing newline that readers ignore.
        writer = files.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        with session_defaults(docs.sparkSession, WRITE_DEFAULTS):
            writer.text(f"{path}/ids", compression="none")
        store = cls(docs.sparkSession, path)
        store._describe_files().write.parquet(f"{path}/index")
        return store

    def index(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.path}/index"))

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        The ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.

        :param between: inclusive ``doc_id`` range to read. Files outside the range aren't opened, and blocks outside
            it aren't unpacked.
        """
        file_filter = between and (F.col("last_id") >= between[0]) & ~(
            F.col("first_id") > between[1]
        ).eqNullSafe(True)
        return self._placed_files(file_filter).mapInArrow(
            partial(_read_documents, between), DOCUMENT_SCHEMA
        )

    def stream(self, start: int = 0, stop: int = 2**63 - 1) -> DataFrame:
        """Return the ids at positions ``[start, stop)``, across documents and files, as chunks with a ``start`` offset.

        Use this to resume a training run from a token offset. ``ids`` has the same format as in :meth:`documents`.
        Only files and blocks that overlap the range are read, and positions outside the stream are ignored.
        """
        file_filter = (F.col("start") < stop) & (
            F.col("start") + F.col("n_ids") > start
        )
        return self._placed_files(file_filter).mapInArrow(
            partial(_read_range, start, stop), "start bigint, ids binary"
        )

    def damaged_files(self) -> DataFrame:
        """Return the ``file_name`` and ``damage`` of each indexed file that is missing, truncated or corrupted.

        Use this to verify a copied store without unpacking any ids. An intact store returns no rows.
        """
        validation_results = self._files().mapInArrow(
            _validate_files, "file_name string, n_found bigint, damage string"
        )
        mismatch = F.when(
            F.col("n_found") != F.col("n_ids"),
            "it has another number of ids than the index says",
        )
        error_message = F.coalesce(
            "damage", F.when(F.isnull("n_found"), "it is missing or empty"), mismatch
        )
        return (
            self.index()
            .join(validation_results, "file_name", "left")
            .select("file_name", error_message.alias("damage"))
            .dropna()
        )

    def _placed_files(self, file_filter: Column | None) -> DataFrame:
        """Return each file's ``content`` and ``start`` offset, optionally filtered by a predicate on the index."""
        files, index = self._files(), self.index()
        if file_filter is not None:
            index = index.filter(file_filter)
            files = files.filter(
                F.col("file_name").between(
                    *index.agg(F.min("file_name"), F.max("file_name")).first()
                )
            )
        return lookup(files, index.select("file_name", "start"), "file_name", "inner")

    def _files(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(
            escape_glob(f"{self.path}/ids")
        )
        return files.select("_metadata.file_name", "content")

    def _describe_files(self) -> DataFrame:
        header = F.from_json(
            F.substring("content", 1, HEADER_BYTES).cast("string"), HEADER_SCHEMA
        )
        files = materialize_and_cleanup(
            self._files().select("file_name", F.inline(F.array(header))), "token-files"
        )
        counts = files.withColumns({"n": F.col("n_ids"), "stream": F.lit(0)})
        cumulative_counts = add_cumulative_count(
            counts, "stream", "number", band=F.col("part")
        )
        return cumulative_counts.selectExpr(
            "file_name", "first_id", "last_id", "n_ids", "n_up_to - n AS start"
        )


def _encode_batches(
    encode: Encode, end_id: int, id_dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for start, stop in split_by_size(
            value_lengths(batch["text"]), TEXT_BYTES_PER_CHUNK
        ):
            token_lists = encode(batch["text"][start:stop])
            offsets = token_lists.offsets.to_numpy()
            ids = np.insert(
                token_lists.values.to_numpy().astype(id_dtype), offsets[1:], end_id
            )
            terminated_ids = binary_array(ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][start:stop], "ids": terminated_ids}
            )


def _build_files(
    id_dtype: np.dtype, bits: int, ids_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_number, docs in enumerate(
        _rebatch_by_size(batches, ids_per_file * id_dtype.itemsize)
    ):
        data, offsets = to_bytes_and_offsets(docs["ids"])
        doc_ids = docs["doc_id"].to_pylist()
        offsets = offsets // id_dtype.itemsize
        content = build_token_file(
            doc_ids,
            offsets,
            data.view(id_dtype),
            bits,
            part=partition_id,
            number=file_number,
        )
        yield pa.record_batch({"content": pa.array([content], pa.binary())})


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` bytes of ``ids`` each, preserving their order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = value_lengths(batch["ids"])
        for start, stop in split_by_size(sizes, target_bytes):
            buffer.append(batch[start:stop])
            buffered_bytes += sizes[start:stop].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for content, file_start in zip(batch["content"], batch["start"].to_pylist()):
            file = TokenFile(content.as_buffer())
            end = min(stop - file_start, file.n_ids)
            for offset in range(max(start - file_start, 0), end, IDS_PER_BATCH):
                ids = file.ids(offset, min(offset + IDS_PER_BATCH, end))
                yield pa.record_batch(
                    {"start": [file_start + offset], "ids": [ids.tobytes()]}
                )


def _validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def validate_file(content: pa.Scalar) -> dict:
        try:
            file = TokenFile(content.as_buffer())
            file.check()
        except CorruptTokenFileError as error:
            return {"damage": str(error)}
        return {"n_found": file.n_ids}

    schema = pa.schema({"n_found": pa.int64(), "damage": pa.string()})
    for batch in iter_with_memory_release(batches):
        results = pa.RecordBatch.from_pylist(
            list(map(validate_file, batch["content"])), schema
        )
        yield results.add_column(0, "file_name", batch["file_name"])


def _read_documents(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for content, file_start in zip(batch["content"], batch["start"].to_pylist()):
            file = TokenFile(content.as_buffer())
            selected_indices = np.arange(len(file.doc_ids))
            if between:
                selected_indices = selected_indices[
                    ~file.is_unnamed
                    & (file.doc_ids >= between[0])
                    & (file.doc_ids <= between[1])
                ]
            for start, stop in split_by_size(
                np.diff(file.bounds)[selected_indices], IDS_PER_BATCH
            ):
                doc_indices = selected_indices[start:stop]
                offsets = file.bounds[doc_indices[0] : doc_indices[-1] + 2]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            file.doc_ids[doc_indices], mask=file.is_unnamed[doc_indices]
                        ),
                        "start": file_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(
                            file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ).cast(pa.binary()),
                    }
                )
