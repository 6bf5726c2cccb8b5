"""Compute each document's word shingle set and its prefix, with shingles ordered by ascending document frequency.

One row per shingle would shuffle many times the size of the text. Instead, documents are hash-partitioned into
blocks. Each block sends every counting shard one packed request row (four bytes per shingle) and gets back a response
(one byte per shingle). Each sender has at most ``MAX_FAN_OUT`` recipients. With more shards than that, requests pass
through relays that partially aggregate the counts, so the row count stays linear in the corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    release_memory,
    mix_hash64,
    value_lengths,
    run_start_mask,
)
from halfstar.llm.rows import (
    compute_num_chunks,
    repartition_round_robin,
    hash_chunk_id,
    materialize_and_cleanup,
)

# Block, counting shard and bitmap sizing only; these don't affect the result.
BYTES_PER_BLOCK = 4 << 20
MAX_FAN_OUT = 1 << 10
BITMAP_WORDS = 16

QUESTION_SCHEMA = "shard int, asker int, keys binary, counts binary"
ANSWER_SCHEMA = "replier int, recipient int, levels binary"

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def shingle_profiles(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and the columns used for prefix filtering.

    All columns except ``doc_id`` and ``size`` are null if the document can't match any other.

    Two sets with a Jaccard similarity of at least ``threshold`` have a shingle in common in their prefixes.
    ``prefix`` excludes shingles unique to the document, and ``shingles`` is the full set; both hold 64-bit hashes.
    ``set_key`` is a digest of the set, and ``group_key`` is a digest of the size and prefix. Each shingle flips one
    bit of ``bitmap``, so the Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    n_blocks = max(compute_num_chunks(n_bytes, bytes_per_block), 2)
    block = hash_chunk_id(F.coalesce("doc_id", F.xxhash64("text")), n_blocks)
    blocks = repartition_round_robin(
        texts.withColumn("block", block), "block", n_blocks
    ).groupBy("block")

    hop = _ButterflyHop.first(n_blocks)
    requests = blocks.applyInArrow(
        lambda block: _build_count_requests(block, width, hop), QUESTION_SCHEMA
    )
    profiles = blocks.cogroup(_group_responses(requests, hop)).applyInArrow(
        lambda block, answers: _build_profiles(block, answers, width, threshold),
        from_arrow_schema(PROFILE_SCHEMA),
    )
    return materialize_and_cleanup(profiles, "shingle-profiles")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    nonempty = np.flatnonzero(pc.binary_length(word_lists.flatten()))
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[nonempty]]
    offsets = np.searchsorted(nonempty, word_lists.offsets)

    # Pad non-empty texts with fewer than `width` words so that they produce one shingle.
    lengths = np.diff(offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(offsets[1:], padded_lengths - lengths), 0
    )
    hashes = mix_hash64(word_hashes)
    for shift in range(1, width):
        hashes = mix_hash64(hashes[:-1] + word_hashes[shift:])
    counts = np.maximum(padded_lengths - width + 1, 0)
    hashes = hashes[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.searchsorted(np.flatnonzero(is_first), offsets)


@dataclass(frozen=True)
class _ButterflyHop:
    """One hop in a butterfly network of ``n_nodes`` nodes, with node ids written in base ``fan_out``.

    The upper 32 bits of a hash select its counting shard. Each hop takes the sender's id and replaces the digit with
    place value ``place`` by the corresponding digit of the shard's id.
    """

    n_nodes: int
    fan_out: int
    place: int

    @classmethod
    def first(cls, n_blocks: int) -> _ButterflyHop:
        n_hops = math.ceil(math.log(n_blocks, MAX_FAN_OUT))
        fan_out = math.ceil(n_blocks ** (1 / n_hops))
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    @property
    def onward(self) -> _ButterflyHop | None:
        return (
            _ButterflyHop(self.n_nodes, self.fan_out, self.place // self.fan_out)
            if self.place > 1
            else None
        )

    def questions(self, asker: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the request rows for sorted, distinct hashes.

        Counting shards receive only the lower 32 bits of each hash; a collision can only cause overcounting.
        """
        digits = (
            ((hashes >> 32) * self.n_nodes >> 32).astype(np.int32)
            // self.place
            % self.fan_out
        )
        offsets = np.append(np.flatnonzero(run_start_mask(digits)), len(digits))
        return pa.table(
            {
                "shard": asker
                + (digits[offsets[:-1]] - asker // self.place % self.fan_out)
                * self.place,
                "asker": np.full(len(offsets) - 1, asker, np.int32),
                "keys": binary_array(
                    hashes if self.onward else hashes.astype(np.uint32), offsets
                ).cast(pa.binary()),
                "counts": binary_array(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                ).cast(pa.binary()),
            }
        )


def _group_responses(questions: DataFrame, hop: _ButterflyHop) -> GroupedData:
    """Return the responses to a hop's requests, grouped by requester."""
    shards = repartition_round_robin(questions, "shard", hop.n_nodes).groupBy("shard")
    if hop.onward:
        forwarded = shards.applyInArrow(
            lambda requests: _forward_requests(requests, hop.onward), QUESTION_SCHEMA
        )
        responses = shards.cogroup(
            _group_responses(forwarded, hop.onward)
        ).applyInArrow(_forward_responses, ANSWER_SCHEMA)
    else:
        responses = shards.applyInArrow(_compute_frequency_levels, ANSWER_SCHEMA)
    return repartition_round_robin(responses, "recipient", hop.n_nodes).groupBy(
        "recipient"
    )


def _build_count_requests(block: pa.Table, width: int, hop: _ButterflyHop) -> pa.Table:
    release_memory()
    hashes, _ = shingle_sets(block["text"].combine_chunks(), width)
    return hop.questions(
        block["block"][0].as_py(), *np.unique(hashes, return_counts=True)
    )


def _forward_requests(questions: pa.Table, hop: _ButterflyHop) -> pa.Table:
    unique_hashes, key_indices = np.unique(
        _binary_column_to_numpy(questions, "keys", np.uint64), return_inverse=True
    )
    counts = np.bincount(
        key_indices, _binary_column_to_numpy(questions, "counts", np.uint16)
    )
    return hop.questions(questions["shard"][0].as_py(), unique_hashes, counts)


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return each requested key's log-scaled document frequency: 0 for one document, plus 4 per doubling."""
    key_indices = (
        pa.array(_binary_column_to_numpy(questions, "keys", np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    levels = (
        4
        * np.log2(
            np.bincount(
                key_indices, _binary_column_to_numpy(questions, "counts", np.uint16)
            )
        )
    ).astype(np.uint8)
    return _build_responses(questions, levels[key_indices])


def _forward_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        questions,
        _lookup_frequency_levels(
            _binary_column_to_numpy(questions, "keys", np.uint64), answers
        ),
    )


def _build_responses(questions: pa.Table, levels: np.ndarray) -> pa.Table:
    packed = binary_array(
        levels, lengths_to_offsets(value_lengths(questions["counts"]) // 2)
    ).cast(pa.binary())
    return pa.table(
        {
            "replier": questions["shard"],
            "recipient": questions["asker"],
            "levels": packed,
        }
    )


def _lookup_frequency_levels(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    return _binary_column_to_numpy(answers.sort_by("replier"), "levels", np.uint8)[
        np.unique(hashes, return_inverse=True)[1]
    ]


def _binary_column_to_numpy(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return to_bytes_and_offsets(rows[column].combine_chunks())[0].view(kind)


def _build_profiles(
    block: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    release_memory()
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    levels = _lookup_frequency_levels(hashes, answers)
    rows = []
    for doc_id, start, stop in zip(
        block["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        shingles = hashes[start:stop].view(np.int64)
        frequency_levels = levels[start:stop]
        size = stop - start
        row = {"doc_id": doc_id, "size": size}
        n_singletons = size - np.count_nonzero(frequency_levels)
        prefix_length = size - math.ceil(threshold * size) + 1
        if size and n_singletons < prefix_length:
            prefix = shingles[
                np.argsort(frequency_levels, kind="stable")[n_singletons:prefix_length]
            ]
            keys = {
                "set_key": xxh3_128_digest(shingles),
                "group_key": xxh3_128_digest(np.append(prefix, size)),
            }
            bit_counts = np.bincount(
                shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
            )
            row |= keys | {
                "prefix": prefix,
                "bitmap": np.packbits(bit_counts & 1).view(np.int64),
                "shingles": shingles,
            }
        rows.append(row)
    return pa.Table.from_pylist(rows, PROFILE_SCHEMA)
