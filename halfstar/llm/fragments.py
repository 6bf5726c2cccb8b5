"""Split texts into fragments so that identical windows can be co-partitioned. Runs in Python workers.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is its short
substring with the smallest hash, so identical windows have the same anchor at the same offset. Consecutive windows
usually share an anchor; the text they cover is a *fragment*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm.batches import (
    BYTES_PER_CHUNK,
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    split_by_size,
    offsets_to_segment_ids,
    concat_ranges,
    iter_with_memory_release,
    mix_hash64,
    value_lengths,
    run_start_mask,
)
from halfstar.llm.suffix_levels import SuffixLevels, strings_at

ANCHOR_SCHEMA = "anchor bigint, variety bigint, doc_id bigint, place bigint"
FRAGMENT_SCHEMA = "doc_id bigint, start int, end int, fragment binary, core_start int, core_length int"
MARK_SCHEMA = "doc_id bigint, start int, end int"
SPELLED_SCHEMA = "anchor bigint, fragment binary"

# The ``place`` column packs a fragment's location (start, window count and anchor offset) into fields of this width.
FIELD_BITS = 16
FIELD_MASK = (1 << FIELD_BITS) - 1
MULTIPLIER = np.uint32(0x9E3779B1)

# Chunk, batch and cache sizes; none affects the result. Positions within a chunk of windows must fit in FIELD_BITS.
WINDOWS_PER_SWEEP = 60_000
BYTES_PER_BATCH = 1 << 19
MAX_REMEMBERED_BYTES = 1 << 24


@dataclass(frozen=True)
class RepeatedWindowFinder:
    """Pipeline steps for finding windows of ``length`` bytes that duplicate an earlier window."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 4096:
            raise ValueError("repeats must be from 8 to 4096 bytes long")

    @property
    def anchor_length(self) -> int:
        """The largest power of two not exceeding a third of the window length, but at least one machine word."""
        return max(1 << (self.length // 3).bit_length() - 1, 8)

    @property
    def n_offsets(self) -> int:
        """The number of possible anchor offsets in a window, which is also the maximum window count per fragment."""
        return self.length - self.anchor_length + 1

    @property
    def max_fragment_length(self) -> int:
        return self.length + self.n_offsets - 1

    def find_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per fragment of each ``text``. ``variety`` is the lowest set bit of the fragment's hash."""
        for batch in iter_with_memory_release(batches):
            data, text_offsets = to_bytes_and_offsets(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for chunk_start in range(0, len(data) - self.length + 1, WINDOWS_PER_SWEEP):
                chunk = data[
                    chunk_start : chunk_start + WINDOWS_PER_SWEEP + self.length - 1
                ]
                anchors = self._anchor_of_each_window(chunk)

                # A fragment also ends at its text's last complete window. Windows that span two texts are dropped.
                is_fragment_start = run_start_mask(anchors)
                boundaries = (
                    np.concatenate([text_offsets, text_offsets - self.length + 1])
                    - chunk_start
                )
                is_fragment_start[
                    boundaries[
                        (boundaries >= 0) & (boundaries < len(is_fragment_start))
                    ]
                ] = True
                first_windows = np.flatnonzero(is_fragment_start)
                window_counts = np.diff(first_windows, append=len(is_fragment_start))
                doc_indices = (
                    np.searchsorted(
                        text_offsets, first_windows + chunk_start, side="right"
                    )
                    - 1
                )
                is_within_text = (
                    first_windows + chunk_start + self.length
                    <= text_offsets[doc_indices + 1]
                )
                first_windows = first_windows[is_within_text]
                window_counts = window_counts[is_within_text]
                doc_indices = doc_indices[is_within_text]

                starts = first_windows + chunk_start - text_offsets[doc_indices]
                fragment_hashes = _hash_spans(
                    chunk,
                    first_windows,
                    window_counts + self.length - 1,
                    self.max_fragment_length,
                )
                yield pa.record_batch(
                    {
                        "anchor": _hash_spans(
                            chunk,
                            anchors[first_windows],
                            self.anchor_length,
                            self.anchor_length,
                        ),
                        "variety": fragment_hashes & -fragment_hashes,
                        "doc_id": doc_ids[doc_indices],
                        "place": (starts << FIELD_BITS | window_counts) << FIELD_BITS
                        | anchors[first_windows] - first_windows,
                    }
                )

    def spell_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``anchor`` and bytes of each ``fragment``. Together, a text's fragments cover all its windows."""
        for batch in batches:
            data, text_offsets = to_bytes_and_offsets(batch["text"])
            keyed_by_offset = pa.record_batch(
                {"doc_id": text_offsets[:-1], "text": batch["text"]}
            )
            for anchor_batch in self.find_anchors([keyed_by_offset]):
                starts, window_counts, _ = _unpack_locations(
                    anchor_batch["place"].to_numpy()
                )
                lengths = window_counts + self.length - 1
                fragments = binary_array(
                    data[
                        concat_ranges(
                            anchor_batch["doc_id"].to_numpy() + starts, lengths
                        )
                    ],
                    lengths_to_offsets(lengths),
                )
                yield pa.record_batch(
                    {
                        "anchor": anchor_batch["anchor"],
                        "fragment": fragments.cast(pa.binary()),
                    }
                )

    def cut_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract the fragments at the ``places`` of each ``text``, split into runs of at most ``step`` windows.

        Documents must arrive in order. A fragment this task has already seen is a full duplicate and is emitted
        without its bytes, which avoids the skew of shuffling every copy of a common passage to one task.
        """
        seen = self._fragment_index()
        for batch in iter_with_memory_release(batches):
            for start, stop in split_by_size(
                value_lengths(batch["text"]), BYTES_PER_CHUNK
            ):
                docs = batch[start:stop]
                data, text_offsets = to_bytes_and_offsets(docs["text"])
                locations, steps = (
                    field.to_numpy() for field in docs["places"].flatten().flatten()
                )
                doc_indices = offsets_to_segment_ids(
                    lengths_to_offsets(value_lengths(docs["places"]))
                )
                n_chunks = 1 + len(locations) * seen.depth // (2 * BYTES_PER_CHUNK)
                for chunk_indices in np.array_split(
                    np.arange(len(locations)), n_chunks
                ):
                    if len(seen) * seen.depth > MAX_REMEMBERED_BYTES:
                        seen = self._fragment_index()
                    doc_ids = docs["doc_id"].to_numpy()[doc_indices[chunk_indices]]
                    doc_offsets = text_offsets[doc_indices[chunk_indices]]
                    yield from self._cut(
                        seen,
                        data,
                        doc_ids,
                        doc_offsets,
                        locations[chunk_indices],
                        steps[chunk_indices],
                    )

    def mark_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by duplicate windows. Fragments must be sorted by ``shard``, then in corpus order.

        Each shard uses two suffix array indexes. The sparse index holds one suffix per fragment and detects full
        duplicates. The dense index detects partial duplicates; it holds one suffix per window of each remaining
        fragment that shares its ``core`` with a different fragment.
        """
        batches = _split_batches_by_shard(iter_with_memory_release(batches))
        for _, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            sparse_index = self._fragment_index()
            dense_index = SuffixLevels(self.length)
            first_occurrences = []
            for batch in shard_batches:
                data, offsets = to_bytes_and_offsets(batch["fragment"].drop_null())
                is_duplicate = np.array(batch["fragment"].is_null())
                is_duplicate[~is_duplicate] = _index_full_slots(
                    sparse_index,
                    _slots(data, offsets[:-1], np.diff(offsets), sparse_index.depth),
                )
                yield batch.select(["doc_id", "start", "end"]).filter(is_duplicate)
                first_occurrences.append(batch.filter(~is_duplicate))

            distinct_fragments = pa.concat_batches(first_occurrences)
            core_ids = distinct_fragments["core"].dictionary_encode().indices.to_numpy()
            for batch in _split_batches_by_shard(
                [distinct_fragments.filter(np.bincount(core_ids)[core_ids] > 1)]
            ):
                yield self._mark_windows(batch, dense_index)

    def _anchor_of_each_window(self, data: np.ndarray) -> np.ndarray:
        """Return the start of the leftmost minimum-hash substring in each window.

        Both the hashes and the sliding minimum are computed by repeatedly doubling the range they cover.
        """
        hashes = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
        hash_width = 4
        while hash_width < self.anchor_length:
            hashes = (
                hashes[:-hash_width] * MULTIPLIER ^ hashes[hash_width:]
            ) * MULTIPLIER
            hash_width = 2 * hash_width
        min_keys = hashes & ~np.uint32(FIELD_MASK) | np.arange(
            len(hashes), dtype=np.uint32
        )
        range_width = 1
        while range_width < self.n_offsets:
            shift = min(range_width, self.n_offsets - range_width)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            range_width = range_width + shift
        return min_keys & np.uint32(FIELD_MASK)

    def _fragment_index(self) -> SuffixLevels:
        return SuffixLevels(self.max_fragment_length + 1)

    def _cut(
        self,
        seen: SuffixLevels,
        data: np.ndarray,
        doc_ids: np.ndarray,
        doc_offsets: np.ndarray,
        locations: np.ndarray,
        steps: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        starts, window_counts, anchor_offsets = _unpack_locations(locations)
        anchors = starts + anchor_offsets
        last_windows = starts + window_counts - 1
        is_duplicate = _index_full_slots(
            seen,
            _slots(
                data, doc_offsets + starts, window_counts + self.length - 1, seen.depth
            ),
        )
        span_columns = _build_span_columns(
            doc_ids[is_duplicate],
            starts[is_duplicate],
            last_windows[is_duplicate] + self.length,
        )
        null_column_types = {
            "fragment": pa.binary(),
            "core_start": pa.int32(),
            "core_length": pa.int32(),
        }
        yield pa.record_batch(
            span_columns
            | {
                name: pa.nulls(len(span_columns["end"]), dtype)
                for name, dtype in null_column_types.items()
            }
        )

        # Group windows by anchor offset into ranges of ``step`` offsets. All windows in a group contain the same core.
        min_group = (anchors - last_windows) // steps
        n_groups = np.where(is_duplicate, 0, anchor_offsets // steps - min_group + 1)
        fragment_indices = offsets_to_segment_ids(lengths_to_offsets(n_groups))
        core_starts = (
            anchors[fragment_indices]
            - concat_ranges(min_group, n_groups) * steps[fragment_indices]
        )
        starts = np.maximum(
            starts[fragment_indices], core_starts - steps[fragment_indices] + 1
        )
        ends = np.minimum(last_windows[fragment_indices], core_starts) + self.length
        slots = _slots(
            data, doc_offsets[fragment_indices] + starts, ends - starts, seen.depth
        )
        fragments = binary_array(
            slots[_length_mask(ends - starts, seen.depth)],
            lengths_to_offsets(ends - starts),
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[fragment_indices],
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "fragment": fragments.cast(pa.binary()),
                "core_start": (core_starts - starts).astype(np.int32),
                "core_length": (self.length - steps[fragment_indices] + 1).astype(
                    np.int32
                ),
            }
        )

    def _mark_windows(
        self, batch: pa.RecordBatch, dense_index: SuffixLevels
    ) -> pa.RecordBatch:
        data, offsets = to_bytes_and_offsets(batch["fragment"])
        window_counts = np.diff(offsets) - self.length + 1
        positions = concat_ranges(offsets[:-1], window_counts)
        is_duplicate = dense_index.add(data, positions)
        fragment_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))[
            is_duplicate
        ]
        starts = (
            batch["start"].to_numpy()[fragment_indices]
            + positions[is_duplicate]
            - offsets[fragment_indices]
        )
        return pa.record_batch(
            _build_span_columns(
                batch["doc_id"].to_numpy()[fragment_indices],
                starts,
                starts + self.length,
            )
        )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. Each group must be contiguous and sorted by start."""
    is_first = run_start_mask(group_ids)
    group_offsets = np.cumsum(is_first) << 32
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    is_first[1:] = (starts + group_offsets)[1:] > running_max_end[:-1]
    return (
        group_ids[is_first],
        starts[is_first],
        (running_max_end - group_offsets)[np.roll(is_first, -1)],
    )


def _unpack_locations(
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        locations >> 2 * FIELD_BITS,
        locations >> FIELD_BITS & FIELD_MASK,
        locations & FIELD_MASK,
    )


def _build_span_columns(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    doc_ids, starts, ends = merge_spans(doc_ids, starts, ends)
    return {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_start, shard_end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)]
        ):
            for start, end in split_by_size(
                value_lengths(batch["fragment"][shard_start:shard_end]), BYTES_PER_BATCH
            ):
                yield batch[shard_start + start : shard_start + end]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, max_length: int
) -> np.ndarray:
    """Return a 64-bit hash of each span. Spans must be at least eight bytes long."""
    offsets = np.arange(0, max_length, 8)[:, None]
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts + np.minimum(offsets, lengths - 8)
    ]
    return (
        mix_hash64(words + mix_hash64(offsets.astype(np.uint64) + np.uint64(1)))
        .sum(axis=0)
        .view(np.int64)
    )


def _slots(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pack variable-length strings into fixed-width rows, each terminated by a 0x01 byte and zero-padded."""
    min_start = starts.min(initial=len(data))
    max_end = (starts + lengths).max(initial=0)
    padded = np.concatenate([data[min_start:max_end], np.zeros(width, np.uint8)])
    slots = (
        strings_at(padded, starts - min_start, width).view(np.uint8).reshape(-1, width)
    )
    slots *= _length_mask(lengths, width).view(np.uint8)
    slots[np.arange(len(slots)), lengths] = 1
    return slots


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width, k=-1, dtype=bool)[lengths]


def _index_full_slots(index: SuffixLevels, slots: np.ndarray) -> np.ndarray:
    return index.add(slots.ravel(), np.arange(len(slots)) * index.depth)
