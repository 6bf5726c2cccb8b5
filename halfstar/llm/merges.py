"""Byte-level BPE merges, vectorized over padded matrices. This code runs in Python workers."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.llm.batches import lengths_to_offsets, concat_ranges, mix_hash64

# Sentinel used both as row padding and as the rank of a token pair that has no merge.
NO_TOKEN = np.iinfo(np.int32).max
EMPTY_SLOT = np.iinfo(np.uint64).max
# Merging a row is quadratic in its width, so longer pieces use an equivalent heap-based algorithm.
BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)


@dataclass(frozen=True)
class PairTable:
    """Open-addressing hash table that maps a token pair to its merged token id, which is also the merge rank."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> PairTable:
        merge_rules = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merge_rules, dtype=np.int32).reshape(-1, 3).T
        capacity = 1 << (4 * len(merge_rules)).bit_length()
        table = cls(
            np.full(capacity, EMPTY_SLOT, np.uint64),
            np.full(capacity, NO_TOKEN, np.int32),
        )
        keys = _pair_keys(left, right)
        while len(keys):
            slots = table._slots(keys)
            table.keys[slots] = keys
            is_inserted = table.keys[slots] == keys
            table.merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
        return table

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self._slots(_pair_keys(left, right).ravel())].reshape(
            left.shape
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing. For a missing key, return the first empty slot probed."""
        mask = len(self.keys) - 1
        slots = mix_hash64(keys).view(np.int64) & mask
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) & mask
        return slots


def merge_pieces(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all pieces and per-piece offsets. Pieces in the vocabulary are not split."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    offsets = lengths_to_offsets(lengths)
    byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    unmerged = byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)]

    # Each piece's tokens are written at the start of its byte range.
    tokens = np.full(len(unmerged), NO_TOKEN, np.int32)
    tokens[offsets[:-1]] = [ranks.get(piece, NO_TOKEN) for piece in pieces]
    bucket_ids = np.where(
        tokens[offsets[:-1]] == NO_TOKEN, np.searchsorted(BUCKET_WIDTHS, lengths), -1
    )
    for bucket, width in enumerate(BUCKET_WIDTHS):
        indices = np.flatnonzero(bucket_ids == bucket)
        positions = concat_ranges(offsets[indices], lengths[indices])
        mask = np.arange(width) < lengths[indices, None]
        matrix = np.full(mask.shape, NO_TOKEN, np.int32)
        matrix[mask] = unmerged[positions]
        tokens[positions] = merge_rows(matrix, pair_table)[mask]
    for index in np.flatnonzero(bucket_ids == len(BUCKET_WIDTHS)):
        merged = _merge_long_piece(pieces[index], ranks)
        tokens[offsets[index] : offsets[index] + len(merged)] = merged

    token_positions = np.flatnonzero(tokens != NO_TOKEN)
    return tokens[token_positions], np.searchsorted(token_positions, offsets)


def merge_rows(matrix: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-ranked pair and shift the rest left, until no merge applies.

    Finished rows are dropped from the working matrix, and only the two pairs adjacent to a merge are looked up again.
    """
    result = np.full_like(matrix, NO_TOKEN)
    row_ids = np.arange(len(matrix))
    # Pad both ends so that every token has two neighbours.
    tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = pair_table.ranks(tokens[:, :-1], tokens[:, 1:])
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        is_active = merged != NO_TOKEN
        result[row_ids[~is_active], : tokens.shape[1] - 2] = tokens[~is_active, 1:-1]
        row_ids, tokens, ranks, pos, merged = (
            values[is_active] for values in (row_ids, tokens, ranks, pos, merged)
        )

        rows = np.arange(len(pos))
        tokens, ranks = _delete_at_positions(tokens, pos), _delete_at_positions(
            ranks, pos
        )
        tokens[rows, pos] = merged
        ranks[rows, pos - 1] = pair_table.ranks(tokens[rows, pos - 1], merged)
        ranks[rows, pos] = pair_table.ranks(merged, tokens[rows, pos + 1])
    return result


def _delete_at_positions(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(matrix.shape[1] - 1) < positions[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a min-heap of candidates and a doubly linked list of parts keyed by byte offset.

    A queued merge is stale, and is skipped, once either of its parts has changed.
    """
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {start + 1: start for start in range(len(piece))}
    heap = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and piece[start:end] in ranks:
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(len(piece) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
