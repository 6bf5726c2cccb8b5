"""An append-only set of strings, stored as log-structured levels of suffix arrays. Runs in Python workers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from halfstar.llm.batches import lengths_to_offsets, run_start_mask

# Number of suffixes that a merge scan materializes from each array at a time.
SCAN_BLOCK = 16_384


@dataclass(frozen=True)
class SuffixArray:
    """A sparse suffix array: a subset of positions in ``text``, sorted by the first ``depth`` bytes of each suffix."""

    text: np.ndarray
    positions: np.ndarray
    depth: int

    def __len__(self) -> int:
        return len(self.positions)

    def block(self, start: int) -> np.ndarray:
        return strings_at(
            self.text, self.positions[start : start + SCAN_BLOCK], self.depth
        )

    def only(self, mask: np.ndarray) -> SuffixArray:
        return SuffixArray(self.text, self.positions[mask], self.depth)

    def compacted(self) -> SuffixArray:
        """Return an equivalent suffix array with unreferenced bytes dropped from ``text``."""
        order = np.argsort(self.positions)
        distances = np.diff(self.positions[order], append=len(self.text))
        keep_lengths = np.minimum(distances, self.depth)
        keep_mask = np.repeat(
            np.tile([True, False], len(self)),
            np.column_stack([keep_lengths, distances - keep_lengths]).ravel(),
        )
        positions = np.empty_like(self.positions)
        positions[order] = lengths_to_offsets(keep_lengths)[:-1]
        return SuffixArray(
            self.text[-len(keep_mask) :][keep_mask], positions, self.depth
        )

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan both arrays, returning each ``other`` suffix's insertion index here and whether it was found."""
        insert_indices = np.full(len(other), len(self))
        is_found = np.zeros(len(other), dtype=bool)
        self_pos = other_pos = 0
        while self_pos < len(self) and other_pos < len(other):
            self_block = self.block(self_pos)
            other_block = other.block(other_pos)
            n_resolved = np.searchsorted(other_block, self_block[-1:], side="right")[0]
            block_indices = np.searchsorted(self_block, other_block[:n_resolved])
            insert_indices[other_pos : other_pos + n_resolved] = (
                self_pos + block_indices
            )
            is_found[other_pos : other_pos + n_resolved] = (
                self_block[block_indices] == other_block[:n_resolved]
            )
            self_pos += (
                block_indices[-1] if n_resolved == len(other_block) else len(self_block)
            )
            other_pos += n_resolved
        return insert_indices, is_found

    def merged(self, other: SuffixArray) -> SuffixArray:
        insert_indices, _ = self.scan(other)
        positions = np.insert(
            self.positions, insert_indices, other.positions + len(self.text)
        )
        return SuffixArray(
            np.concatenate([self.text, other.text]), positions, self.depth
        )


class SuffixLevels:
    """A set of distinct ``depth``-byte strings, stored in at most one level per power-of-two size."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def __len__(self) -> int:
        return sum(map(len, self.levels))

    def add(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Add a batch and return a mask of the positions whose string occurred earlier in this or a previous batch.

        Sorting the batch into a suffix array makes its duplicates adjacent. The distinct strings are then scanned
        against each level. New strings form a new level, and levels of similar size merge like carries in a binary
        counter.
        """
        is_repeat = np.ones(len(positions), dtype=bool)
        if not len(positions):
            return is_repeat
        strings = strings_at(text, positions, self.depth)
        order = np.argsort(strings, kind="stable")
        order = order[run_start_mask(strings[order])]
        batch = SuffixArray(text, positions[order], self.depth)
        for level in self.levels:
            _, is_found = level.scan(batch)
            batch = batch.only(~is_found)
            order = order[~is_found]
        is_repeat[order] = False

        if len(batch):
            batch = batch.compacted()
            while (
                self.levels
                and len(self.levels[-1]).bit_length() <= len(batch).bit_length()
            ):
                batch = self.levels.pop().merged(batch)
            self.levels.append(batch)
        return is_repeat


def strings_at(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)[positions]
