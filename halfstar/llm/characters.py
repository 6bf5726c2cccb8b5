"""Array representations of a batch of texts, as code points and as tokens."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Tokens use a fixed-width encoding of four bytes per character.
CODE_POINT_ENCODING = "utf-32-le"

# Character classes. Letters come first, followed by the other classes that can appear inside a word.
LETTER, CAPITAL, MARK, DIGIT, PUNCTUATION, SYMBOL, CONTROL, SPACE = range(8)
CHAR_CLASS_BY_CATEGORY = {
    "L": LETTER,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "C": CONTROL,
    "Z": SPACE,
}


@dataclass(frozen=True)
class Tokens:
    """Each token's index in ``vocabulary`` and its character span. ``bounds`` holds the token offsets of each text."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)


@dataclass(frozen=True)
class Characters:
    """The code points, character classes and text offsets of a batch of texts, with a newline after each text."""

    codes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Characters:
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode(CODE_POINT_ENCODING), "<u4"
        )
        distinct_code_points = [
            *range(128),
            *np.unique(code_points[code_points > 127]).tolist(),
        ]
        class_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        class_lookup[distinct_code_points] = [
            _classify_char(chr(code_point)) for code_point in distinct_code_points
        ]
        return cls(
            code_points,
            class_lookup.take(code_points),
            lengths_to_offsets([len(string) + 1 for string in strings]),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def tokens(
        self, run_mask: np.ndarray, single_mask: np.ndarray | bool = False
    ) -> Tokens:
        """Tokenize into runs of ``run_mask`` characters and individual ``single_mask`` characters.

        All other characters are treated as delimiters.
        """
        in_token = run_mask | single_mask
        is_token_start = in_token.copy()
        is_token_start[1:] &= ~(run_mask[1:] & run_mask[:-1])
        code_points = self.codes[in_token]
        token_offsets = np.append(
            np.flatnonzero(is_token_start[in_token]), len(code_points)
        )
        dict_encoded = binary_array(code_points, token_offsets).dictionary_encode()
        starts = np.flatnonzero(is_token_start)
        text_offsets = np.searchsorted(starts, self.bounds)
        return Tokens(
            dict_encoded.indices.to_numpy(),
            dict_encoded.dictionary,
            starts,
            np.diff(token_offsets),
            text_offsets,
        )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    return (
        SPACE
        if character.isspace()
        else CAPITAL if category == "Lu" else CHAR_CLASS_BY_CATEGORY[category[0]]
    )
