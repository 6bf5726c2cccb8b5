"""Byte-level BPE encoding and decoding. Rows are processed independently, so no shuffle is needed."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    list_array,
    concat_ranges,
    value_lengths,
    with_arrow_columns,
)
from halfstar.llm.merges import PairTable, merge_pieces
from halfstar.llm.rows import sanitize_text

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of the letters and numbers assigned after Unicode 16.
POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_RANGES
    )
    + "]"
)
UNASSIGNED = "\U0010ffff"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer whose token ids are also its merge ranks.

    ``pattern`` splits text into pieces that are encoded independently. As in ``tiktoken``, letters and numbers follow
    Unicode 16; the pattern treats newer ones as unassigned.
    """

    ranks: Mapping[bytes, int]
    pattern: str
    pairs: PairTable
    spellings: pa.Array

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        token_bytes = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        return cls(ranks, pattern, PairTable.of(ranks), token_bytes)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a local file with one Base64-encoded token and its rank per line. Executors don't need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, texts: pa.Array) -> list[list[str]]:
        """Pre-tokenize each text into the pieces matched by the split pattern."""
        pattern = regex.compile(self.pattern)

        def split_text(text: str, has_post_unicode_16: bool) -> list[str]:
            if not has_post_unicode_16:
                return pattern.findall(text, concurrent=False)
            return [
                text[slice(*match.span())]
                for match in pattern.finditer(
                    regex.sub(POST_UNICODE_16_CLASS, UNASSIGNED, text)
                )
            ]

        return list(
            map(
                split_text,
                texts.to_pylist(),
                pc.match_substring_regex(texts, POST_UNICODE_16_CLASS).to_pylist(),
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Pieces are deduplicated across the batch, so each is merged only once."""
        pieces_per_text = self.split(texts)
        dict_encoded = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.large_binary()
        ).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        token_ids, piece_offsets = merge_pieces(distinct_pieces, self.ranks, self.pairs)

        piece_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(piece_offsets)[piece_indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(pieces) for pieces in pieces_per_text])
        ]
        return list_array(
            token_ids[concat_ranges(piece_offsets[piece_indices], lengths)],
            text_offsets,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(value_lengths(token_ids))
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        data, byte_offsets = to_bytes_and_offsets(token_bytes)
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(token_bytes.is_null()), offsets)
        )
        is_invalid = (n_unknown > 0) | np.asarray(token_ids.is_null())
        return binary_array(data, byte_offsets[offsets]).take(
            pa.array(np.arange(len(token_ids)), mask=is_invalid)
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Special tokens are not recognized. Null and empty texts produce no tokens, and duplicate rows are each encoded.
    Each text is encoded in full by a single task, regardless of length. An empty input produces an empty result.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [tokenizer.encode(texts)],
        [sanitize_text()],
        "token_ids array<int>",
    )


def decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""
    return with_arrow_columns(
        docs,
        lambda ids: [tokenizer.decode(ids)],
        [F.col("token_ids")],
        "decoded binary",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker to validate a vocabulary against a corpus.

    Adds ``decoded`` and ``packed_ids``, which holds the ids as little-endian 32-bit integers, as in token files.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        packed_ids = binary_array(
            token_ids.values.to_numpy().astype("<u4"), token_ids.offsets.to_numpy()
        )
        return [packed_ids, tokenizer.decode(token_ids)]

    return with_arrow_columns(
        docs, encode_and_decode, [sanitize_text()], "packed_ids binary, decoded binary"
    )
