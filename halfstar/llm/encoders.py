"""Wrappers for ``tokenizers`` and ``sentencepiece`` that encode Arrow texts to Arrow lists of token ids.

Each encoder embeds the contents of its tokenizer file, so executors don't need a copy. If a tokenizer is known never
to look across the space before a word, ids are cached per word and the library is called only on cache misses.
Caching doesn't change the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    list_array,
    value_lengths,
)

# These limits bound per-task memory and don't affect the token ids.
MAX_REMEMBERED_BYTES = 12 << 20
WORDS_PER_STRING = 128
STRINGS_PER_CALL = 32

PIECE_SPACE = "▁"

# A plain word consists of runs of Latin letters, each preceded by a space or newline and optionally followed by one
# punctuation mark. The second pattern matches token bytes that could span two pre-tokenized pieces of such words.
PLAIN_WORD = r"^([ \n][A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?)+$"
JOINS_PLAIN_PARTS = re.compile(
    rb"([A-Za-z]|(^|\xc3)[\x80-\xbf])[.,;:!? \n]|[.,;:!?][ \n]|\n[A-Za-z\xc3]"
)

MARKS = ".,;:!?"

Encode = Callable[[pa.Array], pa.Array]
FindCuts = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class JsonEncoder:
    """An encoder backed by the ``tokenizers`` library. It doesn't add special tokens, truncate or pad.

    :param reads_special_tokens: whether special token strings in a text are parsed as special tokens or as plain text.
    """

    definition: str
    reads_special_tokens: bool = True

    adds_space = False

    @classmethod
    def load(cls, path: str, reads_special_tokens: bool = True) -> JsonEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), reads_special_tokens)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return _byte_level_token_bytes(Tokenizer.from_str(self.definition))

    def start(self) -> Encode:
        """Build a function that encodes non-null texts. Call this once per worker."""
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self.reads_special_tokens

        if not self._is_wordwise():
            return partial(_encode_strings, tokenizer)
        token_bytes = _byte_level_token_bytes(tokenizer)
        token_lengths, plain_tokenizer = value_lengths(token_bytes), tokenizer
        if not (
            tokenizer.model.ignore_merges
            or any(map(JOINS_PLAIN_PARTS.search, token_bytes.to_pylist()))
        ):
            # Skip the split regex: it takes half the runtime, and here it would only split where no merge can apply.
            plain_tokenizer = Tokenizer(tokenizer.model)
            plain_tokenizer.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )

        def encode_words(words: pa.Array) -> pa.Array:
            is_plain = np.asarray(
                pc.match_substring_regex(words.cast(pa.large_string()), PLAIN_WORD),
                dtype=bool,
            )
            non_plain_ids = _encode_words_batched(
                tokenizer, token_lengths, words.filter(~is_plain)
            )
            all_ids = pa.concat_arrays(
                [
                    non_plain_ids,
                    _encode_words_batched(
                        plain_tokenizer, token_lengths, words.filter(is_plain)
                    ),
                ]
            )
            return all_ids.take(
                np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
            )

        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return _CachingWordEncoder(
            encode_words,
            (
                _word_start_mask
                if set(added_token_chars) & set(MARKS)
                else _word_or_punctuation_start_mask
            ),
        ).encode

    def _is_wordwise(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        return (
            config["model"].get("type", "BPE") == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                map(
                    config["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(char in config["model"]["vocab"] for char in _byte_alphabet())
            and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        )


@dataclass(frozen=True)
class SentencePieceEncoder:
    """A ``sentencepiece`` encoder, which prepends a space to each text. Special tokens are not added or parsed."""

    definition: bytes

    adds_space = True

    @classmethod
    def load(cls, path: str) -> SentencePieceEncoder:
        return cls(Path(path).read_bytes())

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        model = SentencePieceProcessor(model_proto=self.definition)

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(PIECE_SPACE, " ").encode()
            )

        return pa.array(map(id_to_bytes, range(len(model))), pa.binary())

    def start(self) -> Encode:
        """Build a function that encodes non-null texts. Call this once per worker."""
        model = SentencePieceProcessor(model_proto=self.definition)

        def encode(texts: pa.Array) -> pa.Array:
            return _to_list_array(
                model.encode(texts.cast(pa.large_string()).to_pylist(), num_threads=1)
            )

        preserves_spaces = model.normalize(" a  b ") == "  a  b ".replace(
            " ", PIECE_SPACE
        )
        pieces = model.id_to_piece(list(range(len(model))))
        if not preserves_spaces or any(
            PIECE_SPACE in piece.lstrip(PIECE_SPACE) for piece in pieces
        ):
            return encode
        caching_encoder = _CachingWordEncoder(
            lambda words: encode(pc.binary_replace_slice(words, 0, 1, b"")),
            _word_start_mask,
        )
        return lambda texts: caching_encoder.encode(prepend_space(texts))


Encoder = JsonEncoder | SentencePieceEncoder


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


class _CachingWordEncoder:
    """Encodes texts word by word, caching each word's token ids with least-frequently-used eviction."""

    def __init__(self, encode_words: Encode, find_boundaries: FindCuts):
        self._encode_words = encode_words
        self._find_cuts = find_boundaries
        self._words = pa.array([], pa.large_binary())
        self._ids = _to_list_array([])
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget_the_rarest()
        data, bounds = to_bytes_and_offsets(texts)
        is_boundary = self._find_cuts(data, bounds)
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        self._uses[cache_indices] += np.bincount(words.indices)
        ids_per_word = self._ids.take(cache_indices).take(words.indices)
        return list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        # Build the hash table on the input words and probe it with the cached ones, so that it fits in the CPU cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words, self._uses = pa.concat_arrays([self._words, new_words]), np.pad(
            self._uses, (0, len(new_words))
        )
        return cache_indices

    def _forget_the_rarest(self) -> None:
        keep_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
        )
        self._words, self._ids, self._uses = (
            self._words.take(keep_indices),
            self._ids.take(keep_indices),
            self._uses[keep_indices],
        )


def _encode_strings(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    batches = batched(texts.cast(pa.large_string()).to_pylist(), STRINGS_PER_CALL)
    encodings = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return _to_list_array([encoding.ids for encoding in chain.from_iterable(encodings)])


def _encode_words_batched(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words in concatenated groups to amortize the library's per-string overhead.

    Word boundaries are recovered from the byte lengths of the tokens.
    """
    data, bounds = to_bytes_and_offsets(words)
    is_group_boundary = ~_word_start_mask(data, bounds)[bounds]
    is_group_boundary[::WORDS_PER_STRING] = True
    ids = _encode_strings(
        tokenizer, binary_array(data, bounds[is_group_boundary])
    ).values.to_numpy()
    return list_array(
        ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), bounds)
    )


def _word_start_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space follows a known non-whitespace character and doesn't end a text.

    Known non-whitespace characters are visible ASCII and U+00C0 to U+07FF.
    """
    space_positions = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[
        space_positions[
            (prev_byte > 0x20) & (prev_byte < 0x7F)
            | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        ]
    ] = True
    is_start[bounds[1:] - 1] = False
    return is_start


def _word_or_punctuation_start_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Extend :func:`_word_start_mask` with punctuation after an ASCII letter and newlines after visible ASCII.

    The byte-level split pattern always splits at these offsets, so a word is cached once regardless of what follows.
    """
    is_start = _word_start_mask(data, bounds)
    before_punctuation = np.flatnonzero(
        reduce(np.logical_or, (data[1:] == byte for byte in MARKS.encode()))
    )
    lowercased = data[before_punctuation] | 0x20
    is_start[
        before_punctuation[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
    ] = True
    before_newline = np.flatnonzero(data[1:] == ord("\n"))
    is_start[
        before_newline[(data[before_newline] > 0x20) & (data[before_newline] < 0x7F)]
        + 1
    ] = True
    return is_start


def _to_list_array(ids: Sequence[Sequence[int]]) -> pa.Array:
    return pa.array(ids, pa.list_(pa.int32()))


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    vocabulary = tokenizer.get_vocab()
    to_latin1 = str.maketrans(_byte_alphabet())
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(to_latin1).encode(
            "latin-1", errors="replace"
        )
    return pa.array(token_bytes, pa.binary())
