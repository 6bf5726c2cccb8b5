"""Bit-packed token file format that stores each id in the minimum bit width for the vocabulary.

Files can be memory-mapped and require only NumPy to read. All numbers are little-endian::

    header      256 bytes of JSON, padded with spaces
    doc_ids     int64 per document, ascending; null ids come first and are stored as 0
    bounds      int64 per document, plus one: start offset of its tokens in the file's token sequence
    offsets     int64 per block, plus one: start byte offset in the payload
    checksums   uint32 per block: CRC-32 of its bytes
    header_crc  uint32: CRC-32 of all preceding sections
    payload     the blocks, each with ``ids_per_block`` ids of ``bits`` bits, least significant bit first
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np

FORMAT = "packed-tokens-2"
HEADER_BYTES = 256
IDS_PER_BLOCK = 1 << 13
# A row of eight ids is byte-aligned at any bit width, so each lane has the same bit offset in every row.
LANES = 8


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, corrupted or in an unsupported format."""


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width for ids below ``vocabulary_size``."""
    if not 0 < vocabulary_size <= 1 << 32:
        raise ValueError("a vocabulary must have from 1 to 2**32 ids")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack ids into a byte array. All ids must be below ``2**bits``."""
    rows = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(rows) + 1, bits + 8), np.uint8)
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(rows), "<u8", packed, byte_offset, (bits + 8,))
        words |= rows[:, lane].astype(np.uint64) << shift
    return packed[:, :bits].ravel()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: np.ndarray, bits: int, n_ids: int) -> np.ndarray:
    """Unpack the first ``n_ids`` ids from a bit-packed byte array."""
    rows = np.empty((-(-n_ids // LANES), LANES), "<u4")
    padded = np.pad(packed, (0, bits + 8))
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        rows[:, lane] = (
            np.ndarray(len(rows), "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return rows.ravel()[:n_ids]


def build_token_file(
    doc_ids: Sequence[int | None],
    bounds: np.ndarray,
    ids: np.ndarray,
    bits: int,
    **metadata: int,
) -> bytes:
    """Serialize one or more documents, already sorted by id, as a token file. ``metadata`` is stored in the header."""
    blocks = [
        pack_ids(ids[start : start + IDS_PER_BLOCK], bits)
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    offsets = np.cumsum([0, *map(len, blocks)])
    checksums = np.array([*map(zlib.crc32, blocks)], "<u4")
    counts = {
        "n_docs": len(doc_ids),
        "n_unnamed": doc_ids.count(None),
        "n_ids": len(ids),
    }
    header = {"format": FORMAT, "bits": bits, "ids_per_block": IDS_PER_BLOCK, **counts}
    header |= {"first_id": doc_ids[0], "last_id": doc_ids[-1], **metadata}
    tables = np.concatenate(
        [[doc_id or 0 for doc_id in doc_ids], bounds, offsets]
    ).astype("<i8")
    preamble = b"".join(
        [
            json.dumps(header, separators=",:").encode().ljust(HEADER_BYTES),
            tables,
            checksums,
        ]
    )
    return b"".join([preamble, zlib.crc32(preamble).to_bytes(4, "little"), *blocks])


class TokenFile:
    """Random-access reader for a token file. Only the requested blocks are verified and unpacked."""

    def __init__(self, content: bytes | np.ndarray):
        data = np.frombuffer(content, np.uint8)
        try:
            header = json.loads(data[:HEADER_BYTES].tobytes())
            if header["format"] != FORMAT:
                raise ValueError(f"unknown format {header['format']}")
            self.bits = header["bits"]
            self.n_ids = header["n_ids"]
            self._ids_per_block = header["ids_per_block"]
            n_docs = header["n_docs"]
            n_blocks = -(-self.n_ids // self._ids_per_block)
            tables = np.frombuffer(data, "<i8", 2 * n_docs + n_blocks + 2, HEADER_BYTES)
            self._crcs = np.frombuffer(
                data, "<u4", n_blocks, HEADER_BYTES + tables.nbytes
            )
            header_crc_offset = HEADER_BYTES + tables.nbytes + self._crcs.nbytes
            if (
                zlib.crc32(data[:header_crc_offset])
                != np.frombuffer(data, "<u4", 1, header_crc_offset)[0]
            ):
                raise ValueError("its header and tables fail their checksum")
        except (ArithmeticError, KeyError, TypeError, ValueError) as error:
            raise CorruptTokenFileError(f"not a whole token file: {error}") from error
        self.doc_ids, self.bounds, self._offsets = np.split(
            tables, [n_docs, 2 * n_docs + 1]
        )
        self.is_unnamed = np.arange(n_docs) < header["n_unnamed"]
        self._payload = data[header_crc_offset + 4 :]

    def check(self, blocks: slice = slice(None)) -> None:
        """Verify the checksums of the given blocks (default: all), raising :class:`CorruptTokenFileError` on mismatch."""
        for block in range(len(self._crcs))[blocks]:
            if (
                zlib.crc32(
                    self._payload[self._offsets[block] : self._offsets[block + 1]]
                )
                != self._crcs[block]
            ):
                raise CorruptTokenFileError(f"block {block} fails its checksum")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` as unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"{start} to {stop} is outside a file of {self.n_ids} ids")
        start_block = start // self._ids_per_block
        stop_block = -(-stop // self._ids_per_block)
        self.check(slice(start_block, stop_block))
        base_offset = start_block * self._ids_per_block
        packed = self._payload[self._offsets[start_block] : self._offsets[stop_block]]
        return unpack_ids(packed, self.bits, stop - base_offset)[start - base_offset :]
