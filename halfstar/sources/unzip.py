"""Zip archive extraction that runs in Python workers, since Spark has no zip codec."""

from __future__ import annotations

import io
import lzma
import pickle
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa

# Keep blocks small, since Spark reads thousands of rows per batch.
BLOCK_BYTES = 16 << 10
BATCH_CHARS = 16 << 20

# Upper bound on the size of the end-of-central-directory records, including a maximum-length comment.
TAIL_BYTES = (1 << 16) + 128
EMPTY_ARCHIVE = b"PK\x05\x06" + bytes(18)

# Exceptions that zipfile and its codecs raise on truncated, corrupt or encrypted input.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Member(NamedTuple):
    number: int
    is_shadowed: bool
    info: zipfile.ZipInfo


def unpack_archive(
    file: BinaryIO, base_names: Collection[str], block_bytes: int = BLOCK_BYTES
) -> Iterator[dict]:
    """Yield the requested members as blocks of complete lines, then a status row with any error in ``damage``.

    Every member is decompressed once to verify its checksum, so an error may surface after some blocks were yielded.
    """
    try:
        with zipfile.ZipFile(file) as archive:
            yield from _decompress_members(
                archive, _list_members(archive), base_names, block_bytes
            )
    except DAMAGE as error:
        yield _make_error_row(error)
    else:
        yield {"damage": None}


def find_directory(tail: Iterator[dict]) -> Iterator[dict]:
    """Yield the ``start`` and ``stop`` offsets of the byte range holding the central directory, given the last chunks."""
    buffer = _TailBuffer(tail)
    try:
        zipfile.ZipFile(buffer)
    except DAMAGE:
        # Either the central directory starts before these chunks, or the error will recur when it is read.
        pass
    yield {"start": buffer.lowest_asked, "stop": buffer.size}


def plan_sections(directory: Iterator[dict], section_bytes: int) -> Iterator[dict]:
    """Yield sections of consecutive ``members`` with ``start`` and ``stop`` offsets, given the central directory chunks."""
    buffer = _TailBuffer(directory)
    try:
        members = sorted(
            _list_members(zipfile.ZipFile(buffer)),
            key=lambda member: member.info.header_offset,
        )
        offsets = [member.info.header_offset for member in members]
        if not all(0 <= offset < buffer.size for offset in offsets):
            raise zipfile.BadZipFile("a member lies outside the file")
    except DAMAGE as error:
        yield _make_error_row(error)
        return
    offsets.append(buffer.size)
    for _, group in groupby(
        range(len(members)), lambda index: offsets[index] // section_bytes
    ):
        indices = list(group)
        pickled_members = pickle.dumps([tuple(members[index]) for index in indices])
        yield {
            "start": offsets[indices[0]],
            "stop": offsets[indices[-1] + 1],
            "members": pickled_members,
        }


def unpack_section(
    rows: Iterator[dict], base_names: Collection[str], block_bytes: int
) -> Iterator[dict]:
    """Extract one section like :func:`unpack_archive`, given a :func:`plan_sections` row and then its ordered chunks."""
    members = [Member(*member) for member in pickle.loads(next(rows)["members"])]
    try:
        # ZipFile can open any member from its ZipInfo, which avoids rereading the central directory.
        with zipfile.ZipFile(io.BytesIO(EMPTY_ARCHIVE)) as archive:
            archive.fp = _ForwardOnlyReader(rows)
            yield from _decompress_members(archive, members, base_names, block_bytes)
    except DAMAGE as error:
        yield _make_error_row(error)


def for_each_run(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    handle: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Stream each group of consecutive rows with equal keys through ``handle``, and add the keys to its output rows."""
    results, n_chars = [], 0
    for key_values, group in groupby(
        chain.from_iterable(map(pa.RecordBatch.to_pylist, batches)),
        _make_key_selector(keys),
    ):
        for row in handle(group):
            results.append(key_values | row)
            n_chars += len(row.get("text", ""))
            if n_chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(results, schema)


def _make_key_selector(keys: Sequence[str]) -> Callable[[dict], dict]:
    return lambda row: {key: row[key] for key in keys}


class _ForwardOnlyReader(io.RawIOBase):
    """Single-pass sequential reader over a byte range of a file. Holds one chunk in memory at a time."""

    def __init__(self, chunks: Iterable[dict], size: int = 0):
        self._chunks = map(itemgetter("offset", "content"), chunks)
        self._offset = 0
        self._content = b""
        self._position = 0
        self.size = size

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self.size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        parts = []
        stop = self.size if size < 0 else self._position + size
        while self._offset <= self._position < stop:
            if part := self._content[
                self._position - self._offset : stop - self._offset
            ]:
                parts.append(part)
                self._position += len(part)
            elif chunk := next(self._chunks, None):
                self._offset, self._content = chunk
            else:
                break
        return b"".join(parts)


class _TailBuffer(_ForwardOnlyReader):
    """Random-access buffer over the last chunks of a file. Tracks the lowest offset requested."""

    def __init__(self, chunks: Iterable[dict]):
        first, *rest = chunks
        content = b"".join(chunk["content"] for chunk in (first, *rest))
        super().__init__(
            [{"offset": first["offset"], "content": content}], first["size"]
        )
        self.lowest_asked = first["offset"]

    def read(self, size: int = -1) -> bytes:
        self.lowest_asked = min(self.lowest_asked, self._position)
        return super().read(size)


def _list_members(archive: zipfile.ZipFile) -> list[Member]:
    infos = archive.infolist()
    if len({info.header_offset for info in infos}) < len(infos):
        raise zipfile.BadZipFile("several members share their bytes")
    return [
        Member(index, archive.getinfo(info.filename) is not info, info)
        for index, info in enumerate(infos)
    ]


def _decompress_members(
    archive: zipfile.ZipFile,
    members: Iterable[Member],
    base_names: Collection[str],
    block_bytes: int,
) -> Iterator[dict]:
    for member_no, is_shadowed, info in members:
        base_name = info.filename.rpartition("/")[2]
        metadata = {
            "member": info.filename,
            "base_name": base_name,
            "member_no": member_no,
            "is_shadowed": is_shadowed,
        }
        with archive.open(info) as stream:
            if base_name in base_names:
                yield from (
                    metadata | block for block in _read_text_blocks(stream, block_bytes)
                )
            while stream.read(block_bytes):
                pass


def _make_error_row(error: Exception) -> dict:
    return {"damage": f"{type(error).__name__}: {error}"}


def _read_text_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[dict]:
    """Yield blocks of complete lines. An empty member yields a single block with no lines."""
    lines_before = 0
    while block := stream.read(block_bytes) + stream.readline():
        text = (
            block.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(errors="replace")
        )
        n_lines = text.count("\n") + 1
        yield {"lines_before": lines_before, "n_lines": n_lines, "text": text}
        lines_before += n_lines
    if not lines_before:
        yield {"lines_before": 0, "n_lines": 0}
