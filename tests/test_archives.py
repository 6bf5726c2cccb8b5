"""Tests for reading zip archives, including deliberately corrupted ones."""

import codecs
import io
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.audits import audit_archives
from halfstar.plans import ingest
from halfstar.sources import unzip
from halfstar.sources.archives import (
    UnpackedArchives,
    fingerprint_archive_folder,
    read_archive_folder,
)
from halfstar.sources.chunks import read_chunks
from halfstar.sources.store import Store
from tests.support import assert_same_rows, build_zip
from tests.support import settings as session_settings

VALID_ARCHIVE = build_zip(
    ("x/ratings.dat", b"a\r\n\nb\rc\n"),
    ("x/movies.dat", b"caf\xe9"),
    ("x/Ratings.dat", b"no\n"),
)
ARCHIVES = {
    1: VALID_ARCHIVE,
    2: VALID_ARCHIVE,
    3: build_zip(
        ("ratings.dat", b"old\n"),
        ("ratings.dat", b"new\n"),
        ("old_movies.dat", b"no\n"),
    ),
    4: build_zip(("ratings.dat", b""), ("movies.dat", b"\n")),
    5: build_zip(("ratings.dat", b"fine\n"), ("notes.txt", b"checksum")).replace(
        b"checksum", b"checksun"
    ),
    6: VALID_ARCHIVE[:-30],
    7: b"",
    8: b"",
}


@pytest.fixture
def archive_dir(tmp_path):
    (tmp_path / "in").mkdir()
    for archive_id, content in ARCHIVES.items():
        (tmp_path / "in" / f"my export-{archive_id}.zip").write_bytes(content)
    return str(tmp_path / "in")


def test_valid_archives_yield_numbered_lines_and_corrupt_ones_are_reported(
    spark, archive_dir, tmp_path
):
    ratings = [
        ("x/ratings.dat", line_no, line)
        for line_no, line in enumerate(["a", "", "b\rc"], start=1)
    ]
    valid_archive_lines = [
        (n, *line)
        for n in (1, 2)
        for line in [*ratings, ("x/movies.dat", 1, "caf\ufffd")]
    ]
    expected = [
        *valid_archive_lines,
        (3, "ratings.dat", 1, "new"),
        (4, "movies.dat", 1, ""),
    ]
    assert_same_rows(
        ingest.archive_lines(spark, archive_dir, str(tmp_path / "out")), expected
    )
    broken_df = Store(spark, str(tmp_path / "out")).read("broken_archives")
    assert_same_rows(
        broken_df.selectExpr("archive_id", "length(reason) > 0"),
        [(n, True) for n in (5, 6, 7, 8)],
    )


def test_chunks_from_multiple_partitions_reassemble_into_original_files(
    spark, tmp_path
):
    random_bytes = random.Random(0).randbytes(5000)
    contents = [
        random_bytes,
        random_bytes + b"\n",
        codecs.BOM_UTF8 + random_bytes,
        b"\n" * 2000,
        bytes(3000),
        b"a\r\n\rb",
        b"\n",
        b"",
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index} %+.bin").write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        chunks = sorted(read_chunks(spark, str(tmp_path), chunk_bytes=100).collect())
    reassembled = [b""] * len(contents)
    for file_name, size, offset, content in chunks:
        file_index = int(file_name.removesuffix(" %+.bin"))
        assert (size, offset) == (
            len(contents[file_index]),
            len(reassembled[file_index]),
        ) and len(content) < 105
        reassembled[file_index] += content
    assert reassembled == contents


def test_chunked_read_from_hadoop_filesystem_matches_whole_file_read(
    spark, table, archive_dir, tmp_path
):
    rng = random.Random(0)
    lines = "".join(f"{rng.random()}\n" for _ in range(3000)).encode()
    # This archive's central directory is larger than the initial read from the end of the file.
    large_zip = build_zip(
        ("ratings.dat", lines),
        *((f"{'deep/' * 40}{n}/ratings.dat", b"%d" % n) for n in range(400)),
    )
    archives = ARCHIVES | {
        9: large_zip,
        10: large_zip[:9000] + b"?" + large_zip[9001:],
        11: codecs.BOM_UTF8 + VALID_ARCHIVE,
    }
    archives |= {
        100 + offset: VALID_ARCHIVE[:offset] + b"\xff" + VALID_ARCHIVE[offset + 1 :]
        for offset in range(0, len(VALID_ARCHIVE), 7)
    }
    for archive_id, content in archives.items():
        (tmp_path / "in" / f"my export-{archive_id}.zip").write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./deliveries", f"file://{archive_dir}"
    )

    chunks = read_archive_folder(spark, "viewfs://far/deliveries", chunk_bytes=64)
    chunked = UnpackedArchives(chunks, section_bytes=1000)
    unchunked = UnpackedArchives(
        table(archives.items(), "archive_id bigint, zip_bytes binary")
    )
    expected = unchunked.lines("ratings.dat", "movies.dat").collect()
    assert sum(row.archive_id == 9 for row in expected) == 3400
    assert_same_rows(
        chunked.lines("ratings.dat", "movies.dat").drop("file_name"), expected
    )
    assert_same_rows(
        chunked.broken().select("archive_id"),
        unchunked.broken().select("archive_id").collect(),
    )
    assert_same_rows(
        unchunked.broken().select("archive_id").filter("archive_id < 100"),
        [(5,), (6,), (7,), (8,), (10,)],
    )


def test_reads_archive_larger_than_2_gib(spark, tmp_path):
    # A zip is read from its end, so a sparse prefix makes a huge file that uses little disk space.
    with open(tmp_path / "100% huge+9.zip", "wb") as file:
        for offset in range(0, 2**31 + 1, 1 << 20):
            file.seek(offset)
            file.write(b"\n")
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("ratings.dat", "far away")
    unpacked = UnpackedArchives(read_archive_folder(spark, str(tmp_path)))
    assert_same_rows(
        unpacked.lines("ratings.dat").select("archive_id", "line"), [(9, "far away")]
    )


def test_audit_flags_broken_incomplete_and_duplicate_archives(table):
    expected_findings = {
        1: ("ok", 3, 1, None),
        2: ("ok", 3, 1, 1),
        3: ("incomplete", 2, 0, None),
        4: ("ok", 0, 1, None),
        **dict.fromkeys((5, 6, 7), ("broken", None, None, None)),
        8: ("broken", None, None, 7),
    }
    audit = audit_archives(
        table(ARCHIVES.items(), "archive_id bigint, zip_bytes binary")
    )
    assert_same_rows(
        audit,
        [(n, len(ARCHIVES[n]), *finding) for n, finding in expected_findings.items()],
    )


def test_large_member_is_split_into_blocks_without_losing_lines(table):
    archive = build_zip(
        ("ratings.dat", "".join(f"line {n}\r\n" for n in range(1, 2001)).encode())
    )
    unpacked = UnpackedArchives(
        table([(1, archive)], "archive_id bigint, zip_bytes binary"), block_bytes=100
    )
    lines = unpacked.lines("ratings.dat").select("line_no", "line")
    assert_same_rows(lines, [(n, f"line {n}") for n in range(1, 2001)])


def test_fingerprint_changes_when_archive_is_added(spark, archive_dir, tmp_path):
    before = fingerprint_archive_folder(spark, archive_dir)
    assert fingerprint_archive_folder(spark, archive_dir) == before
    (tmp_path / "in" / "9.zip").write_bytes(VALID_ARCHIVE)
    assert fingerprint_archive_folder(spark, archive_dir) != before


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\n", b"\r", b"\xc3", b"\xa9"])).map(b"".join),
    st.integers(1, 8),
)
def test_lines_are_independent_of_block_size(content, block_bytes):
    expected = content.decode(errors="replace").replace("\r\n", "\n").split("\n")
    *blocks, _ = unzip.unpack_archive(
        io.BytesIO(build_zip(("m", content))), ["m"], block_bytes
    )
    lines = [
        line
        for block in blocks
        if block["n_lines"]
        for line in block["text"].split("\n")
    ]
    assert lines == (expected if expected[-1] else expected[:-1])


@settings(deadline=None, database=None, max_examples=500)
@given(st.integers(0, len(VALID_ARCHIVE) - 1), st.binary(min_size=1, max_size=4))
def test_unpacking_corrupt_archive_never_raises(position, garbage):
    corrupted = (
        VALID_ARCHIVE[:position] + garbage + VALID_ARCHIVE[position + len(garbage) :]
    )
    *_, status = unzip.unpack_archive(io.BytesIO(corrupted), ["ratings.dat"])
    assert status.keys() == {"damage"}
