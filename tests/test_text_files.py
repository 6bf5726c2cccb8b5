"""Tests for text file ingestion. The malformed lines are synthetic."""

import gzip

import pytest

from halfstar.plans import ingest
from halfstar.sources.store import Store
from tests.support import assert_same_rows, collect_rows

RATING_LINES = [
    "1::10::4.5::100",
    "1::10::4.5::100",
    " 2 :: 11 :: 3 :: -1 ",
    "3::12::5::7",
    "3::10::10::7",
    "4::10::NaN::7",
    '"5::10::2::7',
    "6::10::2::7::web",
    "7::10",
    "  ",
]
CATALOG_LINES = [
    *['10::"Great" Vorn, The (1998)::Saga'] * 2,
    "11::x::y::z",
    "11::short",
    "m1::a\rb::",
]


@pytest.fixture
def folders(tmp_path):
    for name in ("ratings", "catalog"):
        (tmp_path / name).mkdir()
    (tmp_path / "ratings" / "a+b 100%.dat").write_bytes(
        "\r\n".join(RATING_LINES).encode()
    )
    (tmp_path / "catalog" / "m.dat").write_bytes(
        "\n".join([*CATALOG_LINES, "", ""]).encode()
    )
    return str(tmp_path / "ratings"), str(tmp_path / "catalog")


def test_malformed_field_parses_as_null_without_affecting_other_fields(spark, folders):
    expected = [
        *[(1, 10, 4.5, 100)] * 2,
        (2, 11, 3.0, -1),
        (3, 12, 5.0, 7),
        (3, 10, 10.0, 7),
        (4, 10, None, 7),
        (None, 10, 2.0, 7),
        (6, 10, 2.0, 7),
        (7, 10, None, None),
    ]
    assert_same_rows(
        ingest.scan_ratings(spark, folders[0]),
        [("a+b 100%.dat", *row) for row in expected],
    )


def test_scan_catalog_preserves_quotes_and_extra_delimiters(spark, folders):
    expected = [
        *[(10, '"Great" Vorn, The (1998)', "Saga")] * 2,
        (11, "x", "y::z"),
        (11, "short", ""),
        (None, "a\rb", ""),
        (None, "", ""),
    ]
    assert_same_rows(
        ingest.scan_catalog(spark, folders[1]), [("m.dat", *row) for row in expected]
    )


def test_reads_input_partitioned_by_file_name(spark, table, tmp_path):
    lines_df = table(
        [("007", "1::a::b"), ("007", "2::c::d"), ("x/y", "3::e::f")],
        "file_name string, line string",
    )
    lines_df.write.partitionBy("file_name").text(str(tmp_path / "parts"))
    expected = [("007", 1, "a", "b"), ("007", 2, "c", "d"), ("x/y", 3, "e", "f")]
    assert_same_rows(ingest.scan_catalog(spark, str(tmp_path / "parts")), expected)
    loaded_df = ingest.load_text_files(
        spark, str(tmp_path / "parts"), str(tmp_path / "parts")
    )
    assert_same_rows(loaded_df.select("file_name", "line"), lines_df.collect())


def test_load_assigns_status_to_every_line_and_ingests_each_file_once(
    spark, folders, tmp_path
):
    store = Store(spark, str(tmp_path / "out"))
    loaded_df = ingest.load_text_files(spark, *folders, store.root.path)
    statuses = [
        *["loaded"] * 4,
        "off_scale",
        "bad_number",
        "bad_number",
        *["bad_shape"] * 3,
    ]
    assert_same_rows(loaded_df.select("line", "status"), zip(RATING_LINES, statuses))
    item_genres_df = loaded_df.select("item_id", "genres").dropna("all")
    assert_same_rows(
        item_genres_df, [(10, "Saga"), (10, "Saga"), (11, None), (12, None)]
    )
    assert collect_rows(store.read("catalog_conflicts")) == [(11, 2)]

    (tmp_path / "ratings" / "later.dat").write_text("8::10::1::9\n")
    rerun_df = ingest.load_text_files(spark, *folders, store.root.path)
    assert_same_rows(
        rerun_df.select("line"), [(line,) for line in [*RATING_LINES, "8::10::1::9"]]
    )
    assert store.table("rejected_lines").read_all().count() == 6


def test_backlog_loads_in_batches_without_rereading_loaded_files(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_LOAD", 1)
    gzip_file = tmp_path / "ratings" / "old 1.dat.gz"
    gzip_file.write_bytes(gzip.compress(b"7::10::1::9\n"))
    ingest.load_text_files(spark, *folders, str(tmp_path / "out"))
    # Corrupt the loaded file so that reading it again would fail the job.
    gzip_file.write_bytes(b"no longer gzip")
    (tmp_path / "ratings" / "new+2.dat").write_text("8::10::1::9\n")
    rerun_df = ingest.load_text_files(spark, *folders, str(tmp_path / "out"))
    assert_same_rows(
        rerun_df.select("line"),
        [(line,) for line in [*RATING_LINES, "7::10::1::9", "8::10::1::9"]],
    )
