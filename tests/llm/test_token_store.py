import random
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from halfstar.llm import jobs
from halfstar.llm.bit_packing import (
    IDS_PER_BLOCK,
    CorruptTokenFileError,
    TokenFile,
    required_bits,
    build_token_file,
    pack_ids,
    unpack_ids,
)
from halfstar.llm.encoders import SentencePieceEncoder
from halfstar.llm.inputs import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from halfstar.llm.token_store import TokenStore
from tests.llm.support import DOCS_SCHEMA, piece_model, generate_prose
from tests.support import NO_BROADCAST_CONF, assert_same_rows
from tests.support import settings as session_settings


def test_required_bits_returns_minimum_width_for_vocabulary():
    assert [
        required_bits(size) for size in (1, 2, 3, 32_000, 65_536, 65_537, 2**32)
    ] == [1, 1, 2, 15, 16, 17, 32]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_matches_little_endian_integer_and_round_trips(bits, values):
    ids = [value % (1 << bits) for value in values]
    packed_int = sum(token_id << i * bits for i, token_id in enumerate(ids))
    packed = pack_ids(np.array(ids, np.uint32), bits)
    assert packed.tobytes() == packed_int.to_bytes((len(ids) * bits + 7) // 8, "little")
    assert unpack_ids(packed, bits, len(ids)).tolist() == ids


def test_range_reads_access_only_overlapping_blocks():
    ids = np.random.default_rng(0).integers(0, 1 << 17, 3 * IDS_PER_BLOCK + 5)
    content = build_token_file([None, 7], np.array([0, 9, len(ids)]), ids, 17)
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (IDS_PER_BLOCK - 1, IDS_PER_BLOCK + 1),
        (len(ids), len(ids)),
    ]:
        assert TokenFile(content).ids(start, stop).tolist() == ids[start:stop].tolist()

    # Deliberately corrupt the file by truncating it.
    truncated = TokenFile(content[:-1])
    assert (
        truncated.ids(5, 3 * IDS_PER_BLOCK).tolist()
        == ids[5 : 3 * IDS_PER_BLOCK].tolist()
    )
    with pytest.raises(CorruptTokenFileError):
        truncated.ids(0, len(ids))
    with pytest.raises(CorruptTokenFileError):
        TokenFile(content[:260])
    with pytest.raises(IndexError):
        truncated.ids(0, len(ids) + 1)


def test_detects_every_single_bit_flip():
    # Deliberately corrupt the file, one bit at a time.
    content = build_token_file([None, 7, 9], np.array([0, 2, 3, 10]), np.arange(10), 11)
    for bit in range(8 * len(content)):
        corrupted = (int.from_bytes(content) ^ 1 << bit).to_bytes(len(content))
        with pytest.raises(CorruptTokenFileError):
            TokenFile(corrupted).check()


@pytest.fixture
def small_store(table, tmp_path):
    """Return a multi-file token store and its expected token stream, as encoded by the SentencePiece library."""
    rng = random.Random(1)
    texts = [generate_prose(rng, 5) for _ in range(100)] + [
        None,
        "",
        generate_prose(rng, 15_000),
    ]
    encoder = SentencePieceEncoder.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    store = TokenStore.write(
        table(enumerate(texts), DOCS_SCHEMA),
        str(tmp_path / "store"),
        encoder,
        2,
        ids_per_file=1000,
    )
    return store, [
        token for text in texts for token in (*piece_model().encode(text or ""), 2)
    ]


def test_stream_reads_ranges_across_document_and_file_boundaries(small_store):
    store, ids = small_store
    boundary = store.index().orderBy("start").collect()[2].start
    for start, stop in [
        (-5, len(ids) + 5),
        (boundary - 1, boundary + 1),
        (boundary, boundary + 3000),
        (9, 9),
        (len(ids), 2**62),
    ]:
        chunks = sorted(store.stream(start, stop).collect())
        actual = [np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks]
        assert [token for chunk in actual for token in chunk] == ids[
            max(start, 0) : stop
        ]
        assert [chunk.start for chunk in chunks] == list(
            accumulate(map(len, actual), initial=max(start, 0))
        )[:-1]


def test_reports_missing_and_corrupt_files(small_store, tmp_path):
    store, _ = small_store
    assert store.damaged_files().isEmpty()
    # Deliberately corrupt a copy of the store: one file is missing, one empty, one truncated and one replaced.
    file_names = [row.file_name for row in store.index().orderBy("start").collect()]
    ids_dir = (
        shutil.copytree(
            store.path,
            tmp_path / "copy",
            ignore=shutil.ignore_patterns("*.crc", file_names[0]),
        )
        / "ids"
    )
    for name, content in zip(
        file_names[1:],
        [
            b"",
            (ids_dir / file_names[2]).read_bytes()[:-9],
            (ids_dir / file_names[-1]).read_bytes(),
        ],
    ):
        (ids_dir / name).write_bytes(content)
    corrupt_files = TokenStore(store.spark, str(ids_dir.parent)).damaged_files()
    assert_same_rows(corrupt_files.select("file_name"), zip(file_names[:4]))


def test_edge_case_rows_round_trip_in_order_across_files(spark, table, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(rng, 5)) for doc_id in rng.sample(range(-500, 500), 300)
    ]
    rows += [
        (None, "no id"),
        (2**63 - 1, None),
        (-(2**63), ""),
        (600, generate_prose(rng, 9000)),
        *[(700, "same")] * 400,
    ]
    docs = table(
        [(*row, "mine") for row in rows], f"{DOCS_SCHEMA}, ids string"
    ).repartition(5)
    encoder = SentencePieceEncoder.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    path = tmp_path / "store [1]"
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false", **NO_BROADCAST_CONF}
    ):
        store = TokenStore.write(docs, str(path), encoder, end_id=2, ids_per_file=1000)
        actual = store.documents().collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [[*piece_model().encode(text or ""), 2] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(
        store.documents((-20, 600)),
        [row for row in expected[1:] if -20 <= row[0] <= 600],
    )
    assert store.documents((601, 699)).isEmpty()

    index = store.index().orderBy("start").collect()
    files = [
        TokenFile(np.memmap(path / "ids" / row.file_name, mode="r")) for row in index
    ]
    assert len(files) > 20 and {file.bits for file in files} == {15}
    assert (
        np.concatenate([file.ids(0, file.n_ids) for file in files]).tolist()
        == np.concatenate(ids).tolist()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs.limit(1), str(path), encoder, end_id=2)


def test_job_matches_reference_tokenizer(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").sort_by("doc_id")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in docs["text"].to_pylist()
    ]
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert_same_rows(jobs.packed_tokens(spark, str(data_root / "sf0.01")), expected)
