import hashlib
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.byte_pairs import Tokenizer, decode, encode
from halfstar.llm.inputs import load_tokenizer
from tests.llm.support import DOCS_SCHEMA, generate_words
from tests.support import assert_same_rows, get_physical_plan

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(tokenizer: Tokenizer):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_reference_encoder(tokenizer)


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text(" \t\n\r\x1c\x85\xa0'sSltre1²é!"), max_size=8)
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # A letter or digit merges with the next byte only if both are in the same regex match.
    pairs = [prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)]
    tokenizer = Tokenizer.of(
        BYTE_VOCAB | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{character} 1{character} " for character in batch)
        for batch in batched(characters, 64)
    ]
    actual_ids = tokenizer.encode(pa.array(texts)).to_pylist()
    reference_encode = build_reference_encoder(tokenizer)
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, actual_ids)
        if ids != reference_encode(text)
    ] == []


def test_pieces_in_and_above_all_length_buckets_match_tiktoken(tokenizer, expected_ids):
    long_word = "".join(generate_words(random.Random(0), 4000, "bb"))
    base_texts = (long_word, "a" * 20_000, " " * 300, "=-" * 200)
    texts = [
        base_text[:length]
        for base_text in base_texts
        for length in (*range(300), 20_000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_ties_merge_leftmost_and_exact_vocab_matches_skip_merging():
    tokenizer = Tokenizer.of(
        BYTE_VOCAB | {b"aaa": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    texts = ["aaaa", "aaaaa", "aab", "xyz", "xyzz", "a" * 1001]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(tokenizer), texts)
    )
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.of({b"a": 0})


def test_dataframe_round_trips_without_shuffle(table, tokenizer, expected_ids):
    texts = [
        None,
        "",
        "Hello <|endoftext|> wörld 🙂",
        "twice",
        "twice",
        "long text " * 300_000,
    ]
    docs_df = table(
        [(None, text, "clash") for text in texts], f"{DOCS_SCHEMA}, token_ids string"
    )
    result_df = decode(encode(docs_df, tokenizer), tokenizer)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [(expected_ids(text or ""), (text or "").encode()) for text in texts]
    assert [row[2:] for row in result_df.collect()] == expected
    assert encode(table([], DOCS_SCHEMA), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(table, tokenizer):
    ids_df = table(
        [(None,), ([],), ([64, None],), ([-1],), ([64, 10**6],), ([64],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(ids_df, tokenizer).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_token_digests_job_matches_tiktoken(spark, data_root, expected_ids):
    expected = []
    for row in pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist():
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, str(data_root / "sf0.001")), expected)
