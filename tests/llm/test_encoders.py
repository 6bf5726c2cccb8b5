import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import encoders
from halfstar.llm.encoders import JsonEncoder, SentencePieceEncoder
from halfstar.llm.inputs import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from tests.llm.support import piece_model

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x7f\x85\xa0 　▁éÀя漢🙂7.,×ÿ'",
    "  ",
    " ",
    " the",
    "a",
    "'s",
    "<|endoftext|>",
    "<s>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def with_libraries():
    """Pairs of an encoder and its library's reference encode function.

    Each encoder is started once, so its word cache persists between calls.
    """

    def build_json_pair(file_name: str, parse_special_tokens: bool):
        reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
        reference_tokenizer.encode_special_tokens = not parse_special_tokens
        encode = JsonEncoder.load(
            get_tokenizer_path(file_name), parse_special_tokens
        ).start()
        return (
            encode,
            lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
        )

    sentencepiece_pair = (
        SentencePieceEncoder.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).start(),
        piece_model().encode,
    )
    return [
        build_json_pair(BYTE_LEVEL_FILE, True),
        build_json_pair(BYTE_LEVEL_FILE, False),
        build_json_pair("word_bpe_49k.json", True),
        sentencepiece_pair,
    ]


@settings(deadline=None, database=None, max_examples=600)
@given(TEXTS_STRATEGY)
def test_token_ids_match_reference_on_full_texts(with_libraries, texts):
    for encode, reference_encode in with_libraries:
        assert encode(pa.array(["", *texts], pa.string())[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            *map(st.sampled_from, (" \n", ["the", "É", "ÿß", "sth"], ["", *".,;:!?"]))
        ).map("".join)
    )
)
def test_simple_words_match_reference_without_splitting(with_libraries, words):
    for encode, reference_encode in with_libraries:
        assert encode(pa.array(["".join(words)])).to_pylist() == [
            reference_encode("".join(words))
        ]


def test_special_token_containing_punctuation_is_not_split():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    reference_tokenizer.add_special_tokens(["<|tool.call|>"])
    text = "Ask, then<|tool.call|> wait.\nDone?!"
    assert JsonEncoder(reference_tokenizer.to_str()).start()(
        pa.array([text])
    ).to_pylist() == [reference_tokenizer.encode(text).ids]


def test_cache_eviction_does_not_change_token_ids(with_libraries, monkeypatch):
    monkeypatch.setattr(encoders, "MAX_REMEMBERED_BYTES", 100)
    for text in (" ".join(f"w{i * step}" for i in range(500)) for step in (1, 2, 3)):
        for encode, reference_encode in with_libraries:
            assert encode(pa.array([text])).to_pylist() == [reference_encode(text)]
