"""Synthetic corpus generators and plain Python reference implementations for the operator tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from halfstar.llm.inputs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "aa": "ba da ga ka la ma na ra ta wa".split(),
    "bb": "sch ein ung keit ber lich pf tz ä ü".split(),
    "cc": "ко ми ра ту ше ло ны зи дя фе".split(),
}
PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")


def generate_words(rng: random.Random, n: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def generate_prose(rng: random.Random, n_sentences: int, language: str = "aa") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 12), language))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_multilingual_texts(n_languages: int) -> list[tuple[str, str]]:
    """Generate a few ``(text, language)`` pairs per language. Each language shares half its alphabet with the next."""
    rng, examples = random.Random(0), []
    for lang_index in range(n_languages):
        alphabet = [chr(0x4E00 + 2 * lang_index + offset) for offset in range(4)]
        for _ in range(2 + lang_index % 3):
            text = " ".join(
                "".join(rng.choices(alphabet, k=2)) for _ in range(rng.randint(8, 16))
            )
            examples.append((text, f"l{lang_index:03}"))
    return examples


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def smallest_linked(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    edges, changed = list(edges), True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


def compute_removal_masks(
    texts: dict[int, bytes], length: int
) -> dict[int, np.ndarray]:
    seen, masks = set(), {}
    for doc_id, text in sorted(texts.items()):
        masks[doc_id] = np.zeros(len(text), dtype=bool)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                masks[doc_id][start : start + length] = True
            seen.add(text[start : start + length])
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )


def apply_removal_mask(text: bytes, mask: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~mask].tobytes()


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create(
                table_name
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
