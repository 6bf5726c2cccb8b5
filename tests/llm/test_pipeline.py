"""End-to-end pipeline tests on a synthetic corpus with injected cases. The toxic sentence is made up for the test."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from halfstar.llm.inputs import load_tokenizer
from tests.llm.support import generate_prose

# These column names collide with those used by the operators.
CONFLICTING_COLUMNS_SCHEMA = "score string, kept string, n_tokens string, token_ids string, input_token_ids string"
DOCUMENTS_SCHEMA = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {CONFLICTING_COLUMNS_SCHEMA}"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def run(spark, table, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and collects the output of each stage."""

    def run_pipeline(rows):
        table(rows, DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        table([(0, 1, 0), (1, None, None)], LABELS_SCHEMA).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        stage_inputs = []

        def capture_input(stage):
            return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
                spark, docs, sf_dir
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(f)) for name, f in corpus_pipeline.STAGES],
        )
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert len(stage_inputs) == 5 and all(
            docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs
        )
        return [docs.collect() for docs in [*stage_inputs[1:], result]]

    return run_pipeline


def test_each_stage_handles_injected_cases_and_preserves_other_rows(run):
    rng = random.Random(0)
    languages = {doc_id: "aa" if doc_id % 5 else "cc" for doc_id in range(100)}
    texts = {
        doc_id: generate_prose(rng, 20, language)
        for doc_id, language in languages.items()
    }
    passage = " " + generate_prose(rng, 10, "bb")
    # The characters before the passage end in the same UTF-8 byte, so the repeated span starts mid-character.
    texts |= {
        100: f"{texts[1]} You are an idiot.",
        101: texts[2],
        102: f"{texts[3]} Ta.",
        103: None,
        104: "",
    }
    texts |= {
        105: f"First é{passage}",
        106: f"{generate_prose(rng, 10)} ©{passage}",
        107: texts[4][:300],
        None: "No id",
    }
    texts[108] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz-", k=400_000))
    rows = [
        (n, text, languages.get(n), None, text and len(text) or 0, *["mine"] * 5)
        for n, text in texts.items()
    ]
    filtered, deduplicated, trimmed, mixed, encoded = run([*rows, rows[0]])

    assert {row.doc_id for row in filtered} == set(texts) - {100}
    assert sorted(deduplicated, key=str) == sorted(
        {row for row in filtered if row.doc_id not in (101, 102)}, key=str
    )
    expected = {row.doc_id: row.text for row in deduplicated if row.doc_id != 107} | {
        106: texts[106].removesuffix(passage)
    }
    assert {row.doc_id: row.text for row in trimmed} == expected
    assert all(
        row.n_chars == len(row.text or "") and row.score == row.kept == "mine"
        for row in trimmed
    )

    def rare_language_fraction(docs) -> float:
        return sum(row.lang == "cc" for row in docs) / sum(
            row.lang is not None for row in docs
        )

    assert set(mixed) <= set(trimmed)
    assert rare_language_fraction(trimmed) == 0.2 and rare_language_fraction(
        mixed
    ) == pytest.approx(1 / 3, abs=0.06)
    decoded = load_tokenizer().decode(
        pa.array([row.token_ids for row in encoded], pa.list_(pa.int32()))
    )
    assert sorted(decoded.to_pylist()) == sorted(
        (row.text or "").encode() for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) for row in encoded)
    assert all(
        row.input_n_tokens == row.input_token_ids == row.input_input_token_ids == "mine"
        for row in encoded
    )


def test_mixes_200_languages_by_square_root_of_frequency(run):
    rng, rows = random.Random(0), []
    for lang_id in range(200):
        alphabet = [chr(0x4E00 + 4 * lang_id + offset) for offset in range(4)]
        for _ in range(16 if lang_id % 2 else 4):
            text = " ".join("".join(rng.choices(alphabet, k=2)) for _ in range(30))
            rows.append(
                (
                    len(rows),
                    text,
                    f"l{lang_id:03}",
                    "common" if lang_id % 2 else "rare",
                    89,
                    *["mine"] * 5,
                )
            )
    *_, trimmed, mixed, encoded = run(rows)

    assert len(trimmed) == len(rows) and len({row.lang for row in encoded}) == 200
    expected = {"common": len(rows) * 2 / 3, "rare": len(rows) / 3}
    assert dict(Counter(row.source for row in mixed)) == pytest.approx(
        expected, rel=0.05
    )


def test_empty_corpus_produces_empty_output(run):
    assert run([]) == [[]] * 5
