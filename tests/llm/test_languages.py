import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import jobs, languages
from halfstar.llm.inputs import read_corpus_table
from halfstar.llm.languages import fit_language_model, identify_languages
from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    generate_multilingual_texts,
    generate_prose,
    generate_words,
)

EXAMPLES_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(0)
    examples = [
        (language, generate_prose(rng, 20, language))
        for language in SYLLABLES
        for _ in range(10)
    ]
    return fit_language_model(
        table(
            [*examples, (None, "stray"), ("aa", None), ("dd", "123")], EXAMPLES_SCHEMA
        )
    )


def test_recovers_language_proportions_and_ignores_single_foreign_word(table, model):
    rng = random.Random(1)
    word_counts = [
        {"aa": 200},
        {"bb": 140, "cc": 60},
        {"aa": 50, "bb": 50, "cc": 100},
        {"cc": 199, "aa": 1},
    ]
    word_counts.append({"aa": 1_000, "bb": 299_000})
    texts = [
        " ".join(
            word for lang, n in counts.items() for word in generate_words(rng, n, lang)
        )
        for counts in word_counts
    ]
    rows = identify_languages(table(enumerate(texts), DOCS_SCHEMA), model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc", "cc", "bb"]
    proportions = [
        {"aa": 1},
        {"bb": 0.7, "cc": 0.3},
        {"aa": 0.25, "bb": 0.25, "cc": 0.5},
        {"cc": 1},
        {"aa": 0, "bb": 1},
    ]
    assert [row.languages for row in rows] == [
        pytest.approx(expected, abs=0.01) for expected in proportions
    ]
    assert [row.score for row in rows] == pytest.approx([1, 0.7, 0.5, 1, 1], abs=0.01)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    table, model
):
    texts = [None, "", " 12 + 3 🙂", "\u0301", "漢字", "漢字", "КОМИ"]
    rows = identify_languages(
        table([(None, text, 7) for text in texts], f"{DOCS_SCHEMA}, score int"), model
    ).collect()
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:4]] == [
        ("und", 0, {})
    ] * 4
    assert [(row.lang_pred, round(row.score, 2)) for row in rows[4:]] == [
        ("aa", 0.33),
        ("aa", 0.33),
        ("cc", 1),
    ]


def hash_word_to_buckets(word: str, n_buckets: int) -> list[int]:
    code_points, buckets = [0, *map(ord, word), 0], []
    higher_order_ngrams = [
        code_points[i : i + order]
        for order in (2, 3, 4)
        for i in range(len(code_points) - order + 1)
    ]
    for ngram in [
        *([code_point] for code_point in code_points[1:-1]),
        *higher_order_ngrams,
    ]:
        state = 0
        for code_point in ngram:
            state = (state + code_point) % 2**64
            state = (state ^ state >> 32) * 0x9E3779B97F4A7C15 % 2**64
            state ^= state >> 29
        buckets.append(state % n_buckets)
    return buckets


def compute_reference_mixture(
    counts: dict[str, Counter], text: str, n_buckets: int
) -> dict[str, float]:
    likelihoods = []
    min_prob = languages.SMOOTHING / n_buckets
    scales = {lang: (1 - languages.SMOOTHING) / n.total() for lang, n in counts.items()}
    for buckets in (hash_word_to_buckets(word, n_buckets) for word in text.split()):
        log_probs = {
            lang: sum(
                math.log(scales[lang] * n[bucket] + min_prob) for bucket in buckets
            )
            for lang, n in counts.items()
        }
        max_log_prob = max(log_probs.values())
        likelihoods.append(
            {
                lang: math.exp(max((log_prob - max_log_prob) / 4, -8))
                for lang, log_prob in log_probs.items()
            }
        )

    def run_em(initial_weights: dict[str, float]) -> dict[str, float]:
        weights = {
            lang: weight / sum(initial_weights.values())
            for lang, weight in initial_weights.items()
        }
        for _ in range(languages.MAX_ITERATIONS):
            previous, weights = weights, dict.fromkeys(weights, 0.0)
            for word_probs in likelihoods:
                marginal = sum(previous[lang] * word_probs[lang] for lang in weights)
                for lang in weights:
                    weights[lang] += (
                        previous[lang] * word_probs[lang] / marginal / len(likelihoods)
                    )
            if all(
                abs(weights[lang] - previous[lang]) <= languages.TOLERANCE
                for lang in weights
            ):
                break
        return weights

    ranked = Counter(run_em(dict.fromkeys(counts, 1.0))).most_common()
    best_score = -math.inf
    best_mixture = {}
    for n_languages in range(1, len(ranked) + 1):
        candidate = run_em(dict(ranked[:n_languages]))
        score = sum(
            math.log(
                sum(weight * word_probs[lang] for lang, weight in candidate.items())
            )
            for word_probs in likelihoods
        )
        if (
            score := score
            - n_languages * languages.LANGUAGE_PENALTY * math.log1p(len(likelihoods))
        ) <= best_score:
            break
        best_score, best_mixture = score, candidate
    return best_mixture


@pytest.mark.parametrize("max_bytes", [languages.MAX_MODEL_BYTES, 56_500])
def test_matches_brute_force_for_200_languages(table, max_bytes):
    examples = generate_multilingual_texts(200)
    model = fit_language_model(table(examples, "text string, lang string"), max_bytes)
    n_buckets = len(model.bounds) - 1
    counts = {language: Counter() for _, language in examples}
    assert model.columns.nbytes + model.gains.nbytes <= max_bytes
    assert (n_buckets == languages.N_BUCKETS) == (
        max_bytes == languages.MAX_MODEL_BYTES
    )
    for text, language in examples:
        counts[language].update(
            bucket
            for word in text.split()
            for bucket in hash_word_to_buckets(word, n_buckets)
        )

    texts = [text for text, _ in examples[::60]] + [
        f"{examples[n][0]} {examples[-n][0]}" for n in range(1, 200, 25)
    ]
    rows = identify_languages(table(enumerate(texts), DOCS_SCHEMA), model).collect()
    expected = [
        pytest.approx(compute_reference_mixture(counts, text, n_buckets), abs=1e-4)
        for text in texts
    ]
    assert [row.languages for row in rows] == expected
    assert [row.lang_pred for row in rows[:10]] == [
        language for _, language in examples[::60]
    ]
    assert all(len(row.languages) == 2 for row in rows[10:])


def test_empty_tables(table, model):
    assert identify_languages(table([], DOCS_SCHEMA), model).collect() == []
    untrained_model = fit_language_model(table([], EXAMPLES_SCHEMA))
    assert (
        identify_languages(table([(1, "bada")], DOCS_SCHEMA), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ground_truth = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, data_dir).join(ground_truth, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
