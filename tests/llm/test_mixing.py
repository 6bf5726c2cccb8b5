import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm import jobs, mixing
from halfstar.llm.mixing import N_BUCKETS, SMOOTHING, DomainClassifier, fit_mixture
from tests.llm.support import (
    DOCS_SCHEMA,
    PYTHON_PLAN_NODES,
    SYLLABLES,
    generate_multilingual_texts,
    generate_prose,
    generate_words,
)
from tests.support import NO_BROADCAST_CONF, executed_plans, settings

EXAMPLES_SCHEMA = "text string, label string"
RARE_TARGET = 40_000 * 2**0.5 / (300**0.5 + 98**0.5 + 2**0.5)


@pytest.fixture(scope="module")
def classifier(table):
    rng = random.Random(0)
    examples = [(generate_prose(rng, 300, domain), domain) for domain in SYLLABLES]
    return DomainClassifier.fit(
        table([*examples, ("stray", None), (None, "aa"), (" ", "dd")], EXAMPLES_SCHEMA)
    )


@pytest.fixture(scope="module")
def docs(table):
    """Return short, mostly mixed-domain documents, so that many domain posteriors are uncertain."""
    rng = random.Random(1)
    doc_domains = (
        rng.choices(list(SYLLABLES), [5, 3, 2], k=rng.randint(1, 8))
        for _ in range(3000)
    )
    rows = [
        (n, " ".join(generate_words(rng, 1, domain)[0] for domain in domains))
        for n, domains in enumerate(doc_domains)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, " ba\n\nda "),
        (None, None),
        *[rows[0]] * 5,
    ]
    return table(
        [(*row, "mine") for row in [*rows, *edge_cases]], f"{DOCS_SCHEMA}, rate string"
    ).repartition(3)


@pytest.fixture(scope="module")
def skewed(table):
    """Return synthetic 100-word documents, with 0.5% of the tokens in language ``cc``."""
    rng = random.Random(2)
    languages = ["aa"] * 300 + ["bb"] * 98 + ["cc"] * 2
    rows = [
        (n, " ".join(generate_words(rng, 100, language)), language, "web")
        for n, language in enumerate(languages)
    ]
    return table(rows, f"{DOCS_SCHEMA}, lang string, source string")


def test_expected_tokens_meet_targets_and_resampling_follows_rates(
    spark, classifier, docs
):
    mixture = fit_mixture(
        docs, classifier, {"aa": 1, "bb": 1, "cc": 2}, total_tokens=8000
    )
    rows = mixture.assign(docs).collect()
    assert len(rows) == 3009 and [row.n_tokens for row in rows] == [
        len((row.text or "").split()) for row in rows
    ]
    posteriors = np.array(
        [[row.posteriors[domain] for domain in SYLLABLES] for row in rows]
    )
    rates, copies, tokens = np.array(
        [(row.rate, row.n_copies, row.n_tokens) for row in rows]
    ).T
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and np.mean(posteriors.max(axis=1) < 0.8) > 0.1
    )
    assert rates.min() >= 0 and rates.max() <= 4 and np.abs(copies - rates).max() < 1

    assert (rates * tokens) @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert mixture.expected == pytest.approx(
        {"aa": 2000, "bb": 2000, "cc": 4000}, abs=2
    )
    assert (copies * tokens) @ posteriors == pytest.approx([2000, 2000, 4000], rel=0.1)

    with settings(spark, NO_BROADCAST_CONF):
        resampled = mixture.resample(docs.repartition(2)).collect()
    assert Counter(resampled) == Counter(
        (row.doc_id, row.text, "mine") for row in rows for _ in range(row.n_copies)
    )


def test_infeasible_targets_converge_to_constrained_optimum(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"cc": 1}, max_rate=2)
    residuals = [
        (mixture.expected[domain] - mixture.wanted[domain]) / mixture.natural[domain]
        for domain in SYLLABLES
    ]
    for row in mixture.rates.collect():
        gradient = np.dot(row.posteriors, residuals)
        assert abs(gradient) < 0.02 or row.rate == (0 if gradient > 0 else 2)


def test_job_and_pipeline_stage_upsample_rare_language_to_target(
    spark, skewed, tmp_path
):
    skewed.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.mixing_rates(spark, str(tmp_path)).collect()
    rare_tokens = sum(
        row.rate * row.n_tokens * dict(row.posteriors)["cc"] for row in rows
    )
    assert rare_tokens == pytest.approx(RARE_TARGET, rel=1e-3)
    mixed = corpus_pipeline.mix_domains(spark, skewed, str(tmp_path))
    assert mixed.filter("lang = 'cc'").count() == pytest.approx(
        RARE_TARGET / 100, abs=2
    )


def test_rare_domain_with_only_low_posteriors_meets_target(table):
    examples = [("ba ba ba ba ko", "aa")] * 999 + [("ko", "cc")]
    docs = table([(n, "ba" if n else "ko ko ko ko") for n in range(1000)], DOCS_SCHEMA)
    mixture = fit_mixture(docs, DomainClassifier.fit(table(examples, EXAMPLES_SCHEMA)))
    rows = mixture.rates.collect()
    assert max(row.posteriors[1] for row in rows) < 0.05
    tokens = sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)
    assert tokens == pytest.approx(list(mixture.wanted.values()), rel=1e-4)
    assert mixture.shortfall == {"aa": 0, "cc": 0}


def test_max_rate_caps_rates_and_reports_shortfall_per_domain(skewed, caplog):
    mixture = fit_mixture(
        skewed,
        DomainClassifier.fit(skewed.selectExpr("text", "lang AS label")),
        max_rate=4,
    )
    assert max(row.rate for row in mixture.rates.collect()) == 4
    assert mixture.shortfall == pytest.approx(
        {"aa": 0, "bb": 0, "cc": RARE_TARGET - 4 * 200}, rel=1e-3
    )
    assert "domain cc is" in caplog.text and "domain aa is" not in caplog.text


def compute_reference_posteriors(
    examples: list[tuple], texts: list[str], word_to_bucket: dict[str, int]
) -> np.ndarray:
    domains = sorted({label for _, label in examples})
    texts_by_domain = [
        [text for text, label in examples if label == domain] for domain in domains
    ]
    counts = [
        Counter(word_to_bucket[word] for text in texts for word in text.split())
        for texts in texts_by_domain
    ]
    totals, rows = [n.total() for n in counts], []
    for text in texts:
        buckets, logits = [word_to_bucket[word] for word in text.split()], []
        for domain_texts, n, total in zip(texts_by_domain, counts, totals):
            log_likelihood = sum(
                math.log((1 - SMOOTHING) * n[bucket] / total + SMOOTHING / N_BUCKETS)
                for bucket in buckets
            )
            logits.append(
                math.log(len(domain_texts)) + log_likelihood / math.sqrt(len(buckets))
            )
        odds = np.exp(np.array(logits) - max(logits))
        rows.append(odds / odds.sum())
    return np.array(rows)


def test_matches_brute_force_for_200_domains_without_broadcast(
    spark, table, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_WEIGHTS", 0)
    examples = generate_multilingual_texts(200)
    texts = [text for text, _ in examples] + [
        f"{a} {b}" for (a, _), (b, _) in zip(examples, examples[7:100])
    ]
    vocabulary = table(
        [(word,) for word in set(" ".join(texts).split())], "word string"
    )
    word_to_bucket = dict(
        vocabulary.selectExpr("word", f"xxhash64(word) & {N_BUCKETS - 1}").collect()
    )
    docs = table(enumerate(texts), DOCS_SCHEMA)
    with settings(spark, NO_BROADCAST_CONF):
        mixture = fit_mixture(
            docs, DomainClassifier.fit(table(examples, EXAMPLES_SCHEMA))
        )
        rows = sorted(mixture.assign(docs).collect())

    posteriors = compute_reference_posteriors(examples, texts, word_to_bucket)
    tokens = np.array([len(text.split()) for text in texts])
    np.testing.assert_allclose(
        [[row.posteriors[domain] for domain in mixture.wanted] for row in rows],
        posteriors,
        1e-9,
    )
    # When no rate bound is active, the minimum adjustment from uniform rates is the solution of a linear system.
    natural_tokens = tokens @ posteriors
    target_tokens = (
        tokens.sum() * np.sqrt(natural_tokens) / np.sqrt(natural_tokens).sum()
    )
    rates = 1 + posteriors @ np.linalg.solve(
        posteriors.T * tokens @ posteriors, target_tokens - natural_tokens
    )
    assert rates.min() > 0 and [row.rate for row in rows] == pytest.approx(rates)


def test_job_meets_explicit_weights_for_overlapping_sources(spark, table, tmp_path):
    rng = random.Random(3)
    language_weights = {"web": [6, 3, 1], "books": [3, 6, 1], "code": [2, 2, 6]}

    def generate_text(source: str) -> str:
        languages = rng.choices(list(SYLLABLES), language_weights[source], k=12)
        return " ".join(rng.choice(SYLLABLES[language]) for language in languages)

    rows = [
        (n, generate_text(source), source)
        for n, source in enumerate(
            rng.choices(list(language_weights), [7, 2, 1], k=900)
        )
    ]
    table(rows, f"{DOCS_SCHEMA}, source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.mixing_rates(
        spark, str(tmp_path), "source", weights=["web=5", "books=3", "code=2"]
    ).collect()
    posteriors = np.array(
        [[dict(row.posteriors)[source] for source in language_weights] for row in rows]
    )
    assert (
        np.mean(posteriors.max(axis=1) < 0.9) > 0.5
        and min(row.rate for row in rows) >= 0
    )
    assert [row.rate for row in rows] @ posteriors == pytest.approx(
        [450, 270, 180], rel=1e-3
    )


def test_rejects_unknown_domains(classifier, docs):
    with pytest.raises(ValueError, match="domains"):
        fit_mixture(docs, classifier, {"zz": 1})


def test_empty_tables(table, classifier):
    empty_df = table([], DOCS_SCHEMA)
    single_row_df = table([(1, "ba da")], DOCS_SCHEMA)
    assert fit_mixture(empty_df, classifier).resample(empty_df).collect() == []
    assert fit_mixture(
        single_row_df, DomainClassifier.fit(table([], EXAMPLES_SCHEMA))
    ).resample(single_row_df).collect() == [(1, "ba da")]


def test_job_flattens_language_distribution_without_python_udfs(spark, data_root):
    with executed_plans(spark) as plans:
        rows = jobs.mixing_rates(spark, str(data_root / "sf0.01")).collect()
    assert plans and not [
        node for node in PYTHON_PLAN_NODES for plan in plans if node in plan
    ]
    tokens = np.array(
        [[row.n_tokens * posterior for _, posterior in row.posteriors] for row in rows]
    )
    sqrt_totals = np.sqrt(tokens.sum(axis=0))
    assert [row.rate for row in rows] @ tokens == pytest.approx(
        tokens.sum() * sqrt_totals / sqrt_totals.sum(), rel=1e-3
    )
