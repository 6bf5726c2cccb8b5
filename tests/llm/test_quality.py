import math
import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from halfstar.llm import jobs
from halfstar.llm.additive_model import (
    LEAF_PENALTY,
    LEARNING_RATE,
    N_BINS,
    TREE_DEPTH,
    fit_additive_model,
)
from halfstar.llm.inputs import read_corpus_table, load_training_labels
from halfstar.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    with_quality_features,
)
from tests.llm.support import DOCS_SCHEMA, LABELS_SCHEMA, generate_prose


def test_pairwise_term_learns_xor_interaction():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(4000, 4)), np.ones(4000)])
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], n_pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        accuracy(pairwise_model) > 0.95
        and accuracy(fit_additive_model(features[:3000], labels[:3000], n_pairs=0))
        < 0.6
    )


def test_additive_model_matches_reference_boosted_trees():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 3))
    labels = (
        features[:, 0] * features[:, 1] + features[:, 2] + rng.normal(size=200) > 0
    ).astype(float)
    bins = [
        [sum(x > np.quantile(column, np.arange(1, N_BINS) / N_BINS)) for x in column]
        for column in features.T
    ]
    log_odds = [math.log((sum(labels) + 0.5) / (200.5 - sum(labels)))] * 200
    all_rows = set(range(200))

    def leaf_value_and_gain(leaf: set) -> tuple[float, float]:
        probs = {row: 1 / (1 + math.exp(-log_odds[row])) for row in leaf}
        residual = sum(labels[row] - prob for row, prob in probs.items())
        value = residual / (
            sum(prob * (1 - prob) for prob in probs.values()) + LEAF_PENALTY
        )
        return value, value * residual

    def total_gain(leaves: list[set]) -> float:
        return sum(leaf_value_and_gain(leaf)[1] for leaf in leaves)

    def candidate_splits(rows: set, feature: int) -> list[list[set]]:
        thresholds = sorted({bins[feature][row] for row in rows})[:-1]
        return [
            [left, rows - left]
            for left in (
                {row for row in rows if bins[feature][row] <= threshold}
                for threshold in thresholds
            )
        ]

    def grow_tree(
        feature: int, rows: set = all_rows, depth: int = TREE_DEPTH
    ) -> list[set]:
        if not depth or not candidate_splits(rows, feature):
            return [rows]
        return [
            leaf
            for child in max(candidate_splits(rows, feature), key=total_gain)
            for leaf in grow_tree(feature, child, depth - 1)
        ]

    def find_best_quadrants(pair: tuple[int, int]) -> list[set]:
        split_pairs = product(
            *(candidate_splits(all_rows, feature) for feature in pair)
        )
        return max(
            ([a & b for a, b in product(*splits)] for splits in split_pairs),
            key=total_gain,
        )

    def update_log_odds(leaves: list[set]) -> None:
        for leaf in leaves:
            step = LEARNING_RATE * leaf_value_and_gain(leaf)[0]
            for row in leaf:
                log_odds[row] += step

    for feature in [0, 1, 2] * 3:
        update_log_odds(grow_tree(feature))
    best_pair = max(
        combinations(range(3), 2),
        key=lambda pair: total_gain(find_best_quadrants(pair)),
    )
    for _ in range(3):
        update_log_odds(find_best_quadrants(best_pair))
    model = fit_additive_model(features, labels, n_pairs=1, n_cycles=3)
    assert model.probabilities(features) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in log_odds]
    )


def test_features_match_hand_computed_values(table):
    docs = table([(1, "Go go go 42!\nOk.\n\nOk."), (2, None), (3, "")], DOCS_SCHEMA)
    text_features, null_features, empty_features = (
        dict(zip(FEATURES, row.features))
        for row in with_quality_features(docs).collect()
    )
    assert null_features == empty_features == dict.fromkeys(FEATURES, 0)
    assert text_features == pytest.approx(
        {
            "n_words": 6,
            "word_length": 15 / 6,
            "words_per_line": 2,
            "capital_share": 3 / 21,
            "digit_share": 2 / 21,
            "prose_mark_share": 2 / 21,
            "other_sign_share": 1 / 21,
            "control_share": 0,
            "space_share": 6 / 21,
            "words_starting_with_letter": 5 / 6,
            "words_ending_with_letter": 3 / 6,
            "short_word_share": 1,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "stutter_share": 2 / 5,
            "distinct_word_pair_share": 1,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(table):
    rng = random.Random(0)
    examples = [
        (n, generate_prose(rng, 8) if n % 2 else "BUY $$$ " * (n + 5))
        for n in range(100)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, generate_prose(rng, 30_000)),
        (202, generate_prose(rng, 8) + " BUY $$$" * 10**5),
    ]
    docs = table(
        [(*row, "clash") for row in [*examples, *examples[:4], *edge_cases]],
        f"{DOCS_SCHEMA}, score string",
    )
    labels = table(
        [*((n, n % 2) for n in range(100)), (1, 1), (3, None), (None, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    features_df = with_quality_features(docs)
    rows = score_quality(
        features_df, fit_quality_model(features_df, labels, max_examples=80)
    ).collect()
    assert len(rows) == 108 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [row.predicted for row in [*rows[:100], *rows[-2:]]] == [0, 1] * 50 + [1, 0]

    empty_df = with_quality_features(table([], DOCS_SCHEMA))
    untrained_model = fit_quality_model(empty_df, labels)
    assert score_quality(empty_df, untrained_model).collect() == []
    assert score_quality(features_df.limit(1), untrained_model).first().score == 0.5


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        jobs.quality_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    training_ids = {
        row.doc_id for row in load_training_labels(spark, data_dir, "quality").collect()
    }
    assert training_ids == {row.doc_id for row in rows if not row.held_out}
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
