"""Classify document quality from surface-level text features, using an interpretable additive model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.additive_model import AdditiveModel, fit_additive_model
from halfstar.llm.batches import list_array, run_start_mask, with_arrow_columns
from halfstar.llm.characters import (
    CAPITAL,
    CONTROL,
    DIGIT,
    MARK,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    Characters,
)
from halfstar.llm.rows import sample_labelled_rows, sanitize_text

MAX_EXAMPLES = 50_000

# No feature depends on a language-specific vocabulary.
FEATURES = (
    "n_words",
    "word_length",
    "words_per_line",
    "capital_share",
    "digit_share",
    "prose_mark_share",
    "other_sign_share",
    "control_share",
    "space_share",
    "words_starting_with_letter",
    "words_ending_with_letter",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_word_pair_share",
    "distinct_line_share",
    "finished_line_share",
)
# Code points of the punctuation typical of ordinary prose.
PROSE_PUNCTUATION = [ord(char) for char in ".,;:?'\"’。、，"]


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add ``features``: the values of :data:`FEATURES` for the full ``text``, all 0 if it is null or empty."""
    return with_arrow_columns(
        docs,
        lambda texts: [_extract_features(texts)],
        [sanitize_text()],
        "features array<float>",
    )


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit the model on the features of at most ``max_examples`` labelled documents, deduplicating the examples.

    :param features_df: the output of :func:`with_quality_features`, including ``doc_id``.
    :param labels: ``doc_id`` and ``label`` (1 for good, 0 for poor). See :func:`sample_labelled_rows` for edge cases.
    """
    sample = sample_labelled_rows(
        features_df.select("doc_id", "features"), labels, max_examples
    )
    sample = (
        sample.groupBy("doc_id")
        .agg(F.min("features").alias("features"), F.max("label").alias("label"))
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    examples = np.unique(
        np.column_stack([features, sample["label"].to_numpy() == 1]), axis=0
    )
    return fit_additive_model(examples[:, :-1], examples[:, -1])


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 if the score is at least 0.5.

    Every row is scored independently, including duplicates. Existing columns with these names are replaced.
    """

    def score_batch(features: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(_to_feature_matrix(features))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_arrow_columns(
        features_df, score_batch, [F.col("features")], "score double, predicted int"
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _extract_features(texts: pa.Array) -> pa.Array:
    chars = Characters.of(texts)
    words = chars.tokens(chars.kinds != SPACE)
    lines = chars.tokens((chars.codes != ord("\n")) & (chars.codes != ord("\r")))
    word_doc_idx = words.owners
    line_doc_idx = lines.owners
    n_characters = np.diff(chars.bounds) - 1
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    is_prose_punct = np.isin(chars.codes, PROSE_PUNCTUATION, kind="sort")
    is_punct_or_symbol = (chars.kinds == PUNCTUATION) | (chars.kinds == SYMBOL)

    def count_per_doc(doc_idx: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, minlength=len(texts))

    bigram_ends = np.flatnonzero(~run_start_mask(word_doc_idx))
    bigram_ids = (
        words.ids[bigram_ends - 1].astype(np.int64) * len(words.vocabulary)
        + words.ids[bigram_ends]
    )
    n_distinct_words, top_word_count = _distinct_and_mode_counts(
        word_doc_idx, words.ids, len(texts)
    )
    ratios = {
        "n_words": (n_words, 1),
        "word_length": (np.bincount(word_doc_idx, words.lengths, len(texts)), n_words),
        "words_per_line": (n_words, n_lines),
        "capital_share": (chars.count(chars.kinds == CAPITAL), n_characters),
        "digit_share": (chars.count(chars.kinds == DIGIT), n_characters),
        "prose_mark_share": (chars.count(is_prose_punct), n_characters),
        "other_sign_share": (
            chars.count(is_punct_or_symbol & ~is_prose_punct),
            n_characters,
        ),
        "control_share": (chars.count(chars.kinds == CONTROL), n_characters),
        "space_share": (chars.count(chars.kinds == SPACE) - 1, n_characters),
        "words_starting_with_letter": (
            count_per_doc(word_doc_idx[chars.kinds[words.starts] <= CAPITAL]),
            n_words,
        ),
        "words_ending_with_letter": (
            count_per_doc(
                word_doc_idx[chars.kinds[words.starts + words.lengths - 1] <= MARK]
            ),
            n_words,
        ),
        "short_word_share": (count_per_doc(word_doc_idx[words.lengths <= 3]), n_words),
        "distinct_word_share": (n_distinct_words, n_words),
        "top_word_share": (top_word_count, n_words),
        "stutter_share": (
            count_per_doc(
                word_doc_idx[
                    bigram_ends[words.ids[bigram_ends] == words.ids[bigram_ends - 1]]
                ]
            ),
            n_words - 1,
        ),
        "distinct_word_pair_share": (
            _distinct_and_mode_counts(
                word_doc_idx[bigram_ends], bigram_ids, len(texts)
            )[0],
            n_words - 1,
        ),
        "distinct_line_share": (
            _distinct_and_mode_counts(line_doc_idx, lines.ids, len(texts))[0],
            n_lines,
        ),
        "finished_line_share": (
            count_per_doc(
                line_doc_idx[is_prose_punct[lines.starts + lines.lengths - 1]]
            ),
            n_lines,
        ),
    }
    matrix = np.column_stack(
        [
            numerator / np.maximum(denominator, 1)
            for numerator, denominator in map(ratios.get, FEATURES)
        ]
    )
    return list_array(
        matrix.astype(np.float32).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _distinct_and_mode_counts(
    doc_idx: np.ndarray, values: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's number of distinct values and the count of its most frequent value."""
    stride = int(values.max(initial=0)) + 1
    composite_keys, counts = np.unique(doc_idx * stride + values, return_counts=True)
    mode_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(mode_counts, composite_keys // stride, counts)
    return np.bincount(composite_keys // stride, minlength=n_docs), mode_counts
