"""Language identification that detects a document's languages and their proportions.

Each language is a distribution over hashed character n-grams, and a word's likelihood is that of its n-grams. A
document is modelled as a mixture in which each word comes from one language. The mixture weights are estimated by
expectation-maximisation (EM).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    BYTES_PER_CHUNK,
    lengths_to_offsets,
    to_bytes_and_offsets,
    split_by_size,
    offsets_to_segment_ids,
    concat_ranges,
    mix_hash64,
    value_lengths,
    with_arrow_columns,
)
from halfstar.llm.characters import CAPITAL, MARK, Characters, Tokens
from halfstar.llm.rows import sanitize_text, materialize_and_aggregate

log = logging.getLogger(__name__)

UNDETERMINED = "und"

MAX_NGRAM_ORDER = 4
N_BUCKETS = 1 << 18
# The model is broadcast and takes eight bytes per non-zero (language, bucket) entry.
MAX_MODEL_BYTES = 128 << 20
BYTES_PER_CELL = 8
# Maximum number of languages whose counts a task buffers before flushing.
MAX_BUFFERED_LANGUAGES = 32

# Probability mass spread uniformly over all buckets, so unseen n-grams do not favour low-resource languages.
SMOOTHING = 0.01
# Cap on one word's log-likelihood evidence against a language, since it may be a name or a loanword.
MAX_WORD_EVIDENCE = 8.0
# Each additional language must improve the log-likelihood by this factor times the log of the word count.
LANGUAGE_PENALTY = 2.0
MAX_ITERATIONS = 50
TOLERANCE = 2e-3


@dataclass(frozen=True)
class LanguageModel:
    """A sparse matrix in CSR format, with one row per n-gram bucket and one column per language.

    ``bounds`` holds the row offsets and ``columns`` the language indices. ``gains`` holds each bucket's log-probability
    relative to that of a bucket unseen in the language.
    """

    languages: Sequence[str]
    bounds: np.ndarray
    columns: np.ndarray
    gains: np.ndarray


def fit_language_model(
    examples: DataFrame, max_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Fit the model by counting the n-grams of each full ``text`` per ``lang``.

    Rows with no language or no letters are ignored. Any number of languages is supported. If the model exceeds
    ``max_bytes``, the number of buckets is halved until it fits, which adds hash collisions but drops no counts.
    """
    examples = examples.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    counts = examples.mapInArrow(_count_ngrams, "lang string, bucket bigint, n double")
    n_buckets = N_BUCKETS
    while True:
        merged = counts.groupBy(
            "lang", F.expr(f"int(bucket % {n_buckets}) AS bucket")
        ).agg(F.sum("n").alias("n"))
        counts, n_cells = materialize_and_aggregate(merged, "gram-counts", F.count("*"))
        if n_cells * BYTES_PER_CELL <= max_bytes or n_buckets == 1:
            break
        n_buckets //= 2
        log.warning(
            "a model of %d cells is too large, so it is cut to %d buckets",
            n_cells,
            n_buckets,
        )

    profiles = (
        counts.groupBy("lang")
        .agg(F.expr("collect_list((bucket, float(n))) AS cells"))
        .toArrow()
        .sort_by("lang")
    )
    columns = offsets_to_segment_ids(
        lengths_to_offsets(value_lengths(profiles["cells"]))
    ).astype(np.int32)
    buckets, n = (
        field.to_numpy() for field in pc.list_flatten(profiles["cells"]).flatten()
    )
    gains = np.log1p(
        (1 - SMOOTHING)
        / SMOOTHING
        * n_buckets
        * n
        / np.bincount(columns, n).astype(np.float32)[columns]
    )
    order = np.argsort(buckets, kind="stable")
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
    return LanguageModel(
        profiles["lang"].to_pylist(), offsets, columns[order], gains[order]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add the language mixture of each row's ``text``, overwriting existing columns with the same names.

    * ``languages`` maps each selected language to its share of the words.
    * ``lang_pred`` is the language with the largest share; ties are broken alphabetically.
    * ``score`` is that share times the probability that the language fits the text better than any unselected one.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Long
    texts are not truncated. Duplicate rows are preserved, and empty input produces empty output.
    """
    schema = "lang_pred string, score double, languages map<string, double>"
    chunk_bytes = BYTES_PER_CHUNK * 8 // max(len(model.languages), 8)
    # Broadcast a plain dict so executors can deserialize it without this package.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identify(texts: pa.Array) -> list[Sequence]:
        return _identify_batch(LanguageModel(**broadcast_model.value), penalty, texts)

    return with_arrow_columns(docs, identify, [sanitize_text()], schema, chunk_bytes)


def _tokenize_words(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the lowercased word tokens and a mask of the texts that contain a letter."""
    chars = Characters.of(pc.utf8_lower(texts))
    return (
        chars.tokens(chars.kinds <= MARK),
        np.minimum.reduceat(chars.kinds, chars.bounds[:-1]) <= CAPITAL,
    )


def _iter_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and hash buckets of all n-grams, one order at a time. Zeros mark the word boundaries."""
    data, offsets = to_bytes_and_offsets(vocabulary)
    code_points = np.insert(data.view("<u4"), offsets // 4, 0).astype(np.uint64)
    word_ids = offsets_to_segment_ids(offsets // 4 + np.arange(len(offsets)))
    hashes = mix_hash64(code_points[:-1])
    for order in range(1, MAX_NGRAM_ORDER + 1):
        if order == 1:
            within_word = code_points[:-1] != 0
        else:
            hashes = mix_hash64(
                hashes[: len(code_points[order - 1 :])] + code_points[order - 1 :]
            )
            within_word = word_ids[: len(hashes)] == word_ids[order - 2 :]
        yield word_ids[: len(hashes)][within_word], hashes[within_word].view(
            np.int64
        ) & (N_BUCKETS - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        counts = counts_by_language.pop(language)
        buckets = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            rows = np.flatnonzero(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(language, np.zeros(N_BUCKETS))
            for start, stop in split_by_size(
                value_lengths(batch["text"])[rows], BYTES_PER_CHUNK
            ):
                words, _ = _tokenize_words(batch["text"].take(rows[start:stop]))
                frequencies = np.bincount(words.ids)
                for word_ids, buckets in _iter_ngram_buckets(words.vocabulary):
                    counts += np.bincount(buckets, frequencies[word_ids], N_BUCKETS)
            if len(counts_by_language) > MAX_BUFFERED_LANGUAGES:
                yield flush(language)
    yield from map(flush, list(counts_by_language))


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> list[Sequence]:
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    shares = np.zeros((len(model.languages), len(texts)))
    words, has_letter = _tokenize_words(texts)
    if model.languages and has_letter.any():
        lengths = np.diff(words.bounds)
        likelihoods = _word_likelihoods(model, words.vocabulary).take(words.ids, axis=1)
        batch = _LikelihoodBatch(likelihoods, lengths).only(has_letter)
        shares[:, has_letter] = selected_shares = _select_languages(batch, penalty)
        predictions[has_letter] = selected_shares.argmax(axis=0)
        scores[has_letter] = selected_shares.max(axis=0) * _main_language_confidence(
            batch, selected_shares
        )
    rows, lang_ids = np.nonzero(shares.T)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    mixtures = pa.MapArray.from_arrays(
        offsets, pa.array(labels[lang_ids], pa.string()), shares[lang_ids, rows]
    )
    return [labels[predictions], np.clip(scores, 0, 1), mixtures]


def _word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return a (language, word) likelihood matrix, scaled relative to each word's most likely language."""
    log_probs = np.zeros((len(model.languages), len(vocabulary)))
    bucket_sizes = np.diff(model.bounds)
    for word_ids, buckets in _iter_ngram_buckets(vocabulary):
        buckets %= len(bucket_sizes)
        cells = concat_ranges(model.bounds[buckets], bucket_sizes[buckets])
        flat_indices = np.repeat(word_ids, bucket_sizes[buckets]) + model.columns[
            cells
        ] * np.int64(len(vocabulary))
        log_probs += np.bincount(
            flat_indices, model.gains[cells], log_probs.size
        ).reshape(log_probs.shape)
    # Average over the n-gram orders, since they all cover the same characters.
    return np.exp(
        np.maximum(
            (log_probs - log_probs.max(axis=0)) / MAX_NGRAM_ORDER, -MAX_WORD_EVIDENCE
        )
    ).astype(np.float32)


@dataclass(frozen=True)
class _LikelihoodBatch:
    """Per-language word likelihoods for a batch of documents, with each document's word count."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def only(self, mask: np.ndarray) -> _LikelihoodBatch:
        if mask.all():
            return self
        word_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][mask], self.lengths[mask]
        )
        return _LikelihoodBatch(
            self.likelihoods.take(word_indices, axis=1), self.lengths[mask]
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.lengths, axis=1
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            word_values, lengths_to_offsets(self.lengths)[:-1], axis=-1
        ).astype(float)


def _estimate_shares(batch: _LikelihoodBatch, initial_shares: np.ndarray) -> np.ndarray:
    """Estimate language shares by EM. A share initialised to 0 stays 0, and convergence is checked per document."""
    shares = initial_shares / initial_shares.sum(axis=0)
    active_docs = np.arange(shares.shape[1])
    for _ in range(MAX_ITERATIONS):
        joint = batch.joint(shares[:, active_docs])
        expected_counts = batch.total(joint / joint.sum(axis=0))
        updated = expected_counts / expected_counts.sum(axis=0)
        not_converged = np.abs(updated - shares[:, active_docs]).max(axis=0) > TOLERANCE
        shares[:, active_docs] = updated
        if not not_converged.any():
            break
        active_docs = active_docs[not_converged]
        batch = batch.only(not_converged)
    return shares


def _select_languages(batch: _LikelihoodBatch, penalty: float) -> np.ndarray:
    """Greedily add languages by descending unconstrained share while the penalised log-likelihood improves."""
    unconstrained = _estimate_shares(
        batch, np.ones((len(batch.likelihoods), len(batch.lengths)))
    )
    ranks = np.argsort(np.argsort(-unconstrained, axis=0, kind="stable"), axis=0)
    shares = np.zeros_like(unconstrained)
    best_scores = np.full(len(batch.lengths), -np.inf)
    active_docs = np.arange(len(best_scores))
    for k in range(1, len(unconstrained) + 1):
        trial_shares = _estimate_shares(
            batch, np.where(ranks < k, unconstrained, 0)[:, active_docs]
        )
        scores = batch.total(
            np.log(batch.joint(trial_shares).sum(axis=0))
        ) - k * penalty * np.log1p(batch.lengths)
        improved = scores > best_scores[active_docs]
        if not improved.any():
            break
        active_docs = active_docs[improved]
        batch = batch.only(improved)
        shares[:, active_docs], best_scores[active_docs] = (
            trial_shares[:, improved],
            scores[improved],
        )
    return shares


def _main_language_confidence(
    batch: _LikelihoodBatch, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior of the main language against the unselected ones, over the words attributed to it."""
    joint = batch.joint(shares)
    main_lang = shares.argmax(axis=0)
    word_weights = np.take_along_axis(
        joint, np.repeat(main_lang, batch.lengths)[None], axis=0
    ) / joint.sum(axis=0)
    log_likelihoods = batch.total(word_weights * np.log(batch.likelihoods))
    odds = np.exp(
        np.minimum(
            log_likelihoods
            - np.take_along_axis(log_likelihoods, main_lang[None], axis=0),
            50,
        )
    )
    return 1 / (1 + (odds * (shares == 0)).sum(axis=0))
