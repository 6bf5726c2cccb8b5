"""Toxicity scoring based on the clauses matched by :mod:`halfstar.llm.grammar`.

Each match contributes its grammar weight times the severity of its abusive term. Training on labelled examples extends
the built-in lexicon with words and stems in any language, and fits the term severities and the grammar's cue weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.additive_model import logistic
from halfstar.llm.batches import (
    BYTES_PER_CHUNK,
    lengths_to_offsets,
    split_by_size,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    iter_with_memory_release,
    value_lengths,
    run_start_mask,
    with_arrow_columns,
)
from halfstar.llm.characters import (
    DIGIT,
    PUNCTUATION,
    SPACE,
    CODE_POINT_ENCODING,
    Characters,
    Tokens,
)
from halfstar.llm.grammar import (
    ABUSIVE,
    ADVERB_ENDINGS,
    COMPLEMENTS,
    DEFAULT_CUE_WEIGHTS,
    END,
    EPITHET,
    FILLER,
    INSULT,
    KIN,
    QUOTE,
    TARGET,
    WORD,
    WORD_LISTS,
    Cue,
    Transducer,
    clause_grammar,
)
from halfstar.llm.rows import (
    sample_labelled_rows,
    sanitize_text,
    materialize_and_cleanup,
)

MAX_EXAMPLES = 50_000

# A stem is a word prefix. It is written with a trailing wildcard and matches every word with that prefix.
STEM_LENGTHS = (4, 5, 6)
STEM_SUFFIX = "*"
# Thresholds for candidate terms: the number of toxic examples, and the ratio of toxic to clean document frequency.
MIN_TOXIC_EXAMPLES = 2
MIN_ENRICHMENT = 5.0

# In the untrained model, one targeted insult or two untargeted insults make a text toxic.
DEFAULT_SEVERITY = 2.0
DEFAULT_INTERCEPT = -3.5
# L2 penalty on deviations from these defaults, and L1 penalty on the severity of learned terms.
RIDGE, LASSO = 0.1, 0.3
# L2 penalty on the log cue weights. They apply to all terms, so changing them should require more evidence.
CUE_L2_PENALTY = 10.0
N_STEPS = 600

SYMBOL_BY_WORD = {"\n": END} | {
    word: symbol for symbol, words in WORD_LISTS.items() for word in words.split()
}
BUILT_IN_TERMS = [word for word, symbol in SYMBOL_BY_WORD.items() if symbol in ABUSIVE]
# Indicator matrix with one row per cue bitmask and one column per cue.
HAS_CUE = np.array(
    [[cue in Cue(bitmask) for cue in Cue] for bitmask in range(1 << len(Cue))]
)
CUE_NAMES = [cue.name for cue in Cue]
# Directional quotation marks, which open or close a quote even when surrounded by spaces.
OPENING_MARKS, CLOSING_MARKS = "«“„", "»”"

SCORE_SCHEMA = "score double, predicted int, clauses array<struct<start: bigint, end: bigint, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log-odds are the intercept plus a text's match weights, minus a length penalty."""

    severities: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(BUILT_IN_TERMS, DEFAULT_SEVERITY)
    )
    intercept: float = DEFAULT_INTERCEPT
    length_allowance: float = 0.0
    cue_weights: Mapping[str, float] = field(
        default_factory=lambda: dict(DEFAULT_CUE_WEIGHTS)
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, deduplicated by text.

    All words and stems enriched in toxic examples are candidate insults. A sparse logistic regression on the grammar
    matches then drops the candidates that merely co-occur with abuse, and fits the cue weights. Returns the built-in
    model unless both classes are present.

    :param labels: ``doc_id`` and ``label``, 1 for toxic and 0 for clean. See :func:`sample_labelled_rows` for edge cases.
    """
    sample = sample_labelled_rows(docs.select("doc_id", "text"), labels, max_examples)
    examples = sample.groupBy(sanitize_text().alias("text")).agg(
        F.max(F.col("label") == 1).alias("is_toxic")
    )
    examples = materialize_and_cleanup(examples, "toxicity-examples")
    n_toxic, n_clean = examples.selectExpr(
        "count_if(is_toxic)", "count_if(NOT is_toxic)"
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()

    terms = BUILT_IN_TERMS + _find_enriched_terms(examples, n_toxic, n_clean)
    featurize = partial(_count_matches, clause_grammar(), terms)
    schema = "length double, kinds array<int>, counts array<int>"
    features = with_arrow_columns(
        examples, featurize, [F.col("text")], schema
    ).withColumn("text", F.xxhash64("text"))
    return _fit_severities(features.toArrow().sort_by("text"), terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the ``text`` of each row, overwriting any existing output columns.

    Adds ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``clauses``: the zero-based character
    span and weight of each sentence with a match. Null or empty text has no matches and is scored by the intercept
    alone. Long texts are not truncated. Duplicate rows are preserved, and empty input produces empty output.
    """
    return with_arrow_columns(
        docs,
        partial(_score_batch, clause_grammar(), model),
        [sanitize_text()],
        SCORE_SCHEMA,
    )


@dataclass(frozen=True)
class _Matches:
    """Parallel arrays with one entry per (match, term) pair: text index, term index, cue bitmask and sentence span."""

    owners: np.ndarray
    terms: np.ndarray
    cues: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[Characters, Tokens]:
    """Split texts into lowercase words (keeping inner apostrophes), punctuation marks and line breaks."""
    chars = Characters.of(pc.replace_substring(pc.utf8_lower(texts), "’", "'"))
    in_word = chars.kinds <= DIGIT
    in_word[1:-1] |= (chars.codes[1:-1] == ord("'")) & in_word[:-2] & in_word[2:]
    return chars, chars.tokens(
        in_word, (chars.kinds == PUNCTUATION) | (chars.codes == ord("\n"))
    )


def _iter_term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary itself, then its stems at each stem length (null where a word is too short)."""
    yield vocabulary
    suffix, separator = (
        pa.scalar(text.encode(CODE_POINT_ENCODING), vocabulary.type)
        for text in (STEM_SUFFIX, "")
    )
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(vocabulary, 0, 4 * length), suffix, separator
        )
        yield pc.if_else(pa.array(value_lengths(vocabulary) >= 4 * length), stems, None)


def _lookup_term_indices(terms: Sequence[str], values: pa.Array) -> np.ndarray:
    """Return the index of each value in ``terms``, or -1 if it is not found."""
    encoded_terms = pa.array(
        [term.encode(CODE_POINT_ENCODING) for term in terms], values.type
    )
    return pc.index_in(values, encoded_terms).fill_null(-1).to_numpy()


def _assign_symbols(
    texts: pa.Array, chars: Characters, tokens: Tokens, is_term: np.ndarray
) -> np.ndarray:
    """Map each token to a grammar symbol. Mid-sentence line breaks and unpaired quotation marks become fillers."""
    vocab_symbols = np.array([*SYMBOL_BY_WORD.values(), WORD], np.uint8)[
        _lookup_term_indices(SYMBOL_BY_WORD, tokens.vocabulary)
    ]
    vocab_symbols[(vocab_symbols == WORD) & is_term] = INSULT
    for ending in ADVERB_ENDINGS:
        vocab_symbols[
            (vocab_symbols == WORD)
            & np.asarray(
                pc.ends_with(tokens.vocabulary, ending.encode(CODE_POINT_ENCODING))
            )
        ] = FILLER
    symbols = vocab_symbols[tokens.ids]
    first_codes = chars.codes[tokens.starts]

    # A single line break ends a sentence only if the previous token can end one and the next doesn't start lowercase.
    line_breaks = np.flatnonzero(first_codes[:-1] == ord("\n"))
    ends_paragraph = (first_codes[line_breaks + 1] == ord("\n")) | np.isin(
        line_breaks + 1, tokens.bounds
    )
    original_text = "\n".join([*texts.to_pylist(), ""])
    is_continuation = np.array(
        [
            original_text[start].islower()
            for start in tokens.starts[line_breaks + 1].tolist()
        ],
        dtype=bool,
    )
    is_continuation |= ~np.isin(
        symbols[line_breaks - 1],
        [WORD, TARGET, KIN, INSULT, EPITHET, QUOTE, *COMPLEMENTS],
    )
    symbols[
        line_breaks[
            is_continuation & ~ends_paragraph & (symbols[line_breaks - 1] != END)
        ]
    ] = FILLER

    quotes = np.flatnonzero(symbols == QUOTE)
    pair_starts = _find_paired_quotes(
        chars,
        tokens.starts[quotes],
        np.searchsorted(line_breaks[ends_paragraph], quotes),
    )
    symbols[np.delete(quotes, np.append(pair_starts, pair_starts + 1))] = FILLER
    return symbols


def _find_paired_quotes(
    chars: Characters, positions: np.ndarray, paragraph_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of opening quotation marks that are closed by the next mark in the same paragraph."""
    # Character kinds are ordered from letters to spaces, and a mark attaches to its more word-like neighbour.
    kind_before, kind_after = (
        np.clip(chars.kinds[positions + offset], DIGIT, SPACE) for offset in (-1, 1)
    )
    is_left, is_right = (
        np.isin(chars.codes[positions], [*map(ord, marks)])
        for marks in (OPENING_MARKS, CLOSING_MARKS)
    )
    is_opening = np.where(
        kind_before == kind_after,
        is_left,
        (kind_before > kind_after) & ~(is_right & (kind_after > DIGIT)),
    )
    is_closing = ~is_opening & (is_right | (kind_before < SPACE))
    return np.flatnonzero(
        is_opening[:-1] & is_closing[1:] & (np.diff(paragraph_ids) == 0)
    )


def _find_matches(
    grammar: Transducer, terms: Sequence[str], texts: pa.Array
) -> tuple[_Matches, np.ndarray]:
    """Return the grammar matches and each text's log-scaled length. Sentences without an abusive word can't match."""
    chars, tokens = _tokenize(texts)
    vocab_term_ids = np.column_stack(
        [
            _lookup_term_indices(terms, form)
            for form in _iter_term_forms(tokens.vocabulary)
        ]
    )
    symbols = _assign_symbols(texts, chars, tokens, (vocab_term_ids >= 0).any(axis=1))

    sentence_bounds = np.append(0, np.flatnonzero(symbols == END) + 1)
    candidates = np.unique(
        np.searchsorted(
            sentence_bounds, np.flatnonzero(np.isin(symbols, ABUSIVE)), side="right"
        )
        - 1
    )
    first_tokens = sentence_bounds[candidates]
    lengths = np.diff(sentence_bounds)[candidates]
    # If a sentence starts inside a quotation, prepend that quotation's opening mark.
    quotes = np.flatnonzero(symbols == QUOTE)
    n_prior_quotes = np.searchsorted(quotes, first_tokens)
    quoted = np.flatnonzero(n_prior_quotes % 2)
    input_tokens = np.insert(
        concat_ranges(first_tokens, lengths),
        lengths_to_offsets(lengths)[quoted],
        quotes[n_prior_quotes[quoted] - 1],
    )
    raw_matches = np.fromiter(
        grammar.matches(symbols[input_tokens].tolist()),
        [("position", np.int64), ("cues", np.int64)],
    )

    matched_tokens = input_tokens[raw_matches["position"]]
    match_ids, form_ids = np.nonzero(vocab_term_ids[tokens.ids[matched_tokens]] >= 0)
    matched_tokens = matched_tokens[match_ids]
    text_ids, sentence_ids = (
        np.searchsorted(bounds, matched_tokens, "right") - 1
        for bounds in (tokens.bounds, sentence_bounds)
    )
    starts = tokens.starts[sentence_bounds[sentence_ids]] - chars.bounds[text_ids]
    ends = tokens.starts[sentence_bounds[sentence_ids + 1] - 1] - chars.bounds[text_ids]
    matches = _Matches(
        text_ids,
        vocab_term_ids[tokens.ids[matched_tokens], form_ids],
        raw_matches["cues"][match_ids],
        starts,
        ends,
    )
    return matches, np.log1p((np.diff(tokens.bounds) - 1) / 100)


def _score_batch(
    grammar: Transducer, model: ToxicityModel, texts: pa.Array
) -> list[Sequence]:
    matches, lengths = _find_matches(grammar, list(model.severities), texts)
    cue_factors = np.where(
        HAS_CUE, [model.cue_weights[name] for name in CUE_NAMES], 1.0
    ).prod(axis=1)
    weights = (
        cue_factors[matches.cues]
        * np.array(list(model.severities.values()))[matches.terms]
    )
    total_weights = np.bincount(matches.owners, weights, len(texts))
    scores = logistic(
        model.intercept + total_weights - model.length_allowance * lengths
    )

    first_matches = np.flatnonzero(
        run_start_mask(matches.owners) | run_start_mask(matches.starts)
    )
    fields = [
        matches.starts[first_matches],
        matches.ends[first_matches],
        np.add.reduceat(weights, first_matches),
    ]
    clauses = pa.StructArray.from_arrays(fields, ["start", "end", "weight"])
    offsets = np.searchsorted(matches.owners[first_matches], np.arange(len(texts) + 1))
    return [scores, (scores >= 0.5).astype(np.int32), list_array(clauses, offsets)]


def _find_enriched_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    counts = examples.mapInArrow(
        _count_terms, "term binary, toxic bigint, clean bigint"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    enrichment = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    enriched = counts.filter(
        (F.col("toxic") >= MIN_TOXIC_EXAMPLES) & (enrichment >= MIN_ENRICHMENT)
    )
    terms = sorted(
        term.decode(CODE_POINT_ENCODING)
        for term in enriched.select("term").toArrow()["term"].to_pylist()
    )
    # Exclude stems of built-in insults, which would only spread their severity to harmless words.
    excluded = {
        *SYMBOL_BY_WORD,
        *(
            word[:length] + STEM_SUFFIX
            for word in BUILT_IN_TERMS
            for length in STEM_LENGTHS
        ),
    }
    return [term for term in terms if term not in excluded]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each word and stem."""
    for batch in iter_with_memory_release(batches):
        for start, stop in split_by_size(
            value_lengths(batch["text"]), 2 * BYTES_PER_CHUNK
        ):
            chars, tokens = _tokenize(batch["text"][start:stop])
            is_toxic = batch["is_toxic"][start:stop].to_numpy(zero_copy_only=False)
            for form in _iter_term_forms(tokens.vocabulary):
                encoded = form.dictionary_encode()
                term_ids, n_terms = encoded.indices.fill_null(-1).to_numpy()[
                    tokens.ids
                ], len(encoded.dictionary)
                pair_keys = np.sort(
                    (tokens.owners * n_terms + term_ids)[
                        (term_ids >= 0) & (chars.kinds[tokens.starts] <= DIGIT)
                    ]
                )
                text_ids, term_ids = np.divmod(
                    pair_keys[run_start_mask(pair_keys)], n_terms
                )
                toxic, clean = (
                    np.bincount(
                        term_ids[is_toxic[text_ids] == label], minlength=n_terms
                    )
                    for label in (True, False)
                )
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary.cast(pa.binary()),
                        "toxic": toxic,
                        "clean": clean,
                    }
                )


def _count_matches(
    grammar: Transducer, terms: Sequence[str], texts: pa.Array
) -> list[Sequence]:
    """Return each text's log-scaled length and sparse feature counts, where a feature is a (term, cue bitmask) pair."""
    (matches, lengths), n_features = _find_matches(grammar, terms, texts), len(
        terms
    ) * len(HAS_CUE)
    feature_ids = matches.terms * len(HAS_CUE) + matches.cues
    pair_keys, counts = np.unique(
        matches.owners * n_features + feature_ids, return_counts=True
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) * n_features)
    return [
        lengths,
        list_array(pair_keys % n_features, offsets),
        list_array(counts, offsets),
    ]


def _fit_severities(examples: pa.Table, terms: Sequence[str]) -> ToxicityModel:
    """Fit a regularised logistic regression with projected Rprop (sign-based updates with adaptive step sizes)."""
    labels = examples["is_toxic"].to_numpy()
    lengths = examples["length"].to_numpy()
    row_ids = offsets_to_segment_ids(
        lengths_to_offsets(value_lengths(examples["kinds"]))
    )
    feature_ids, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("kinds", "counts")
    )
    term_ids, cue_masks = np.divmod(feature_ids.astype(np.int64), len(HAS_CUE))

    # The parameter vector holds the severities and the length allowance (both constrained to be non-negative),
    # followed by the intercept and the log cue weights.
    n_terms = len(terms)
    log_weights = np.log([DEFAULT_CUE_WEIGHTS[name] for name in CUE_NAMES])
    is_built_in = np.arange(n_terms) < len(BUILT_IN_TERMS)
    defaults = np.concatenate(
        [DEFAULT_SEVERITY * is_built_in, [0.0, DEFAULT_INTERCEPT], log_weights]
    )
    l2_penalties = np.where(
        np.arange(len(defaults)) < n_terms + 2, RIDGE, CUE_L2_PENALTY
    )
    parameters = defaults.copy()
    step_sizes = np.full(len(defaults), 0.05)
    directions = np.zeros(len(defaults))
    severities, allowance, intercept, log_weights = np.split(
        parameters, [n_terms, n_terms + 1, n_terms + 2]
    )
    for _ in range(N_STEPS):
        weights = counts * np.exp(HAS_CUE @ log_weights)[cue_masks]
        match_severities = severities[term_ids]
        total_weights = np.bincount(row_ids, weights * match_severities, len(labels))
        errors = logistic(intercept + total_weights - allowance * lengths) - labels
        match_grads = weights * errors[row_ids]
        term_grads = np.bincount(term_ids, match_grads, n_terms)
        cue_grads = np.bincount(cue_masks, match_grads * match_severities, len(HAS_CUE))
        gradient = np.concatenate(
            [term_grads, [-(errors * lengths).sum(), errors.sum()], cue_grads @ HAS_CUE]
        )
        gradient += l2_penalties * (parameters - defaults) + LASSO * (defaults == 0)
        sign_agreement = np.sign(gradient) * directions
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.25,
        )
        directions = np.where(sign_agreement < 0, 0, np.sign(gradient))
        parameters -= step_sizes * directions
        parameters[: n_terms + 1] = np.maximum(parameters[: n_terms + 1], 0)
    nonzero_severities = {
        term: severity
        for term, severity in zip(terms, severities.tolist())
        if severity > 0
    }
    return ToxicityModel(
        nonzero_severities,
        intercept.item(),
        allowance.item(),
        dict(zip(CUE_NAMES, np.exp(log_weights).tolist())),
    )
