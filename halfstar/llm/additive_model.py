"""A generalised additive classifier with pairwise interactions, based on Lou, Caruana, Gehrke and Hooker (2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

N_BINS = 32
N_CYCLES = 60
N_PAIRS = 8
TREE_DEPTH = 2
LEARNING_RATE = 0.1
# L2 regularization added to each leaf's Hessian sum. Shrinks leaves with few examples toward zero.
LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """Lookup table of log-odds contributions, indexed by the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(tuple(bins[list(self.features)]), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Interpretable lookup-table model. ``edges`` holds each feature's upper bin edges, excluding the last bin."""

    edges: Sequence[np.ndarray]
    intercept: float
    terms: Sequence[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(bins))
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = N_PAIRS,
    n_cycles: int = N_CYCLES,
) -> AdditiveModel:
    """Fit main effects by boosting, then the ``n_pairs`` pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel([np.empty(0)] * features.shape[1], 0.0, [])
    edges = [
        np.unique(np.quantile(column, np.arange(1, N_BINS) / N_BINS))
        for column in features.T
    ]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def init_terms(order: int) -> list[Term]:
        feature_sets = combinations(range(len(edges)), order)
        return [
            Term(indices, np.zeros([len(edges[index]) + 1 for index in indices]))
            for indices in feature_sets
        ]

    main_effects = init_terms(1)
    _run_cyclic_boosting(main_effects, bins, labels, log_odds, n_cycles)

    def interaction_gain(term: Term) -> float:
        return _find_best_pair_split(
            *_histograms(term, term.cells(bins), labels, log_odds)
        )[0]

    interactions = sorted(init_terms(2), key=interaction_gain, reverse=True)[:n_pairs]
    _run_cyclic_boosting(interactions, bins, labels, log_odds, n_cycles)
    return AdditiveModel(edges, intercept, main_effects + interactions)


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T, strict=True)
        ]
    )


def _run_cyclic_boosting(
    terms: Sequence[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
) -> None:
    """Fit one shallow tree per term, round-robin, to spread effects across correlated features. Updates in place."""
    cells_by_term = [term.cells(bins) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            residuals, hessians = _histograms(term, cells, labels, log_odds)
            if len(term.features) == 1:
                tree = _grow_tree(residuals, hessians, TREE_DEPTH)
            else:
                _, tree = _find_best_pair_split(residuals, hessians)
            term.table[...] += LEARNING_RATE * tree
            log_odds += LEARNING_RATE * tree.take(cells)


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and Hessians of the logistic loss for each cell of the term's table."""
    predicted = logistic(log_odds)
    weights = (labels - predicted, predicted * (1 - predicted))
    return [
        np.bincount(cells, weight, term.table.size).reshape(term.table.shape)
        for weight in weights
    ]


def _grow_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return the leaf value for each bin."""
    if depth == 0 or len(residuals) == 1:
        return np.full(
            len(residuals), residuals.sum() / (hessians.sum() + LEAF_PENALTY)
        )
    gains = (
        _split_sums(residuals, 0) ** 2 / (_split_sums(hessians, 0) + LEAF_PENALTY)
    ).sum(axis=0)
    split = gains.argmax() + 1
    return np.concatenate(
        [
            _grow_tree(residuals[side], hessians[side], depth - 1)
            for side in np.s_[:split, split:]
        ]
    )


def _find_best_pair_split(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree with one split on each of two features."""
    residual_sums, hessian_sums = (
        _split_sums(_split_sums(histogram, -1), -2)
        for histogram in (residuals, hessians)
    )
    leaf_values = residual_sums / (hessian_sums + LEAF_PENALTY)
    gains = (residual_sums * leaf_values).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(residuals.shape)
    return (
        gains[row, column],
        leaf_values[
            (rows > row).astype(int), (columns > column).astype(int), row, column
        ],
    )


def _split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums for every split point along an axis, stacked on a new leading axis."""
    left_sums = np.delete(histogram.cumsum(axis), -1, axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])
