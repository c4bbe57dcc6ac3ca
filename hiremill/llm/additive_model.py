"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. Cyclic
boosting adds a depth-2 tree to each table in turn, using only that table's features. Pairs are
selected by the gain of their best tree on the residuals of the main effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
_PAIR_BINS = 16
_LEARNING_RATE = 0.1
_L2_PENALTY = 5.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class Term:
    """A lookup ``table`` over one or two features, with the bin ``edges`` of each feature."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are an ``intercept`` plus the sum of its ``terms``."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 6,
    num_rounds: int = 60,
) -> AdditiveModel:
    """Fit to 0/1 labels. If a class is missing, predict the smoothed prior (0.5 for no samples)."""
    num_positives = labels.sum()
    model = AdditiveModel(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), []
    )
    if not 0 < num_positives < len(labels):
        return model
    samples, features = np.asfortranarray(samples), range(samples.shape[1])
    log_odds = np.full(len(labels), model.intercept)
    main_effects = [
        _empty_term([feature], [_compute_bin_edges(samples[:, feature], _BINS)])
        for feature in features
    ]
    _boost(main_effects, samples, labels, log_odds, num_rounds)
    pair_edges = [
        _compute_bin_edges(samples[:, feature], _PAIR_BINS) for feature in features
    ]
    candidates = [
        _empty_term([a, b], [pair_edges[a], pair_edges[b]])
        for a, b in combinations(features, 2)
    ]

    def compute_gain(term: Term) -> float:
        gradient, hessian = _compute_gradient_histograms(
            term, term.cells(samples), labels, log_odds
        )
        return (gradient * _fit_shallow_tree(gradient, hessian)).sum()

    interactions = sorted(candidates, key=compute_gain, reverse=True)[:max_interactions]
    _boost(interactions, samples, labels, log_odds, num_rounds)
    model.terms = main_effects + interactions
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place edges midway between values, at quantiles and in the widest gaps to isolate rare values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), num_bins // 2 + 1)[1:-1]
    )
    split_indices = np.union1d(
        quantile_indices,
        np.argsort(np.diff(distinct), kind="stable")[-(num_bins // 2) :],
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _empty_term(features: Sequence[int], edges: list[np.ndarray]) -> Term:
    return Term(
        tuple(features),
        edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for term, cells in term_cells * num_rounds:
        step = _LEARNING_RATE * _fit_shallow_tree(
            *_compute_gradient_histograms(term, cells, labels, log_odds)
        )
        term.table += step
        log_odds += step.take(cells)


def _compute_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negative Hessian per cell of the term's table."""
    probabilities = sigmoid(log_odds)
    table = term.table
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, weights, table.size).reshape(table.shape)
        for weights in derivatives
    ]


def _fit_shallow_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit a tree with at most four leaves and return the Newton step for each cell."""
    if gradient.ndim == 1:
        split, _ = _find_best_splits(gradient, hessian)
        children = slice(None, split), slice(split, None)
        return np.concatenate(
            [_fit_stump(gradient[child], hessian[child]) for child in children]
        )
    trees = _fit_pair_tree(gradient, hessian), _fit_pair_tree(gradient.T, hessian.T).T
    return max(trees, key=lambda steps: (gradient * steps).sum())


def _fit_pair_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits the root on the first feature and each child on the second."""
    left = np.cumsum(gradient, axis=0), np.cumsum(hessian, axis=0)
    right = left[0][-1] - left[0], left[1][-1] - left[1]
    split_bin = int(
        np.argmax(_find_best_splits(*left)[1] + _find_best_splits(*right)[1])
    )
    child_steps = [
        _fit_stump(gradients[split_bin], hessians[split_bin])
        for gradients, hessians in (left, right)
    ]
    return np.repeat(
        child_steps, [split_bin + 1, len(gradient) - split_bin - 1], axis=0
    )


def _find_best_splits(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left bin count and the gain of the best split along the last axis."""
    left_gradient = np.cumsum(gradient, axis=-1)
    left_hessian = np.cumsum(hessian, axis=-1)
    right_gains = (left_gradient[..., -1:] - left_gradient) ** 2 / (
        left_hessian[..., -1:] - left_hessian + _L2_PENALTY
    )
    gains = left_gradient**2 / (left_hessian + _L2_PENALTY) + right_gains
    return gains.argmax(axis=-1) + 1, gains.max(axis=-1)


def _fit_stump(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    steps = np.zeros(len(gradient))
    split = _find_best_splits(gradient, hessian)[0] if len(gradient) else 0
    for leaf in slice(None, split), slice(split, None):
        steps[leaf] = gradient[leaf].sum() / (hessian[leaf].sum() + _L2_PENALTY)
    return steps
