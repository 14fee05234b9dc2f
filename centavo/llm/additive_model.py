"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log-odds are the sum of an intercept and one lookup table entry per binned feature and per selected feature
pair. Each table is a sum of shallow trees and can be inspected or plotted independently. Training uses cyclic gradient
boosting with a low learning rate to spread effects across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from centavo.llm.arrays import sigmoid

# L2 regularisation added to each leaf's Hessian, which shrinks leaves with little support.
_DAMPING = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features. ``edges`` holds each feature's interior bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    bins: int = 64,
    pairs: int = 6,
    rounds: int = 80,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit main effects to 0/1 labels, then the top ``pairs`` interactions ranked by gain on the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)

    def init_terms(degree: int, n_bins: int) -> list[Term]:
        edges = [_quantile_edges(column, n_bins) for column in samples.T]
        return [
            Term(
                features,
                tuple(edges[f] for f in features),
                np.zeros([len(edges[f]) + 1 for f in features]),
            )
            for features in combinations(range(samples.shape[1]), degree)
        ]

    def build_histograms(term: Term, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        probabilities = sigmoid(logits)
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        return tuple(
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        )

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for _ in range(rounds):
            for term, cells in term_cells:
                update = (
                    learning_rate * _fit_shallow_tree(*build_histograms(term, cells))[1]
                )
                term.table[...] += update
                logits[:] += update.ravel()[cells]
        return terms

    main_effects = boost(init_terms(1, bins))
    ranked_pairs = sorted(
        init_terms(2, bins // 4),
        key=lambda term: -_fit_shallow_tree(
            *build_histograms(term, term.cells(samples))
        )[0],
    )
    return AdditiveModel(intercept, (*main_effects, *boost(ranked_pairs[:pairs])))


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    lower = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(bins) / bins, method="lower")
        )
    )
    lower = lower[lower < len(distinct) - 1]
    return (distinct[lower] + distinct[lower + 1]) / 2


def _fit_shallow_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best shallow tree to gradient and Hessian histograms, and return its gain and per-cell Newton steps.

    A main effect uses a single split. An interaction splits on one feature, then splits each child on the other.
    """
    if grad.ndim == 1:
        gains, steps = _find_best_splits(grad[None], hess[None])
        return gains[0], steps[0]
    rows_first, (gain, steps) = _split_rows_first(grad, hess), _split_rows_first(
        grad.T, hess.T
    )
    return rows_first if rows_first[0] >= gain else (gain, steps.T)


def _split_rows_first(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    top_grad = grad.cumsum(axis=0)
    top_hess = hess.cumsum(axis=0)
    top_gains, top_steps = _find_best_splits(top_grad, top_hess)
    bottom_gains, bottom_steps = _find_best_splits(
        top_grad[-1] - top_grad, top_hess[-1] - top_hess
    )
    split = np.argmax(top_gains + bottom_gains)
    is_top = np.arange(len(grad))[:, None] <= split
    return top_gains[split] + bottom_gains[split], np.where(
        is_top, top_steps[split], bottom_steps[split]
    )


def _find_best_splits(
    grad: np.ndarray, hess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and per-bin Newton steps of the best split in each histogram row."""
    left_grad = grad.cumsum(axis=1)
    left_hess = hess.cumsum(axis=1)
    right_grad = left_grad[:, -1:] - left_grad
    right_hess = left_hess[:, -1:] - left_hess
    left = left_grad / (left_hess + _DAMPING)
    right = right_grad / (right_hess + _DAMPING)
    gains = left * left_grad + right * right_grad
    splits = gains.argmax(axis=1, keepdims=True)
    is_left = np.arange(grad.shape[1]) <= splits
    return gains.max(axis=1), np.where(
        is_left,
        np.take_along_axis(left, splits, 1),
        np.take_along_axis(right, splits, 1),
    )
