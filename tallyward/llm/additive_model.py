"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. Cyclic boosting adds a
shallow tree to each table in turn. A tree over binned features is itself a lookup table, so scoring cost is
independent of the number of trees, and each table can be inspected to see what the model has learned.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
_L2_PENALTY = 2.0


@dataclass
class AdditiveModel:
    """A fitted model. ``tables`` maps a feature index or index pair to per-bin log-odds; ``edges`` defines the bins."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 40, n_pairs: int = 6
) -> AdditiveModel:
    """Fit the main effects first, then the ``n_pairs`` pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    n_rows, n_features = features.shape
    if not n_rows:
        return AdditiveModel(np.zeros((n_features, _BINS - 1)), 0.0)
    edges = np.quantile(features, np.arange(1, _BINS) / _BINS, axis=0).T
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    )
    bins = model.bins(features)
    log_odds = np.full(n_rows, model.intercept)

    def build_histograms(term: Term) -> np.ndarray:
        """Sum the negative gradient and Hessian of the logistic loss in each cell of a term's table."""
        shape = (_BINS,) if len(term) == 1 else (_PAIR_BINS, _PAIR_BINS)
        cells = _cell_indices(bins, term)
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(cells, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        for term in terms * cycles:
            step = _LEARNING_RATE * fit_tree(build_histograms(term))
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[_cell_indices(bins, term)]

    boost([(feature,) for feature in range(n_features)], _fit_interval_tree)
    pairs = sorted(
        combinations(range(n_features), 2),
        key=lambda pair: -_quadrant_gains(build_histograms(pair)).max(),
    )
    boost(pairs[:n_pairs], _fit_quadrant_tree)
    return model


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = bins[list(term)] // (_BINS // _PAIR_BINS)
    return row * _PAIR_BINS + column


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    """Return the leaf's Newton step, repeated for each of its cells."""
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_PENALTY))


def _fit_interval_tree(sums: np.ndarray, depth: int = _TREE_DEPTH) -> np.ndarray:
    if not depth or sums.shape[1] == 1:
        return _leaf_values(sums)
    cumsum = sums.cumsum(axis=1)
    split = 1 + np.argmax(
        _gain(cumsum[:, :-1]) + _gain(cumsum[:, -1:] - cumsum[:, :-1])
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in (sums[:, :split], sums[:, split:])
        ]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain for every pair of split points, one on each feature."""
    cumsum = sums.cumsum(axis=1).cumsum(axis=2)
    corner = cumsum[:, :-1, :-1]
    rows = cumsum[:, :-1, -1:]
    columns = cumsum[:, -1:, :-1]
    total = cumsum[:, -1:, -1:]
    return (
        _gain(corner)
        + _gain(rows - corner)
        + _gain(columns - corner)
        + _gain(total - rows - columns + corner)
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    gains = _quadrant_gains(sums)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(sums, [row + 1], axis=1)
    return np.block(
        [
            [
                _leaf_values(quadrant)
                for quadrant in np.split(half, [column + 1], axis=2)
            ]
            for half in halves
        ]
    )
