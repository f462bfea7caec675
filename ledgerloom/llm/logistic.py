"""Logistic regression with soft labels on a bounded sample of sparse rows."""

from typing import NamedTuple

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.1


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of each of the `width` columns."""
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows,
    width: int,
    targets: np.ndarray,
    l1: float = 0.05,
    l2: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing L1/L2-regularized cross-entropy.

    Uses projected Adam (Kingma and Ba, 2015), whose adaptive step sizes suit both rare and common
    features. The bias stays finite for empty or single-class input.
    """
    base_rate = (targets.sum() + 0.1) / (len(targets) + 1)
    parameters = np.append(np.zeros(width), np.log(base_rate / (1 - base_rate)))
    first_moment = np.zeros(width + 1)
    second_moment = np.zeros(width + 1)
    for step in range(1, _STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        errors = sigmoid(features.dot(weights) + bias) - targets
        weight_gradient = features.column_sums(errors, width) + l1 + l2 * weights
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
