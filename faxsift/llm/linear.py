"""A logistic scorer over sparse features, fitted on a bounded number of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows of (feature, value) pairs, one after the other."""
    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each row's weighted sum (zero for a row without features)."""
        ends = np.r_[0.0, np.cumsum(weights[self.features] * self.values, dtype=np.float64)]
        stops = np.cumsum(self.sizes)
        return ends[stops] - ends[stops - self.sizes]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(rows: SparseRows, target: np.ndarray, weight: np.ndarray, n_features: int,
                 l2: float = 1e-4, steps: int = 200, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias that fit targets between 0 and 1, by full-batch gradient steps (Adam)."""
    weight = weight / max(weight.sum(), 1e-12)
    owner = np.repeat(np.arange(len(rows.sizes)), rows.sizes)
    w = np.zeros(n_features + 1)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = weight * (sigmoid(rows.dot(w[:-1]) + w[-1]) - target)
        gradient = np.r_[np.bincount(rows.features, error[owner] * rows.values, n_features) + l2 * w[:-1], error.sum()]
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient ** 2 - spread)
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])
