"""Logistic regression in numpy, for classifiers fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """A matrix kept as the places and values of what isn't zero, a row at a time; ``self[rows]`` is an ordinary matrix."""

    def __init__(self, places: list[bytes], values: list[bytes], width: int):
        """``places`` as 16-bit integers and ``values`` as 16-bit floats."""
        self.places, self.values, self.shape = places, values, (len(places), width)

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), self.shape[1]), np.float32)
        for row, i in zip(out, rows.tolist()):
            row[np.frombuffer(self.places[i], np.uint16)] = np.frombuffer(self.values[i], np.float16)
        return out


def fit(x: np.ndarray | SparseRows, y: np.ndarray, penalty: float = 1e-4, epochs: int = 30, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(features, outputs)`` and offsets of one binary classifier for each column of ``y`` (0 or 1).

    Minimises the mean logistic loss plus ``penalty`` times the squared
    weights, by Adam over shuffled mini-batches with a falling step.
    """
    rng, size = np.random.default_rng(seed), 256
    steps = max(1, epochs * -(-len(x) // size))
    weights = np.zeros((x.shape[1] + 1, y.shape[1]), np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    order, at = rng.permutation(len(x)), 0
    for step in range(1, steps + 1):
        if at >= len(order):
            order, at = rng.permutation(len(x)), 0
        rows, at = order[at : at + size], at + size
        some = x[rows]
        error = (probability(some @ weights[:-1] + weights[-1]) - y[rows]) / np.float32(len(rows))
        slope = np.vstack([some.T @ error + 2 * penalty * weights[:-1], error.sum(axis=0)])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        scale = 0.05 * (1 - (step - 1) / steps)
        weights -= scale * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], weights[-1]


def probability(odds: np.ndarray) -> np.ndarray:
    """The logistic function of log odds."""
    return 0.5 * (1 + np.tanh(0.5 * odds))
