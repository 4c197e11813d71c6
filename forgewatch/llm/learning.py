"""What the trained filters share: held-out documents, and logistic regression over sparse rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """True for the documents, one of ``parts`` by checksum of doc_id, that teach nothing; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(parts)) == part, F.lit(False))


@dataclass
class SparseRows:
    """Values of some features for each of ``n`` rows."""

    n: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, features: Sequence[Sequence[int]], values: Sequence[Sequence[float]] | None = None) -> SparseRows:
        row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        flat = np.array([x for f in features for x in f], np.int64)
        return cls(len(features), row, flat, np.ones(len(flat)) if values is None else np.array(
            [x for v in values for x in v], float))

    def minus(self, other: SparseRows) -> SparseRows:
        return SparseRows(self.n, np.append(self.row, other.row), np.append(self.feature, other.feature),
                          np.append(self.value, -other.value))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], self.n)

    def back(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.feature, self.value * errors[self.row], n_features)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: SparseRows, labels: np.ndarray, n_features: int, unlike: SparseRows | None = None,
                 unlike_penalty: float = 0.0, penalty: float = 1e-4, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept; ``unlike`` holds differences between rows that should score the same."""
    theta, speed, size = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, rounds + 1):
        errors = (sigmoid(rows.dot(theta[:-1]) + theta[-1]) - labels) / max(1, rows.n)
        slope = np.append(rows.back(errors, n_features) + penalty * theta[:-1], errors.sum())
        if unlike is not None:
            slope[:-1] += unlike_penalty * 2 / max(1, unlike.n) * unlike.back(unlike.dot(theta[:-1]), n_features)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])
