"""Logistic regression on a bounded sample of documents with binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STEPS = 80
_PENALTY = 1e-4


@dataclass
class FeatureRows:
    """Feature numbers of documents, those of document k from starts[k] on; none is without features."""

    features: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> FeatureRows:
        sizes = [c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks]
        sizes = np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64)
        features = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
        return cls(np.concatenate([np.zeros(0, np.int32), *features]), np.cumsum(sizes) - sizes)

    def take(self, chosen: np.ndarray) -> FeatureRows:
        sizes = np.diff(np.append(self.starts, len(self.features)))
        return FeatureRows(self.features[np.repeat(chosen, sizes)], np.cumsum(sizes[chosen]) - sizes[chosen])

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Log odds under weights whose last one is the constant."""
        return np.add.reduceat(weights[self.features], self.starts) + weights[-1] if len(self.starts) else np.zeros(0)


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(rows: FeatureRows, labels: np.ndarray, size: int) -> np.ndarray:
    """Weights of ``size`` features and a constant, by accelerated gradient steps.

    Features are first scaled by how unevenly they occur in both classes, which
    keeps the many rare ones from outweighing a few telling ones.
    """
    row = np.repeat(np.arange(len(labels)), np.diff(np.append(rows.starts, len(rows.features))))
    with_one = np.bincount(rows.features, weights=labels[row], minlength=size)
    with_any = np.bincount(rows.features, minlength=size)
    scale = np.log((with_one + 1) / (labels.sum() + 2)) - np.log((with_any - with_one + 1) / ((1 - labels).sum() + 2))
    scale = np.append(scale, 1.0)
    step = 80 / (1 + np.add.reduceat(scale[rows.features] ** 2, rows.starts).mean())
    now = before = np.zeros(size + 1)
    for k in range(1, STEPS + 1):
        ahead = now + (k - 1) / (k + 2) * (now - before)
        off = (probability(rows.odds(ahead * scale)) - labels) / len(labels)
        slope = np.append(np.bincount(rows.features, weights=off[row], minlength=size), off.sum()) * scale
        before, now = now, ahead - step * (slope + _PENALTY * ahead)
    return now * scale


def calibrate(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that combine the columns of ``odds``, and a constant, by Newton steps."""
    inputs = np.column_stack((odds, np.ones(len(odds))))
    weights = np.zeros(inputs.shape[1])
    for _ in range(20):
        p = probability(inputs @ weights)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(labels) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (labels - p) / len(labels) - 1e-3 * weights)
    return weights
