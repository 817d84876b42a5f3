"""Gradient-boosted decision trees for two classes, in NumPy, on features cut into few levels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 16


@dataclass
class Trees:
    """Complete trees of equal depth: for each inner node a feature and the highest value that goes left."""

    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, border, leaf in zip(self.features, self.borders, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
            out += leaf[node - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> Trees:
    """Boost the log loss: every tree fits the gradient, with the best split of each node from level histograms."""
    varied = np.flatnonzero(np.ptp(x, axis=0) > 0)
    x = x[:, varied]
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, LEVELS + 1)[1:-1])) for column in x.T]
    levels = np.stack([np.searchsorted(b, column, side="left") for b, column in zip(borders, x.T, strict=True)], axis=1)
    width = x.shape[1] * LEVELS
    cells = levels + np.arange(x.shape[1]) * LEVELS
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds, inner = np.full(len(y), start), 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.zeros((trees, inner)), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        grad, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width + cells).ravel()
            g, h = (np.bincount(at, np.repeat(v, x.shape[1]), count * width).reshape(count, -1, LEVELS).cumsum(axis=2)
                    for v in (grad, curve))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = (g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge)).reshape(count, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // LEVELS, best % LEVELS
            out.features[t, first : first + count] = feature
            out.borders[t, first : first + count] = [
                borders[f][c] if c < len(borders[f]) else np.inf for f, c in zip(feature, cut, strict=True)]
            node = 2 * node + 1 + (levels[np.arange(len(y)), feature[node - first]] > cut[node - first])
        leaf = node - inner
        value = np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        out.leaves[t] = rate * value
        odds += out.leaves[t][leaf]
    out.features = varied[out.features]
    return out
