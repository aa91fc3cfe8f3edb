"""Gradient-boosted decision trees for two classes, over binned numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Depth-limited trees fitted to the logistic loss with second-order steps."""

    def __init__(self, n_trees: int = 30, depth: int = 4, rate: float = 0.4, bins: int = 16, shrink: float = 1.0):
        self.n_trees, self.depth, self.rate, self.bins, self.shrink = n_trees, depth, rate, bins, shrink

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x[:, f], quantiles)) for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(self.edges)], axis=1)
        self.splits = np.arange(self.bins) < np.array([[len(e)] for e in self.edges])
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        raw = np.full(len(y), self.start)
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-raw))
            raw += self._grow(binned, p - y, p * (1 - p))
        return self

    def _grow(self, binned: np.ndarray, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        """Add one tree, level by level; returns its output for the training rows."""
        n_inner = 2 ** self.depth - 1
        feature, limit = np.zeros(n_inner, dtype=np.int64), np.full(n_inner, np.inf)
        node, rows = np.zeros(len(grad), dtype=np.int64), np.arange(len(grad))
        n_features = binned.shape[1]
        cell = binned + np.arange(n_features) * self.bins
        grads, hesses = np.repeat(grad, n_features), np.repeat(hess, n_features)
        for level in range(self.depth):
            first, width = 2 ** level - 1, 2 ** level
            shape = (width, n_features, self.bins)
            at = (cell + ((node - first) * n_features * self.bins)[:, None]).ravel()
            g = np.bincount(at, grads, np.prod(shape)).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, hesses, np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + self.shrink) + (all_g - g) ** 2 / (all_h - h + self.shrink) - all_g ** 2 / (all_h + self.shrink)
            gain = np.where(self.splits, gain, 0).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            f, cut = best // self.bins, np.where(split, best % self.bins, self.bins)
            feature[first:first + width] = f
            limit[first:first + width] = [self.edges[i][c] if ok else np.inf for i, c, ok in zip(f, cut, split, strict=True)]
            node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node - first])
        leaf = node - n_inner
        g, h = np.bincount(leaf, grad, n_inner + 1), np.bincount(leaf, hess, n_inner + 1)
        value = -self.rate * g / (h + self.shrink)
        self.trees.append((feature, limit, value))
        return value[leaf]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        raw, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            raw += value[node - len(feature)]
        return raw
