"""Gradient-boosted trees on feature histograms, for a yes-or-no label.

Features are cut into at most ``BINS`` bins. Trees have a fixed depth and grow level by
level: one weighted histogram of the bins per level gives the gain of every split at once.
A fitted model is three flat arrays, so that numpy walks all rows through a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """Nodes in breadth-first order: node i has children 2i+1 (value <= cut) and 2i+2."""

    feature: np.ndarray  # [trees, 2**depth - 1]
    cut: np.ndarray      # [trees, 2**depth - 1]
    leaf: np.ndarray     # [trees, 2**depth]
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return sigmoid(total)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.2, smoothing: float = 5.0) -> Trees:
    """Fit to features ``x`` [rows, features] and labels ``y`` of 0 and 1.

    Without rows every prediction is 0.5; with one kind of label it is near that label.
    """
    x, y = np.asarray(x, float), np.asarray(y, float)
    n, width = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, leaves)), 0.0)
    if not n:
        return model
    mean = (y.sum() + 0.5) / (n + 1)
    model.base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
    slot = bins + np.arange(width) * BINS
    raw, rows = np.full(n, model.base), np.arange(n)
    for t in range(trees):
        p = sigmoid(raw)
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            key = ((node - first)[:, None] * (width * BINS) + slot).ravel()

            def histogram(v: np.ndarray) -> np.ndarray:
                total = np.bincount(key, np.repeat(v, width), count * width * BINS)
                return total.reshape(count, width, BINS).cumsum(axis=2)

            g, w = histogram(gradient), histogram(weight)
            all_g, all_w = g[:, :, -1:], w[:, :, -1:]
            gain = (g**2 / (w + smoothing) + (all_g - g)**2 / (all_w - w + smoothing)
                    - all_g**2 / (all_w + smoothing))
            best = gain.reshape(count, -1).argmax(axis=1)
            found = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            feature, at = best // BINS, best % BINS
            for i in np.flatnonzero(found):
                if at[i] < len(cuts[feature[i]]):
                    model.feature[t, first + i] = feature[i]
                    model.cut[t, first + i] = cuts[feature[i]][at[i]]
            node = 2 * node + 1 + (x[rows, model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        model.leaf[t] = rate * (np.bincount(leaf, gradient, leaves)
                                / (np.bincount(leaf, weight, leaves) + smoothing))
        raw += model.leaf[t][leaf]
    return model
