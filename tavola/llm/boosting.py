"""Small gradient-boosted trees for tables that fit one process."""

from __future__ import annotations

import numpy as np

BINS = 16


class BoostedTrees:
    """Logistic boosting over trees of fixed depth, split at quantiles of the features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least_rows: int = 5):
        self.trees, self.depth, self.rate, self.least_rows = trees, depth, rate, least_rows
        self.edges, self.splits, self.leaves = np.empty((0, 0)), [], []
        self.start = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, x.T)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
        cells, width = self._binned(x), x.shape[1]
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            node, levels = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                nodes = 1 << level
                place = ((node * width)[:, None] + np.arange(width)) * BINS + cells
                sums = [np.bincount(place.ravel(), np.repeat(part, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                        for part in (slope, curve, np.ones(len(y)))]
                gain = sum(side[0] ** 2 / (side[1] + 1) for side in ([s for s in sums], [s[..., -1:] - s for s in sums]))
                thin = (sums[2] < self.least_rows) | (sums[2][..., -1:] - sums[2] < self.least_rows)
                best = np.where(thin, -1, gain).reshape(nodes, -1).argmax(axis=1)
                feature, edge = best // BINS, best % BINS
                node = node * 2 + (cells[np.arange(len(y)), feature[node]] > edge[node])
                levels.append((feature, edge))
            size = 1 << self.depth
            leaf = self.rate * np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1)
            score += leaf[node]
            self.splits.append(levels)
            self.leaves.append(leaf)
        return self

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.start)
        if len(x) and self.splits:
            cells, rows = self._binned(x), np.arange(len(x))
            for levels, leaf in zip(self.splits, self.leaves):
                node = np.zeros(len(x), np.int64)
                for feature, edge in levels:
                    node = node * 2 + (cells[rows, feature[node]] > edge[node])
                score += leaf[node]
        return 1 / (1 + np.exp(-score))
