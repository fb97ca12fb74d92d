"""A small random forest for tables of figures, in numpy."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 8
SPLITS = 12  # thresholds tried per figure


class Forest:
    """Trees on bootstrap samples, each split trying a random part of the figures."""

    def __init__(self, figures: np.ndarray, labels: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(TREES):
            rows = rng.integers(0, len(labels), len(labels))
            tree: list[tuple[int, float, int, int, float]] = []
            self._grow(tree, figures[rows], labels[rows], DEPTH, rng)
            self.trees.append([np.array(column) for column in zip(*tree)])

    def _grow(self, tree: list, figures: np.ndarray, labels: np.ndarray, depth: int, rng) -> int:
        """Add a node ``(figure, threshold, below, above, share of ones)`` and those under it."""
        node, share = len(tree), float(labels.mean())
        tree.append((0, np.inf, node, node, share))
        split = self._split(figures, labels, rng) if depth and 0 < share < 1 else None
        if split:
            figure, threshold = split
            below = figures[:, figure] <= threshold
            low = self._grow(tree, figures[below], labels[below], depth - 1, rng)
            high = self._grow(tree, figures[~below], labels[~below], depth - 1, rng)
            tree[node] = (figure, threshold, low, high, share)
        return node

    @staticmethod
    def _split(figures: np.ndarray, labels: np.ndarray, rng) -> tuple[int, float] | None:
        """The figure and threshold with the least Gini impurity."""
        best, least = None, np.inf
        width = figures.shape[1]
        for figure in rng.choice(width, max(1, int(np.sqrt(width)) + 1), replace=False):
            values = figures[:, figure]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, SPLITS)))[:-1]:
                below = values <= threshold
                count = int(below.sum())
                ones = labels[below].sum(), labels[~below].sum()
                rest = len(labels) - count
                impurity = ones[0] * (1 - ones[0] / count) + ones[1] * (1 - ones[1] / rest)
                if impurity < least:
                    best, least = (int(figure), float(threshold)), impurity
        return best

    def predict(self, figures: np.ndarray) -> np.ndarray:
        """The mean share of ones in the leaves that each row reaches."""
        total, rows = np.zeros(len(figures)), np.arange(len(figures))
        for figure, threshold, low, high, share in self.trees:
            node = np.zeros(len(figures), dtype=np.int64)
            for _ in range(DEPTH):
                below = figures[rows, figure[node]] <= threshold[node]
                node = np.where(below, low[node], high[node])
            total += share[node]
        return total / len(self.trees)
