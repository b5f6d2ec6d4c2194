"""Gradient-boosted decision trees for small tables of counted rows, with the logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plantpulse.llm.crf import logistic


@dataclass
class BoostedTrees:
    """Complete trees of one depth: in each, ``feature`` and ``limit`` of the inner nodes level by level, then the ``leaf`` values."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), int)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return logistic(total)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, times: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
        """Fit by Newton steps to rows that count ``times`` each; split points are quantiles of the features."""
        share = np.clip(np.average(y, weights=times), 1e-4, 1 - 1e-4)
        base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], weights=times, method="inverted_cdf")) for column in x.T]
        total, inner = np.full(len(x), base), 2**depth - 1
        features, limits, leaves = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        for t in range(trees):
            p = logistic(total)
            slope, curve = times * (y - p), times * (p * (1 - p) + 1e-6)
            node = np.zeros(len(x), int)
            for level in range(depth):
                for k in range(2**level - 1, 2 ** (level + 1) - 1):
                    own = np.flatnonzero(node == k)
                    best = 1e-6
                    g, h = slope[own].sum(), curve[own].sum()
                    for f, limits_f in enumerate(cuts):
                        side = np.searchsorted(limits_f, x[own, f])
                        gs = np.cumsum(np.bincount(side, slope[own], len(limits_f) + 1))[:-1]
                        hs = np.cumsum(np.bincount(side, curve[own], len(limits_f) + 1))[:-1]
                        gain = gs**2 / (hs + 1) + (g - gs) ** 2 / (h - hs + 1) - g**2 / (h + 1)
                        if len(gain) and gain.max() > best:
                            best = gain.max()
                            features[t, k], limits[t, k] = f, limits_f[gain.argmax()]
                    node[own] = 2 * k + 1 + (x[own, features[t, k]] > limits[t, k])
            at = node - inner
            leaves[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + 1)
            total += leaves[t][at]
        return cls(base, features, limits, leaves)
