"""Small gradient-boosted trees for a few integer features, with calibrated thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 40
DEPTH = 3
SHRINKAGE = 0.3
# Feature values are cut at this many quantiles at most.
CUTS = 16


@dataclass
class BoostedTrees:
    """Complete binary trees: per inner node a feature and a cut, per leaf a value."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - (2**DEPTH - 1)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit trees to 0/1 targets by second-order steps on the logistic loss."""
    inner = 2**DEPTH - 1
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1], method="lower")) for column in x.T]
    coded = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    trees = []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            for here in range(2**depth - 1, 2 ** (depth + 1) - 1):
                rows = np.flatnonzero(node == here)
                best = 1e-6
                for f, edges in enumerate(cuts):
                    bins = coded[rows, f]
                    g = np.cumsum(np.bincount(bins, gradient[rows], len(edges) + 1))
                    h = np.cumsum(np.bincount(bins, weight[rows], len(edges) + 1))
                    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                    if gain.max(initial=0) > best:
                        best, feature[here], cut[here] = gain.max(), f, edges[gain.argmax()]
                node[rows] = 2 * here + 1 + (x[rows, feature[here]] > cut[here])
        leaf = node - inner
        value = SHRINKAGE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        score += value[leaf]
        trees.append((feature, cut, value))
    return BoostedTrees(base, *(np.array(part) for part in zip(*trees)))


def threshold_for_precision(score: np.ndarray, y: np.ndarray, precision: float) -> float:
    """Lowest score above which held-out cases keep this precision; infinite if none does.

    One wrong case is added to those seen, so a few lucky cases are not enough.
    """
    order = np.argsort(-score)
    ranked, right = score[order], np.cumsum(y[order])
    good = right / (np.arange(1, len(y) + 1) + 1) >= precision
    good[:-1] &= ranked[:-1] > ranked[1:]  # equal scores are taken together
    return float(ranked[np.flatnonzero(good)[-1]]) if good.any() else np.inf
