"""Small gradient-boosted trees with monotonic constraints, as flat arrays.

Fitted on a bounded sample in memory; scoring walks all rows down a tree at
once, level by level, on arrays of node features, thresholds and values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
L2 = 1.0
MIN_HESSIAN = 5.0


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node k has children 2k+1 and 2k+2. A node whose
    feature is -1 sends every row left."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        depth = (inner + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                right = (x[rows, feature[node]] > threshold[node]) & (feature[node] >= 0)
                node = 2 * node + 1 + right
            margin += value[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(
    x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2
) -> Trees:
    """Trees for the log loss of labels ``y``. ``directions`` has +1 for a
    feature that may only raise the probability, -1 for one that may only
    lower it, and 0 for a free one."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    inner, leaves = (1 << depth) - 1, 1 << depth
    features = np.full((trees, inner), -1)
    thresholds, values = np.zeros((trees, inner)), np.zeros((trees, leaves))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            own = np.flatnonzero(node == k)
            low, high = bounds[k]
            split = _best_split(binned[own], gradient[own], hessian[own], edges, directions, low, high)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            node[own] = 2 * k + 1
            if split is None:
                continue
            f, cut, left, right = split
            features[t, k], thresholds[t, k] = f, edges[f][cut]
            node[own[binned[own, f] > cut]] = 2 * k + 2
            middle = (left + right) / 2
            if directions[f] > 0:
                bounds[2 * k + 1], bounds[2 * k + 2] = (low, middle), (middle, high)
            elif directions[f] < 0:
                bounds[2 * k + 1], bounds[2 * k + 2] = (middle, high), (low, middle)
        for leaf in range(leaves):
            own = node == inner + leaf
            best = gradient[own].sum() / (hessian[own].sum() + L2)
            values[t, leaf] = rate * np.clip(best, *bounds[inner + leaf])
        margin += values[t][node - inner]
    return Trees(features, thresholds, values, base)


def _best_split(binned, gradient, hessian, edges, directions, low, high):
    """(feature, bin, left value, right value) of the best allowed split."""
    best, found = 1e-6, None
    all_g, all_h = gradient.sum(), hessian.sum()
    score = lambda g, h, v: g * v - (h + L2) * v * v / 2
    alone = score(all_g, all_h, np.clip(all_g / (all_h + L2), low, high))
    for f, cuts in enumerate(edges):
        if not len(cuts) or not len(binned):
            continue
        g = np.cumsum(np.bincount(binned[:, f], gradient, len(cuts) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hessian, len(cuts) + 1))[:-1]
        left = np.clip(g / (h + L2), low, high)
        right = np.clip((all_g - g) / (all_h - h + L2), low, high)
        gain = score(g, h, left) + score(all_g - g, all_h - h, right) - alone
        gain[(h < MIN_HESSIAN) | (all_h - h < MIN_HESSIAN) | (directions[f] * (right - left) < 0)] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (f, cut, left[cut], right[cut])
    return found
