"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node k's children are 2k+1 and 2k+2.

    ``feature`` and ``threshold`` hold the inner nodes, ``leaf`` the outputs,
    one row per tree. A row goes right when its value is above the threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 80,
              depth: int = 3, rate: float = 0.2, least: float = 2.0) -> Trees:
    """Fit to labels 0 and 1. ``signs`` gives per feature +1 (the score never
    falls as it grows), -1 (never rises) or 0. Without both labels the score
    is constant. ``least`` is the smallest curvature a leaf may rest on."""
    inner = 2 ** depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    flat = binned + np.arange(x.shape[1]) * BINS
    total, out = np.full(len(y), base), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        tree = _grow(flat, cuts, y - p, p * (1 - p), signs, depth, least)
        total += rate * tree[2][tree[3]]
        for part, values in zip(out, (tree[0], tree[1], rate * tree[2])):
            part.append(values)
    return Trees(base, *map(np.array, out))


def _grow(flat, cuts, gradient, curvature, signs, depth, least):
    """One tree: its features, thresholds, leaf values, and each row's leaf."""
    n_features, inner = flat.shape[1], 2 ** depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(flat), np.int64)
    for k in range(inner):
        rows = np.flatnonzero(node == k)
        left, right = 2 * k + 1, 2 * k + 2
        low[[left, right]], high[[left, right]] = low[k], high[k]
        sums = [np.bincount(flat[rows].ravel(), np.repeat(v[rows], n_features), n_features * BINS)
                .reshape(n_features, BINS).cumsum(axis=1) for v in (gradient, curvature)]
        (g, h), (g_all, h_all) = sums, (s[0, -1] for s in sums)
        value_left = np.clip(g / (h + PENALTY), low[k], high[k])
        value_right = np.clip((g_all - g) / (h_all - h + PENALTY), low[k], high[k])
        gain = _gain(g, h, value_left) + _gain(g_all - g, h_all - h, value_right)
        gain[(h < least) | (h_all - h < least) | (signs[:, None] * (value_right - value_left) < 0)] = -np.inf
        best = int(np.argmax(gain))
        f, b = divmod(best, BINS)
        whole = np.clip(g_all / (h_all + PENALTY), low[k], high[k])
        if b < len(cuts[f]) and gain[f, b] > _gain(g_all, h_all, whole) + 1e-9:
            feature[k], threshold[k] = f, cuts[f][b]
            if signs[f]:
                middle = (value_left[f, b] + value_right[f, b]) / 2
                (high if signs[f] > 0 else low)[left] = middle
                (low if signs[f] > 0 else high)[right] = middle
            node[rows] = np.where(flat[rows, f] - f * BINS <= b, left, right)
        else:
            node[rows] = left
    leaf = node - inner
    g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, curvature))
    return feature, threshold, np.clip(g / (h + PENALTY), low[inner:], high[inner:]), leaf


def _gain(g, h, value):
    return g * value - (h + PENALTY) * value ** 2 / 2
