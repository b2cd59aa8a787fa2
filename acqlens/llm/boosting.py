"""Gradient-boosted trees over a few numeric features, with monotonic constraints.

The trees are trained in memory on a bounded sample and flattened into arrays
of nodes, so that a task scores a whole batch with a few numpy operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = -1


@dataclass
class Trees:
    """Nodes of all trees: a row goes left if its feature is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for every row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                inner = self.feature[node] != LEAF
                low = x[rows, np.maximum(self.feature[node], 0)] <= self.threshold[node]
                node = np.where(inner, np.where(low, self.left[node], self.right[node]), node)
            total += self.value[node]
        return total


@dataclass
class _Nodes:
    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def add(self, value: float) -> int:
        for column, v in ((self.feature, LEAF), (self.threshold, 0.0), (self.left, 0), (self.right, 0), (self.value, value)):
            column.append(v)
        return len(self.value) - 1


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least: float = 2.0,
) -> Trees:
    """Boosted trees for 0/1 labels.

    ``monotone`` has 1, -1 or 0 per feature: the score never falls, never
    rises, or moves freely as the feature grows.  A split that breaks its
    constraint is not taken, and the middle of its two values bounds all
    values further down on either side.  ``least`` is the smallest sum of
    second derivatives in a leaf, which keeps leaves from fitting a few rows.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, nodes, roots = np.full(len(y), base), _Nodes(), []

    def value_of(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + 1.0), low, high))

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        total_g, total_h = g[rows].sum(), h[rows].sum()
        node = nodes.add(rate * value_of(total_g, total_h, low, high))
        best = None
        for f, e in enumerate(edges if level < depth else []):
            if not len(e):
                continue
            gl = np.bincount(binned[rows, f], g[rows], len(e) + 1).cumsum()[:-1]
            hl = np.bincount(binned[rows, f], h[rows], len(e) + 1).cumsum()[:-1]
            gr, hr = total_g - gl, total_h - hl
            vl, vr = np.clip(-gl / (hl + 1), low, high), np.clip(-gr / (hr + 1), low, high)
            loss = gl * vl + (hl + 1) * vl**2 / 2 + gr * vr + (hr + 1) * vr**2 / 2
            loss[(hl < least) | (hr < least) | (monotone[f] * (vr - vl) < 0)] = np.inf
            at = int(loss.argmin())
            if np.isfinite(loss[at]) and (best is None or loss[at] < best[0]):
                best = (loss[at], f, at, vl[at], vr[at])
        whole = value_of(total_g, total_h, low, high)
        if best and best[0] < total_g * whole + (total_h + 1) * whole**2 / 2 - 1e-6:
            _, f, at, vl, vr = best
            middle = (vl + vr) / 2
            left_high, right_low = (middle, middle) if monotone[f] > 0 else (high, low)
            left_low, right_high = (middle, middle) if monotone[f] < 0 else (low, high)
            goes_left = binned[rows, f] <= at
            nodes.feature[node], nodes.threshold[node] = f, edges[f][at]
            nodes.left[node] = grow(rows[goes_left], g, h, level + 1, left_low, left_high)
            nodes.right[node] = grow(rows[~goes_left], g, h, level + 1, right_low, right_high)
        return node

    def flat() -> Trees:
        columns = [np.array(c) for c in (nodes.feature, nodes.threshold, nodes.left, nodes.right, nodes.value)]
        return Trees(*columns, np.array(roots, int), base, depth)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        one = flat()
        one.roots, one.base = one.roots[-1:], 0.0
        score += one.score(x)
    return flat()
