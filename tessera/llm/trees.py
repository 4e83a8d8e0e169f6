"""Gradient-boosted trees for 0/1 targets, kept as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tessera.llm.common import sigmoid


@dataclass
class Forest:
    """Every node of every tree: rows go left where ``feature <= threshold``; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of target 1 for each row of ``x``; all trees descend together, level by level."""
        rows = np.arange(len(x))[:, None]
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return sigmoid(self.base + self.value[at].sum(1))


def _best_split(bins, rows, grad, hess, monotone, low, high, least, penalty, n_bins):
    """The split of ``rows`` with the highest gain that keeps every monotonic constraint, or None."""
    best = None
    total_g, total_h = grad[rows].sum(), hess[rows].sum()
    stay = total_g**2 / (total_h + penalty)
    for f, sign in enumerate(monotone):
        b = bins[rows, f]
        g = np.cumsum(np.bincount(b, grad[rows], n_bins))[:-1]
        h = np.cumsum(np.bincount(b, hess[rows], n_bins))[:-1]
        n = np.cumsum(np.bincount(b, minlength=n_bins))[:-1]
        to_left = np.clip(-g / (h + penalty), low, high)
        to_right = np.clip(-(total_g - g) / (total_h - h + penalty), low, high)
        gain = g**2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty) - stay
        fits = (n >= least) & (len(rows) - n >= least) & (sign * (to_right - to_left) >= 0)
        gain = np.where(fits, gain, -np.inf)
        at = int(np.argmax(gain))
        if gain[at] > 1e-6 and (best is None or gain[at] > best[0]):
            best = (gain[at], f, at, to_left[at], to_right[at])
    return best


def fit_forest(
    x: np.ndarray,
    target: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    least: int = 10,
    penalty: float = 1.0,
    n_bins: int = 64,
) -> Forest:
    """Boost ``trees`` trees on rows ``x``.

    ``monotone`` has 1, -1 or 0 for each feature: the score may only rise with
    it, only fall with it, or do either.  A split on a constrained feature also
    bounds all values below it, so the constraint holds for whole trees.
    """
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(x), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []
    for _ in range(trees):
        p = sigmoid(margin)
        grad, hess = p - target, np.maximum(p * (1 - p), 1e-6)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
        open_nodes = [(roots[-1], np.arange(len(x)), -np.inf, np.inf, 0)]
        while open_nodes:
            node, rows, low, high, level = open_nodes.pop()
            value = float(np.clip(-grad[rows].sum() / (hess[rows].sum() + penalty), low, high))
            split = level < depth and _best_split(bins, rows, grad, hess, monotone, low, high, least, penalty, n_bins)
            if not split or split[2] >= len(edges[split[1]]):
                nodes[node][4] = rate * value
                margin[rows] += rate * value
                continue
            _, f, at, to_left, to_right = split
            middle = (to_left + to_right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}
            goes_left = bins[rows, f] <= at
            children = []
            for side, (a, b) in zip((goes_left, ~goes_left), bounds[monotone[f]]):
                children.append(len(nodes))
                nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
                open_nodes.append((children[-1], rows[side], a, b, level + 1))
            nodes[node][:4] = [f, float(edges[f][at]), *children]
    flat = np.array(nodes)
    whole = [flat[:, i].astype(np.int64) for i in (0, 2, 3)]
    return Forest(np.array(roots), whole[0], flat[:, 1], whole[1], whole[2], flat[:, 4], depth, base)
