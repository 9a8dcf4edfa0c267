"""Gradient-boosted regression trees for a yes-or-no target, on small training tables."""

from __future__ import annotations

import numpy as np

from .learning import sigmoid

#: Trees, levels of each, share of each that counts, candidate cuts per feature, penalty on a leaf.
TREES, DEPTH, RATE, CUTS, PENALTY = 40, 4, 0.3, 32, 1.0


class BoostedTrees:
    """Complete binary trees stored by level: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, base: float = 0.0):
        self.base = base
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, cut, leaf in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[each, feature[at]] > cut[at])
            total += leaf[at - (2**DEPTH - 1)]
        return total


def _best_split(codes: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int]:
    """Feature and cut with the greatest gain for the given rows."""
    best = (0.0, 0, CUTS)
    for feature in range(codes.shape[1]):
        g = np.cumsum(np.bincount(codes[:, feature], slope, CUTS + 1))
        h = np.cumsum(np.bincount(codes[:, feature], bend, CUTS + 1))
        gain = g**2 / (h + PENALTY) + (g[-1] - g) ** 2 / (h[-1] - h + PENALTY) - g[-1] ** 2 / (h[-1] + PENALTY)
        cut = int(gain[:-1].argmax())
        if gain[cut] > best[0] + 1e-9:
            best = (float(gain[cut]), feature, cut)
    return best[1], best[2]


def fit_trees(rows: np.ndarray, target: np.ndarray) -> BoostedTrees:
    """Fit to ``target`` of 0 and 1; without rows every margin is 0."""
    if not len(rows):
        return BoostedTrees()
    share = (target.sum() + 1) / (len(target) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    edges = [np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1]) for column in rows.T]
    codes = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    margin = np.full(len(rows), model.base)
    inner = 2**DEPTH - 1
    for _ in range(TREES):
        chance = sigmoid(margin)
        slope, bend = target - chance, chance * (1 - chance)
        feature, cut, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own):
                feature[node], place = _best_split(codes[own], slope[own], bend[own])
                cut[node] = edges[feature[node]][place] if place < CUTS else np.inf
            at[own] = 2 * node + 1 + (rows[own, feature[node]] > cut[node])
        leaf = RATE * np.bincount(at - inner, slope, inner + 1) / (np.bincount(at - inner, bend, inner + 1) + PENALTY)
        model.trees.append((feature, cut, leaf))
        margin += leaf[at - inner]
    return model
