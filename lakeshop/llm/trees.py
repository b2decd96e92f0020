"""Small decision trees and gradient boosting on tables of numbers."""

from __future__ import annotations

import numpy as np


def fit_tree(x: np.ndarray, target: np.ndarray, depth: int, least: int = 2, weight: np.ndarray | None = None):
    """A regression tree as nested tuples; a leaf is its rows' mean.

    Each division is the one that leaves the smallest squared error.  With
    ``weight``, leaves are the sum of targets over the sum of weights.
    """
    weight = np.ones(len(target)) if weight is None else weight
    leaf = float(target.sum() / max(weight.sum(), 1e-9))
    if depth == 0 or len(target) < 2 * least or np.ptp(target) == 0:
        return leaf
    best = None
    for column in range(x.shape[1]):
        order = np.argsort(x[:, column], kind="stable")
        value, sums = x[order, column], np.cumsum(target[order])
        n = np.arange(1, len(order))
        gain = sums[:-1] ** 2 / n + (sums[-1] - sums[:-1]) ** 2 / (len(order) - n)
        allowed = (value[:-1] < value[1:]) & (n >= least) & (len(order) - n >= least)
        if allowed.any():
            at = int(np.argmax(np.where(allowed, gain, -np.inf)))
            if best is None or gain[at] > best[0] + 1e-12:
                best = gain[at], column, (value[at] + value[at + 1]) / 2
    if best is None or best[0] <= target.sum() ** 2 / len(target) + 1e-12:
        return leaf
    low = x[:, best[1]] <= best[2]
    return (best[1], best[2], fit_tree(x[low], target[low], depth - 1, least, weight[low]),
            fit_tree(x[~low], target[~low], depth - 1, least, weight[~low]))


def predict_tree(tree, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


class BoostedTrees:
    """Gradient boosting for two classes."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate = rounds, depth, rate
        self.trees: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        margin = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = fit_tree(x, y - p, self.depth, weight=p * (1 - p) + 1e-3)
            self.trees.append(tree)
            margin += self.rate * np.array([predict_tree(tree, row) for row in x])
        return self

    def probability(self, row) -> float:
        return float(1 / (1 + np.exp(-self.rate * sum(predict_tree(t, row) for t in self.trees))))
