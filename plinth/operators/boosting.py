"""Boosted trees over cells of coded features, with a validation error for every round.

Rows whose features have the same codes form a cell. For squared error, a cell's number of rows and the sum of
their targets say all that a tree needs, so Spark sums the rows into cells and one task can fit many settings on
them: the number of cells is bounded by the codes, not by the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Settings:
    depth: int = 4
    learning_rate: float = 0.1
    penalty: float = 1.0
    least_rows: int = 20
    feature_share: float = 1.0


@dataclass
class Tree:
    """A complete binary tree: inner nodes send codes above ``cut`` right; ``leaves`` hold the values to add."""

    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    def predict(self, codes: np.ndarray) -> np.ndarray:
        node = np.zeros(len(codes), np.int64)
        for _ in range(int(np.log2(len(self.leaves)))):
            node = 2 * node + 1 + (codes[np.arange(len(codes)), self.feature[node]] > self.cut[node])
        return self.leaves[node - len(self.feature)]


def _best_cuts(codes: np.ndarray, sizes: list[int], node: np.ndarray, nodes: int, rows: np.ndarray, sums: np.ndarray,
               features: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Feature and cut with the largest gain for each node; a node without a gain sends everything left."""
    best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, max(sizes))
    for at in features:
        place = node * sizes[at] + codes[:, at]
        left_rows, left_sums = (np.bincount(place, values, nodes * sizes[at]).reshape(nodes, -1).cumsum(axis=1)
                                for values in (rows, sums))
        all_rows, all_sums = left_rows[:, -1:], left_sums[:, -1:]
        right_rows, right_sums = all_rows - left_rows, all_sums - left_sums
        gain = (left_sums**2 / (left_rows + settings.penalty) + right_sums**2 / (right_rows + settings.penalty)
                - all_sums**2 / (all_rows + settings.penalty))
        gain[(left_rows < settings.least_rows) | (right_rows < settings.least_rows)] = 0
        highest = gain.argmax(axis=1)
        better = gain[np.arange(nodes), highest] > best * (1 + 1e-9)
        best = np.where(better, gain[np.arange(nodes), highest], best)
        feature, cut = np.where(better, at, feature), np.where(better, highest, cut)
    return feature, cut


def grow_tree(codes: np.ndarray, sizes: list[int], rows: np.ndarray, sums: np.ndarray, features: np.ndarray,
              settings: Settings) -> Tree:
    """One tree on the sums of what is still to be explained in each cell."""
    node, chosen, cuts = np.zeros(len(codes), np.int64), [], []
    for level in range(settings.depth):
        feature, cut = _best_cuts(codes, sizes, node, 2**level, rows, sums, features, settings)
        chosen.append(feature)
        cuts.append(cut)
        node = 2 * node + (codes[np.arange(len(codes)), feature[node]] > cut[node])
    in_leaf = [np.bincount(node, values, 2**settings.depth) for values in (sums, rows)]
    return Tree(np.concatenate(chosen), np.concatenate(cuts), settings.learning_rate * in_leaf[0] / (in_leaf[1] + settings.penalty))


def fit_boosted(codes: np.ndarray, sizes: list[int], rows: np.ndarray, sums: np.ndarray, settings: Settings, rounds: int,
                valid: tuple[np.ndarray, np.ndarray] | None = None, patience: int = 15, seed: int = 0) -> tuple[list[Tree], list[float]]:
    """Trees, and after each round the squared error on the validation cells, less a constant.

    ``codes`` has one row per cell and one column per feature, with codes below ``sizes``; ``rows`` and ``sums`` are the
    cells' row numbers and target sums, ``valid`` the same for validation rows. With those, fitting stops when ``patience``
    rounds in a row brought no lower error; only the trees up to the lowest one are returned.
    """
    rng = np.random.default_rng(seed)
    count = max(1, round(settings.feature_share * len(sizes)))
    predicted, trees, errors = np.zeros(len(codes)), [], []
    for _ in range(rounds):
        features = np.sort(rng.choice(len(sizes), count, replace=False))
        trees.append(grow_tree(codes, sizes, rows, sums - rows * predicted, features, settings))
        predicted += trees[-1].predict(codes)
        if valid:
            errors.append(float((valid[0] * predicted**2 - 2 * valid[1] * predicted).sum()))
            if len(errors) - int(np.argmin(errors)) > patience:
                break
    return (trees[:int(np.argmin(errors)) + 1] if valid else trees), errors
