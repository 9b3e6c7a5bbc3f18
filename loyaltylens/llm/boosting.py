"""Small gradient-boosted trees for two classes.

They are fitted on rows in memory, or on a table of any size: each level of a tree then takes one
pass, in which tasks add up what every possible split needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _leaf(residual: np.ndarray, curvature: np.ndarray) -> float:
    return float(residual.sum() / (curvature.sum() + 1.0))


def _grow(rows: np.ndarray, residual: np.ndarray, curvature: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (column, limit, below, from there on), by largest gain."""
    best, (n, width) = (1e-6, None), rows.shape
    score = lambda held: residual[held].sum() ** 2 / (curvature[held].sum() + 1.0)
    if depth and n >= 10:
        whole = score(np.ones(n, bool))
        for column in range(width):
            for limit in np.unique(np.quantile(rows[:, column], np.linspace(0.05, 0.95, 19), method="higher")):
                below = rows[:, column] < limit
                if below.any() and (gain := score(below) + score(~below) - whole) > best[0]:
                    best = (gain, (column, limit, below))
    if best[1] is None:
        return _leaf(residual, curvature)
    column, limit, below = best[1]
    sides = [_grow(rows[held], residual[held], curvature[held], depth - 1) for held in (below, ~below)]
    return (column, float(limit), *sides)


def _apply(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    column, limit, low, high = tree
    return np.where(rows[:, column] < limit, _apply(low, rows), _apply(high, rows))


def _split_sums(odds: BoostedTrees, tree: dict, width: int, values: int):
    """Per task: residuals and curvatures by open node, column and value."""

    def fn(batches):
        total = np.zeros((2, len(tree["open"]) * width * values))
        for pdf in batches:
            rows = np.array(pdf["row"].tolist(), np.int64).reshape(-1, width)
            n, hits, p = pdf["n"].to_numpy(float), pdf["hits"].to_numpy(float), odds.probability(rows)
            node = np.ones(len(rows), np.int64)
            for _ in range(tree["level"]):
                column, limit = (np.array([tree["splits"].get(i, (0, 0))[at] for i in range(2 << tree["level"])]) for at in (0, 1))
                node = 2 * node + (rows[np.arange(len(rows)), column[node]] >= limit[node])
            slot = np.array([tree["open"].get(i, -1) for i in range(2 << tree["level"])])[node]
            at = slot >= 0
            for c in range(width):
                cell = (slot[at] * width + c) * values + rows[at, c]
                total[0] += np.bincount(cell, (hits - n * p)[at], total.shape[1])
                total[1] += np.bincount(cell, (n * p * (1 - p))[at], total.shape[1])
        found = np.flatnonzero(total[1])
        yield pd.DataFrame({"cell": found, "residual": total[0, found], "curvature": total[1, found]})

    return fn


@dataclass
class BoostedTrees:
    """Log-odds as a sum of trees, each fitted to what those before it got wrong."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    start: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, rows: np.ndarray, truth: np.ndarray) -> BoostedTrees:
        share = (truth.sum() + 1) / (len(truth) + 2)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        odds = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-odds))
            tree = _grow(rows, truth - p, p * (1 - p), self.depth)
            self.trees.append(tree)
            odds += self.rate * _apply(tree, rows)
        return self

    def fit_table(self, data: DataFrame, width: int, values: int) -> BoostedTrees:
        """Fits all rows of a table: ``row`` (``width`` whole numbers below ``values``), how often it occurs
        (``n``), and how often it is a hit (``hits``).
        """
        n, hits = data.agg(F.sum("n"), F.sum("hits")).first()
        self.start, self.trees = float(np.log((hits + 1) / (n - hits + 1))), []
        for _ in range(self.rounds):
            tree, leaves = {"level": 0, "open": {1: 0}, "splits": {}}, {}
            while tree["open"] and tree["level"] < self.depth:
                sums = np.zeros((2, len(tree["open"]) * width * values))
                parts = data.mapInPandas(_split_sums(self, tree, width, values), "cell long, residual double, curvature double")
                for cell, *both in parts.groupBy("cell").agg(F.sum("residual"), F.sum("curvature")).collect():
                    sums[:, cell] = both
                below = sums.reshape(2, -1, width, values).cumsum(3)
                whole = below[:, :, :1, -1:]
                score = lambda s: s[0] ** 2 / (s[1] + 1.0)
                gains = score(below) + score(whole - below) - score(whole)
                following = {}
                for node, slot in tree["open"].items():
                    column, value = np.unravel_index(gains[slot].argmax(), gains[slot].shape)
                    low, all_ = below[:, slot, column, value], whole[:, slot, 0, 0]
                    leaves[node] = float(all_[0] / (all_[1] + 1.0))
                    if gains[slot, column, value] > 1e-6:
                        tree["splits"][node] = (int(column), int(value) + 1)
                        for child, part in ((2 * node, low), (2 * node + 1, all_ - low)):
                            leaves[child] = float(part[0] / (part[1] + 1.0))
                            following[child] = len(following)
                tree["open"], tree["level"] = following, tree["level"] + 1
            nest = lambda i: (*tree["splits"][i], nest(2 * i), nest(2 * i + 1)) if i in tree["splits"] else leaves[i]
            self.trees.append(nest(1))
        return self

    def probability(self, rows: np.ndarray) -> np.ndarray:
        odds = self.start + sum((self.rate * _apply(t, rows) for t in self.trees), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-odds))
