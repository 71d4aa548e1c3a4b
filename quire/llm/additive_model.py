"""A generalised additive model with pairwise interactions, grown by cyclic boosting.

Each feature is cut into bins and has a lookup table of log-odds per bin.
Fitting visits the features in turn and adds a very small tree on that one
feature to its table, so no feature can stand in for another; then the pairs
that best explain what is left get tables of their own.  A score is the sum of
one cell per table, which a reader can inspect cell by cell.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; ``pairs`` maps two features to a table."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for column, cuts, table in zip(features.T, self.cuts, self.tables):
            total += table[np.searchsorted(cuts, column, side="right")]
        coarse = [np.searchsorted(cuts, column, side="right") for column, cuts in zip(features.T, self.pair_cuts)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def quantile_cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """Distinct cut points that spread the values over at most ``bins`` bins."""
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def best_split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a histogram in two; gain 0 if none helps."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    gains = left + right - g[-1] ** 2 / (w[-1] + 1)
    if not len(gains) or gains.max() <= 1e-9:
        return 0.0, 0
    return float(gains.max()), int(gains.argmax()) + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step per bin of a tree with at most ``leaves`` leaves on one histogram."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        options = [(*best_split(gradient[a:b], weight[a:b]), i) for i, (a, b) in enumerate(parts)]
        gain, at, i = max(options)
        if gain == 0:
            break
        a, b = parts[i]
        parts[i:i + 1] = [(a, a + at), (a + at, b)]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step per cell of a tree that cuts one axis, then each side on the other."""
    _, at = best_split(gradient.sum(axis=1), weight.sum(axis=1))
    step, gain = np.zeros_like(gradient), 0.0
    for rows in (slice(0, at), slice(at, None)):
        g, w = gradient[rows], weight[rows]
        if g.size:
            won, _ = best_split(g.sum(axis=0), w.sum(axis=0))
            gain += won
            step[rows] = shallow_tree(g.sum(axis=0), w.sum(axis=0), leaves=2)
    return gain, step


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 200, rate: float = 0.1,
        max_pairs: int = 5, pair_bins: int = 8, pair_rounds: int = 50) -> AdditiveModel:
    """Fit the model to rows of ``features`` with 0/1 ``labels``.

    Without rows the model scores one half everywhere; with one class only it
    scores that class's smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    width = features.shape[1]
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.empty(0)] * width, [np.zeros(1)] * width)
    if len(np.unique(labels)) < 2:
        return model
    model.cuts = [quantile_cuts(column, bins) for column in features.T]
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    placed = [np.searchsorted(cuts, column, side="right") for column, cuts in zip(features.T, model.cuts)]
    total = np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, place in zip(model.tables, placed):
            gradient, weight = slopes()
            step = rate * shallow_tree(np.bincount(place, gradient, len(table)),
                                       np.bincount(place, weight, len(table)))
            table += step
            total += step[place]

    model.pair_cuts = [quantile_cuts(column, pair_bins) for column in features.T]
    coarse = [np.searchsorted(cuts, column, side="right") for column, cuts in zip(features.T, model.pair_cuts)]
    sizes = [len(cuts) + 1 for cuts in model.pair_cuts]

    def grown(a: int, b: int) -> tuple[float, np.ndarray]:
        gradient, weight = slopes()
        cell, shape = coarse[a] * sizes[b] + coarse[b], (sizes[a], sizes[b])
        return quadrant_tree(np.bincount(cell, gradient, sizes[a] * sizes[b]).reshape(shape),
                             np.bincount(cell, weight, sizes[a] * sizes[b]).reshape(shape))

    ranked = sorted(combinations(range(width), 2), key=lambda pair: -grown(*pair)[0])
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in ranked[:max_pairs]}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * grown(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model
