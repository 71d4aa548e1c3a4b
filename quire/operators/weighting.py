"""Survey weights that meet population totals for several variables at once.

Design weights are multiplied by one positive factor per category of each
variable until the weighted totals of all categories meet their targets
(iterative proportional fitting).  All rows with the same categories get the
same factor, so fitting works on weights summed by combination of categories:
its size follows the number of combinations in a group, not the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.store import materialize

#: Largest relative distance from a target at which fitting stops.
TOLERANCE = 1e-11
#: Distance that is accepted where rounding allows no better.
ACCEPTED = 1e-9
SWEEPS, STEPS = 500, 200


def fit_factors(places: list[np.ndarray], start: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Factor of every combination of categories.

    ``places`` has, for each variable, the category of every combination and
    ``targets`` the wanted total of every category.
    """
    weights = start / start.sum() * targets[0].sum()
    for _ in range(SWEEPS):
        worst = 0.0
        for place, target in zip(places, targets):
            share = target / np.bincount(place, weights, len(target))
            worst = max(worst, np.abs(share - 1).max())
            weights = weights * share[place]
        if worst <= TOLERANCE:
            return weights / start
    return by_newton_steps(places, weights, targets) / start


def by_newton_steps(places: list[np.ndarray], weights: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Finish a fit whose sweeps hardly move any more, as with combinations that almost fall apart in two."""
    first = np.cumsum([0, *map(len, targets)])
    columns, target = [place + at for place, at in zip(places, first)], np.concatenate(targets)
    n = len(target)
    for _ in range(STEPS):
        sums = sum(np.bincount(column, weights, n) for column in columns)
        if np.abs(sums / target - 1).max() <= TOLERANCE:
            return weights
        slope = sum(np.bincount(a * n + b, weights, n * n) for a in columns for b in columns).reshape(n, n)
        step = np.linalg.lstsq(slope, target - sums, rcond=1e-15)[0]
        change = sum(step[column] for column in columns)
        weights = weights * np.exp(change / max(1.0, np.abs(change).max()))
    if np.abs(sums / target - 1).max() > ACCEPTED:
        raise ValueError("no weights meet these targets")
    return weights


def calibrate(rows: DataFrame, targets: DataFrame, group: str, variables: list[str], start: str) -> DataFrame:
    """Add ``calibrated_weight`` to every row: ``start`` times the factors of its categories.

    ``targets`` has one row per ``group``, ``variable`` and ``category`` (null
    is a category like any other) with the wanted ``total``, above zero, for
    every category that occurs.  Targets without rows are left out.  Totals
    that contradict each other raise an error.
    """
    fields = dict(rows.dtypes)
    cells = rows.groupBy(group, *variables).agg(F.sum(start).alias("_start"))

    def fit(cells: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if not len(cells):
            return pd.DataFrame({c: [] for c in [group, *variables, "_factor"]})
        places, wanted = [], []
        for variable in variables:
            mine = targets[targets["variable"] == variable]
            total = {None if pd.isna(c) else c: t for c, t in zip(mine["category"], mine["total"])}
            categories = [None if pd.isna(c) else c for c in cells[variable]]
            numbers = {c: i for i, c in enumerate(dict.fromkeys(categories))}
            places.append(np.array([numbers[c] for c in categories]))
            wanted.append(np.array([total[c] for c in numbers], dtype=float))
        return cells[[group, *variables]].assign(_factor=fit_factors(places, cells["_start"].to_numpy(), wanted))

    schema = ", ".join(f"`{c}` {fields[c]}" for c in [group, *variables]) + ", _factor double"
    factors = materialize(cells.groupBy(group).cogroup(targets.groupBy(group)).applyInPandas(fit, schema), "factors")
    factors = factors.toDF(*["_f_" + c for c in [group, *variables]], "_factor")
    same = [rows[c].eqNullSafe(factors["_f_" + c]) for c in [group, *variables]]
    return rows.join(factors, same).select(*rows.columns, (F.col(start) * F.col("_factor")).alias("calibrated_weight"))


def row_counts(rows: DataFrame, group: str, variables: list[str]) -> DataFrame:
    """Unweighted rows of every category, in the form of ``targets``."""
    return (rows.unpivot([group], variables, "variable", "category").groupBy(group, "variable", "category")
            .agg(F.count(F.lit(1)).cast("double").alias("total")))
