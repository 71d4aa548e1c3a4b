"""Logistic regression of a yes-or-no outcome, one model per group.

All groups are fitted together by Newton's method.  In each pass the tasks sum
loss, slope and curvature over their rows, so only these sums are shuffled, a few
hundred numbers per task and group.  A step that makes things worse is halved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.store import materialize

PENALTY = 1.0
#: Largest part of a step at which a fit ends, and passes at most.
SETTLED, PASSES = 1e-8, 200


def loss_sums(x: np.ndarray, y: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Loss, slope and curvature of rows ``x`` with labels ``y`` at ``point``, in one flat array."""
    x = np.c_[np.ones(len(x)), x]
    z = x @ point
    chance = 0.5 * (1 + np.tanh(z / 2))
    loss = np.logaddexp(0, np.where(y == 1, -z, z)).sum()
    return np.r_[loss, x.T @ (chance - y), ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()]


def next_point(sums: np.ndarray, point: np.ndarray, best: np.ndarray, least: float, errors: np.ndarray,
               penalty: float) -> tuple:
    """The next point to try, the best one so far with its loss, the errors there, and whether it is the solution."""
    n = len(point)
    ridge = np.r_[0.0, np.full(n - 1, penalty)]
    loss = sums[0] + 0.5 * (ridge * point ** 2).sum()
    if loss > least + 1e-10 * abs(least):
        return (point + best) / 2, best, least, errors, bool(np.abs(point - best).max() <= SETTLED)
    curvature = np.linalg.inv(sums[1 + n:].reshape(n, n) + np.diag(ridge))
    step = curvature @ (sums[1:1 + n] + ridge * point)
    return point - step, point, loss, np.sqrt(np.diag(curvature)), bool(np.abs(step).max() <= SETTLED)


def fit_by_group(rows: DataFrame, group: str, label: str, names: list[str], penalty: float = PENALTY) -> DataFrame:
    """Coefficients of ``names`` on ``label`` (0 or 1), per group that has both labels.

    One row per ``group`` and ``name`` with ``n_rows``, ``n_positive``,
    ``coefficient`` and ``standard_error``.  ``penalty`` times half the squared
    coefficients is added to the loss; the intercept is free.  Columns that are
    null throughout a group are left out there.
    """
    key = dict(rows.dtypes)[group]
    rows = materialize(rows.select(group, label, *names), "regression-rows")
    about = materialize(rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(label).alias("n_positive"),
        F.array(*[F.count(c) > 0 for c in names]).alias("used")).filter("n_positive > 0 and n_positive < n_rows"), "regression-groups")
    zeros = F.array_repeat(F.lit(0.0), len(names) + 1)
    state = about.select(group, zeros.alias("point"), zeros.alias("best"), F.lit(float("inf")).alias("least"),
                         zeros.alias("errors"), F.lit(False).alias("done"))
    fields = f"`{group}` {key}, point array<double>, best array<double>, least double, errors array<double>, done boolean"

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for name, part in batch.groupby(group, sort=False):
                found = loss_sums(part[names].fillna(0.0).to_numpy(float), part[label].to_numpy(float), part["point"].iloc[0])
                totals[name] = totals.get(name, 0.0) + found
        yield pd.DataFrame({group: list(totals), "sums": list(totals.values())})

    def move(states: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        if not len(states) or not len(sums):
            return states
        now = states.iloc[0]
        found = next_point(np.sum(np.stack(sums["sums"].to_numpy()), axis=0), now["point"], now["best"], now["least"],
                           now["errors"], penalty)
        return pd.DataFrame([(now[group], *found)], columns=states.columns)

    settled = []
    for _ in range(PASSES):
        sums = rows.join(state.select(group, "point"), group).mapInPandas(add_up, f"`{group}` {key}, sums array<double>")
        state = materialize(state.groupBy(group).cogroup(sums.groupBy(group)).applyInPandas(move, fields), "regression")
        settled.append(state.filter("done"))
        state = state.filter("not done")
        if state.isEmpty():
            break
    else:
        raise ValueError(f"a regression has not settled after {PASSES} passes")
    solutions = settled[0]
    for more in settled[1:]:
        solutions = solutions.unionByName(more)
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, names)).alias("name"), "used", F.slice("best", 2, len(names)).alias("b"),
                                  F.slice("errors", 2, len(names)).alias("se")))
    return (solutions.join(about, group).select(group, "n_rows", "n_positive", each.alias("e")).filter("e.used")
            .select(group, F.col("e.name").alias("name"), "n_rows", "n_positive", F.col("e.b").alias("coefficient"),
                    F.col("e.se").alias("standard_error")))
