"""Regression coefficients and vote trends against their definitions, worked out row by row."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quire.operators import logistic, trend
from quire.plans.clustering import standardize
from quire.plans.ingestion import ingest_responses
from quire.plans.modelling import outcome_drivers
from quire.plans.outcome import supervised_table


def expected_trend(rows: list[tuple]) -> dict:
    """Shares, changes and errors from each respondent's influence, as (study, wave, code) -> values."""
    studies, found = defaultdict(lambda: defaultdict(dict)), {}
    for study, person, wave, code, weight in rows:
        studies[study][wave][person] = code, weight
    for study, waves in studies.items():
        for code in {c for people in waves.values() for c, _ in people.values()}:
            share, parts = {}, {}
            for wave, people in waves.items():
                total = sum(w for _, w in people.values())
                share[wave] = 100 * sum(w for c, w in people.values() if c == code) / total
                parts[wave] = {p: w * (100 * (c == code) - share[wave]) / total for p, (c, w) in people.items()}
            for wave, people in waves.items():
                def error(values):
                    n = len(values)
                    return math.sqrt(n / (n - 1) * sum(v * v for v in values)) if n > 1 else None
                change = change_error = None
                if wave - 1 in waves:
                    now, before = parts[wave], parts[wave - 1]
                    change = share[wave] - share[wave - 1]
                    change_error = error([now.get(p, 0) - before.get(p, 0) for p in {*now, *before}])
                found[study, wave, code] = (sum(c == code for c, _ in people.values()), share[wave],
                                            error(list(parts[wave].values())), change, change_error)
    return found


def check_trend(found, rows):
    expected = expected_trend(rows)
    assert len(found) == len(expected)
    for r in found:
        for value, right in zip(r[3:], expected[r["study_id"], r["wave"], r["code"]]):
            assert (value is None) == (right is None) and (value is None or abs(value - right) < 1e-5)


def test_trend_of_a_small_panel(spark):
    rng = np.random.default_rng(3)
    rows = [(s, p, w, "abc"[rng.integers(0, 3)], float(rng.uniform(0.2, 4))) for s in (1, 2) for p in range(30)
            for w in (1, 2, 3, 5) if rng.random() < 0.6]
    rows += [(3, 1, 1, "a", 1.0), (3, 1, 2, "b", 2.0), (4, 1, 1, "a", 1.0), (4, 2, 2, "a", 1.0)]
    table = spark.createDataFrame(rows, "study_id long, respondent long, wave int, code string, weight double")
    check_trend(trend.weighted_shares(table).collect(), rows)
    assert trend.weighted_shares(table.limit(0)).count() == 0


def check_solution(x: np.ndarray, y: np.ndarray, coefficients: np.ndarray, errors: np.ndarray) -> None:
    """The slope of the penalised loss is zero at the only solution."""
    rate = y.mean()
    intercept = math.log(rate / (1 - rate))
    for _ in range(200):  # the best intercept for these coefficients
        chance = 1 / (1 + np.exp(-(intercept + x @ coefficients)))
        intercept -= (chance - y).sum() / max((chance * (1 - chance)).sum(), 1e-3 * len(y))
    chance = 1 / (1 + np.exp(-(intercept + x @ coefficients)))
    assert abs((chance - y).sum()) < 1e-6
    assert np.abs(x.T @ (chance - y) + coefficients).max() < 1e-5
    full = np.c_[np.ones(len(x)), x]
    curvature = (full.T * (chance * (1 - chance))) @ full + np.diag([0.0, *np.ones(x.shape[1])])
    np.testing.assert_allclose(errors, np.sqrt(np.diag(np.linalg.inv(curvature)))[1:], rtol=1e-5)


def test_regressions_reach_their_solution(spark):
    rng = np.random.default_rng(5)
    parts = []
    for group, n in ((1, 400), (2, 30), (3, 3), (4, 10)):
        x = rng.normal(size=(n, 3))
        y = (x[:, 0] * 3 + rng.normal(size=n) > 0).astype(int)
        y[:2] = 0, 1
        parts.append(pd.DataFrame({"g": group, "y": y if group != 4 else 1, "a": x[:, 0], "b": x[:, 1] * 40, "c": 0.0,
                                   "d": None}))
    rows = pd.concat(parts)
    schema = "g long, y int, a double, b double, c double, d double"
    table = spark.createDataFrame([tuple(None if pd.isna(v) else v for v in r) for r in rows.itertuples(index=False)], schema)
    found = logistic.fit_by_group(table, "g", "y", ["a", "b", "c", "d"]).toPandas().set_index(["g", "name"])
    assert sorted(found.index) == [(g, c) for g in (1, 2, 3) for c in "abc"]
    for group in (1, 2, 3):
        mine, fit = rows[rows["g"] == group], found.loc[group].loc[["a", "b", "c"]]
        check_solution(mine[["a", "b", "c"]].to_numpy(float), mine["y"].to_numpy(float), fit["coefficient"].to_numpy(),
                       fit["standard_error"].to_numpy())
        assert fit.loc["c", "coefficient"] == pytest.approx(0, abs=1e-12)
    swapped = logistic.fit_by_group(table.withColumn("y", 1 - F.col("y")), "g", "y", ["a", "b", "c", "d"]).toPandas()
    back = swapped.set_index(["g", "name"])["coefficient"].reindex(found.index)
    np.testing.assert_allclose(-back, found["coefficient"], atol=1e-6)
    assert logistic.fit_by_group(table.limit(0), "g", "y", ["a"]).count() == 0


def test_drivers_of_every_study(spark, small):
    found = outcome_drivers(spark, small).toPandas()
    rows = supervised_table(spark, small).select("submission_id", "label").join(standardize(spark, small), "submission_id").toPandas()
    for study, fit in found.groupby("study_id"):
        mine = rows[rows["study_id"] == study]
        assert set(fit["n_rows"]) == {len(mine)} and set(fit["n_positive"]) == {mine["label"].sum()}
        check_solution(mine[fit["trait"].tolist()].to_numpy(float), mine["label"].to_numpy(float),
                       fit["coefficient"].to_numpy(), fit["standard_error"].to_numpy())
    both = rows.groupby("study_id")["label"].nunique()
    assert set(found["study_id"]) == set(both[both == 2].index)
