"""Calibrated weights meet every target and keep the form of start weight times factors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quire.operators import weighting
from quire.plans.ingestion import ingest_responses

MARGINS = ["gender", "age_band", "education", "region"]


def fitted(seed: int, cells: int, levels: int, spread: float) -> tuple:
    """Random combinations of three variables with counts as targets, so that a solution exists."""
    rng = np.random.default_rng(seed)
    combinations = np.unique(rng.integers(0, levels, (cells, 3)), axis=0)
    places = [np.unique(column, return_inverse=True)[1] for column in combinations.T]
    counts = rng.integers(1, 50, len(combinations)).astype(float)
    start = np.exp(rng.normal(0, spread, len(combinations)))
    targets = [np.bincount(place, counts) for place in places]
    return places, start, targets, weighting.fit_factors(places, start, targets)


@pytest.mark.parametrize("seed, cells, levels, spread", [
    (0, 1, 1, 1), (1, 5, 3, 1), (2, 12, 6, 3), (3, 200, 7, 1), (4, 40, 12, 2), (5, 9, 4, 8), (6, 3_000, 15, 2)])
def test_factors_meet_targets(seed, cells, levels, spread):
    places, start, targets, factors = fitted(seed, cells, levels, spread)
    for place, target in zip(places, targets):
        assert np.abs(np.bincount(place, start * factors) / target - 1).max() < 1e-9
    # Logarithms of the factors are sums of one term per category.
    n = sum(map(len, targets))
    terms = np.zeros((len(start), n))
    for first, place in zip(np.cumsum([0, *map(len, targets)]), places):
        terms[np.arange(len(start)), first + place] = 1
    solution = np.linalg.lstsq(terms, np.log(factors), rcond=None)[0]
    assert np.abs(terms @ solution - np.log(factors)).max() < 1e-6
    np.testing.assert_allclose(weighting.fit_factors(places[::-1], start * 7, targets[::-1]) * 7, factors, rtol=1e-6)


def test_contradicting_targets_are_an_error():
    place = np.array([0, 1])
    with pytest.raises(ValueError):
        weighting.fit_factors([place, place], np.ones(2), [np.array([1.0, 3.0]), np.array([2.0, 2.0])])
