"""Near-duplicate texts and vectors against all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from quire.llm import embedding_links, near_duplicates
from quire.llm.components import connected_components
from tests.llm.conftest import TEXTS


def smallest_linked(ids, linked):
    """Component of every id by plain search."""
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return component


def shingles(text, n):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.translate(table).split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def edited_texts():
    """Invented texts: a family of edited copies at all degrees of similarity, exact copies and odd rows."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows = list(TEXTS)
    for i in range(120):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(5000)}"
        rows.append((100 + i, " ".join(words)))
    rows += [(300 + i, " ".join(f"u{rng.randrange(9000)}" for _ in range(60))) for i in range(20)]
    return rows + [(400 + i, rows[20][1].upper()) for i in range(5)]


def test_rows_that_repeat_an_id_count_as_one_document(spark):
    """Invented rows: the text with most shingles stands for the id, whatever null or shorter ones come with it."""
    long, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, None), (1, long), (2, long + " end"), (2, "short"), (3, other), (3, None), (4, None), (4, ""), (5, other + " end")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 56, 1, True)] * 2 + [(2, 57, 1, False)] * 2 + [(3, 56, 3, True)] * 2 + [
        (4, 0, 4, True)] * 2 + [(5, 57, 3, False)]


@pytest.mark.parametrize("options, words", [({"words": 4}, 4), ({}, 5)])
def test_components_match_all_pairs(spark, edited_texts, monkeypatch, options, words):
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 40)  # several blocks in the family
    sets = {i: shingles(t or "", words) for i, t in edited_texts}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_linked(ids, links)
    table = spark.createDataFrame([(i, t, 1, "g") for i, t in edited_texts],
                                  "doc_id long, text string, n_shingles int, group string")
    found = near_duplicates.near_duplicates(table, **options).collect()
    assert len(found) == len(edited_texts)
    for row in found:
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), expected[i], expected[i] == i)
    assert near_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(0, 0.25, 16)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000, [2 * x for x in rows[1][1]])]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [None] + [1.0] * 15), (3004, [float("nan")] * 16),
           (3005, [float("inf")] + [0.0] * 15), (3006, [1.0, 0.0]), (3007, [1.0, 0.01])]
    matrix = np.array([v for _, v in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.9
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, id int")
    found = {r["vec_id"]: r for r in embedding_links.near_vectors(table).collect()}
    true = {i: int(n) - 1 for (i, _), n in zip(rows, near.sum(axis=1))}
    assert all(found[i]["n_links"] <= n for i, n in true.items())
    assert sum(found[i]["n_links"] for i in true) >= 0.97 * sum(true.values())  # recall of the index
    assert found[1000]["n_links"] >= 60 and found[1000]["component_id"] == 0 and found[0]["kept"]
    assert [found[i]["n_links"] for i in range(3000, 3008)] == [0] * 6 + [1, 1]
    assert found[3007]["component_id"] == 3006
    assert embedding_links.near_vectors(table.limit(0)).count() == 0


def test_close_vectors_meet_among_thousands_of_pivots(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "LIST_LENGTH", 4)
    rng = np.random.default_rng(5)
    one, side = rng.normal(size=(2, 8_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    other = 0.901 * one + np.sqrt(1 - 0.901 ** 2) * side
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(16_000), "embedding": [*one, *other]}))
    assert embedding_links.near_vectors(table).filter("n_links > 0").count() >= 0.99 * 16_000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 100), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}
