"""Trees, folds and tuning against a plain recursive tree on made-up answers."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import pytest

from quire.operators import metrics, tuning


def plain_tree(rows, criterion, min_leaf, max_depth):
    """Nodes {id: (variable, code, n_pos, n_neg, probability)} of a class-balanced tree."""
    total_pos = sum(y for _, y in rows)
    total_neg = len(rows) - total_pos
    weight = {1: len(rows) / (2 * total_pos), 0: len(rows) / (2 * total_neg)}

    def measure(part):
        pos = sum(y for _, y in part)
        wp, wn = pos * weight[1], (len(part) - pos) * weight[0]
        q = wp / (wp + wn)
        if criterion == "gini":
            return wp + wn, q, 2 * q * (1 - q)
        return wp + wn, q, -sum(p * log2(p) for p in (q, 1 - q) if p > 0)

    nodes = {}

    def grow(part, node, depth):
        w, q, impurity = measure(part)
        best = None
        if depth < max_depth and 0 < q < 1:
            for test in sorted({pair for feats, _ in part for pair in feats.items()}):
                sides = [[r for r in part if (r[0][test[0]] == test[1]) == side] for side in (False, True)]
                if min(map(len, sides)) < min_leaf:
                    continue
                gain = round((w * impurity - sum(m[0] * m[2] for m in map(measure, sides))) / len(rows), 12)
                if best is None or gain > best[0]:
                    best = gain, test, sides
        pos = sum(y for _, y in part)
        nodes[node] = (*(best[1] if best else (None, None)), pos, len(part) - pos, pytest.approx(q))
        for i, side in enumerate(best[2] if best else ()):
            grow(side, 2 * node + i, depth + 1)

    grow(rows, 1, 0)
    return nodes


def leaf_probability(nodes, feats):
    node = 1
    while nodes[node][0] is not None:
        node = 2 * node + (feats[nodes[node][0]] == nodes[node][1])
    return nodes[node][4]


@pytest.fixture(scope="module")
def answers():
    rng = random.Random(11)
    rows = []
    for study in (1, 2):
        for i in range(90):
            feats = {v: str(rng.randrange(3)) for v in "abc"}
            rows.append((study, 1000 * study + i, int(rng.random() < (0.7 if feats["a"] == "1" else 0.2)), feats))
    return rows


def test_counted_rows_measure_like_single_ones(spark):
    rows = [(1, s / 4, y) for s, y in ((0, 0), (0, 1), (1, 0), (3, 1), (3, 1), (3, 0), (4, 1))]
    single = spark.createDataFrame(rows, "g int, score double, label int")
    counted = spark.createDataFrame([(*r, n) for r, n in Counter(rows).items()], "g int, score double, label int, n long")
    for measure in (metrics.roc_auc, metrics.average_precision, metrics.threshold_metrics):
        assert measure(counted, ["g"], count="n").collect() == measure(single, ["g"]).collect()
