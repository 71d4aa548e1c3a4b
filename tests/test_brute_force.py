"""Operators checked against brute-force Python on small rows built here.

The rows are made up for the tests and include ties, empty classes,
singleton clusters and NULLs.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell, normalise_code, numeric_clean, round_half_even
from quire.operators import cluster as K
from quire.operators import metrics as M


def _scored(spark, rows):
    return spark.createDataFrame([Row(g=g, score=s, label=y) for g, s, y in rows],
                                 "g INT, score DOUBLE, label INT")


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_ap(pairs):
    big_p = sum(y for _, y in pairs)
    if big_p == 0:
        return None
    out = 0.0
    for t in sorted({s for s, _ in pairs}, reverse=True):
        pos_t = sum(1 for s, y in pairs if s == t and y == 1)
        above = [(s, y) for s, y in pairs if s >= t]
        out += (pos_t / big_p) * (sum(y for _, y in above) / len(above))
    return out


@pytest.fixture(scope="module")
def scored_rows():
    rng = random.Random(7)
    rows = []
    for g in range(4):
        n = [1, 9, 40, 60][g]
        for _ in range(n):
            rows.append((g, rng.choice([0.0, 0.1, 0.5, 0.5, 0.7, 1.0]), rng.random() < 0.3))
    rows.append((5, 0.3, 0))  # a group with no positives
    return [(g, s, int(y)) for g, s, y in rows]


def test_roc_auc_and_average_precision(spark, scored_rows):
    df = _scored(spark, scored_rows)
    auc = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"]).collect()}
    ap = {r.g: r.average_precision for r in M.average_precision(df, ["g"]).collect()}
    for g in {g for g, _, _ in scored_rows}:
        pairs = [(s, y) for gg, s, y in scored_rows if gg == g]
        want_auc, want_ap = _brute_auc(pairs), _brute_ap(pairs)
        assert (auc[g] is None) == (want_auc is None)
        if want_auc is not None:
            assert auc[g] == pytest.approx(want_auc, abs=1e-12)
        assert (ap[g] is None) == (want_ap is None)
        if want_ap is not None:
            assert ap[g] == pytest.approx(want_ap, abs=1e-12)


def test_threshold_and_confusion(spark, scored_rows):
    df = _scored(spark, scored_rows)
    th = {r.g: r for r in M.threshold_metrics(df, ["g"]).collect()}
    cm = {(r.g, r.actual): (r.predicted_0, r.predicted_1) for r in M.confusion_matrix(df, ["g"]).collect()}
    for g in th:
        pairs = [(s, y) for gg, s, y in scored_rows if gg == g]
        tp = sum(1 for s, y in pairs if s > 0.5 and y)
        fp = sum(1 for s, y in pairs if s > 0.5 and not y)
        assert (th[g].tp, th[g].fp) == (tp, fp)
        assert th[g].tn + th[g].fn + tp + fp == len(pairs)
        ge = [(s >= 0.5, y) for s, y in pairs]
        assert cm[(g, 1)] == (sum(1 for p, y in ge if y and not p), sum(1 for p, y in ge if y and p))
        assert cm[(g, 0)] == (sum(1 for p, y in ge if not y and not p), sum(1 for p, y in ge if not y and p))


def _points(spark, pts):
    return spark.createDataFrame(
        [Row(g=g, submission_id=i, cluster=c, x0=x, x1=y) for i, (g, c, x, y) in enumerate(pts)],
        "g INT, submission_id BIGINT, cluster INT, x0 DOUBLE, x1 DOUBLE")


def _brute_silhouette(pts):
    out = []
    for i, (c, x, y) in enumerate(pts):
        own = [math.dist((x, y), (x2, y2)) for j, (c2, x2, y2) in enumerate(pts) if c2 == c and j != i]
        if not own:
            out.append(0.0)
            continue
        a = sum(own) / len(own)
        others = {}
        for c2, x2, y2 in pts:
            if c2 != c:
                others.setdefault(c2, []).append(math.dist((x, y), (x2, y2)))
        b = min(sum(v) / len(v) for v in others.values())
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return sum(out) / len(out)


def test_silhouette_and_variance_ratio(spark):
    rng = random.Random(3)
    pts = [(1, rng.choice([1, 2, 3]), rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(30)]
    pts += [(1, 4, 5.0, 5.0)]  # a singleton cluster
    df = _points(spark, pts)
    sil = K.silhouette(df, 2, ["g"]).collect()[0]
    want = _brute_silhouette([(c, x, y) for _, c, x, y in pts])
    assert sil.n_anchors == sil.n == len(pts)
    assert sil.silhouette == pytest.approx(want, abs=1e-9)
    ch = K.calinski_harabasz(df, 2, ["g"]).collect()[0]
    n, clusters = len(pts), sorted({c for _, c, _, _ in pts})
    mean = [sum(p[i + 2] for p in pts) / n for i in range(2)]
    big_b = big_w = 0.0
    for c in clusters:
        members = [p for p in pts if p[1] == c]
        cm = [sum(p[i + 2] for p in members) / len(members) for i in range(2)]
        big_b += len(members) * sum((cm[i] - mean[i]) ** 2 for i in range(2))
        big_w += sum(sum((p[i + 2] - cm[i]) ** 2 for i in range(2)) for p in members)
    k = len(clusters)
    assert ch.calinski_harabasz == pytest.approx(round((big_b / (k - 1)) / (big_w / (n - k)), 1), abs=1e-9)


def test_cell_cleaning_edge_cases(spark):
    # Raw cells as exports deliver them (made up): padding, tokens, float codes.
    cells = [None, "", "NA", " NA ", "nan", " nan ", "None", " 3 ", "03", "4.0", "-0.0",
             "98.0", "4.5", "#N/A", "null", "abc", "1e1"]
    df = spark.createDataFrame([(c,) for c in cells], "x STRING")
    out = df.select(clean_cell("x").alias("c"), normalise_code("x").alias("n"),
                    numeric_clean("x").alias("v")).collect()
    assert [r.c for r in out] == [None, None, None, "NA", None, None, None, "3", "03", "4.0", "-0.0",
                                  "98.0", "4.5", None, None, "abc", "1e1"]
    assert [r.n for r in out][8:12] == ["03", "4", "0", "98"]
    assert [r.v for r in out][7:13] == [3.0, 3.0, 4.0, 0.0, None, 4.5]
    assert [r.v for r in out][15:] == [None, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-2.5,), (None,)], "x DOUBLE")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got[:2] == [0.12, 0.14]
    got0 = [r.r for r in df.select(round_half_even(F.col("x"), 0).alias("r")).collect()]
    assert got0[2:] == [2.0, -2.0, None]
