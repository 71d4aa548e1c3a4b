"""K-means, validity scores and trait scaling against plain numpy on made-up points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import cluster as K
from quire.operators import traits as T
from quire.plans import clustering


@pytest.fixture(scope="module")
def blobs(spark):
    """Six separate blobs in study 1, three in study 2, and one repeated point in study 3."""
    rng = np.random.default_rng(5)
    rows = [(1, i, *(np.array([10.0 * (i % 6), 5.0 * (i % 2)]) + rng.normal(0, 0.3, 2)).tolist()) for i in range(120)]
    rows += [(2, 1000 + i, *(np.array([8.0 * (i % 3), 0.0]) + rng.normal(0, 0.3, 2)).tolist()) for i in range(60)]
    rows += [(3, 2000 + i, 1.0, 1.0) for i in range(5)]
    return spark.createDataFrame(rows, "study_id long, submission_id long, x0 double, x1 double")


@pytest.fixture(scope="module")
def fitted(blobs):
    assignments, solutions = K.kmeans(blobs, 2, K.KMeansSpec(restarts=5))
    return assignments.toPandas(), solutions.toPandas()


def test_every_k_has_k_clusters(fitted):
    assignments, _ = fitted
    found = assignments.groupby(["study_id", "k"])["cluster"].agg(["nunique", "max"]).reset_index()
    assert set(zip(found["study_id"], found["k"])) == {(s, k) for s in (1, 2) for k in range(2, 7)}
    assert (found["nunique"] == found["k"]).all() and (found["max"] == found["k"]).all()


def test_solutions_are_settled_and_match_inertia(blobs, fitted):
    assignments, solutions = fitted
    points = blobs.toPandas()
    for (study, k), rows in assignments.merge(points, on=["study_id", "submission_id"]).groupby(["study_id", "k"]):
        x, label = rows[["x0", "x1"]].to_numpy(), rows["cluster"].to_numpy()
        centres = np.array([x[label == c].mean(axis=0) for c in range(1, k + 1)])
        distances = ((x[:, None] - centres) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) + 1 == label).all()  # one more plain step changes nothing
        kept = solutions[(solutions["study_id"] == study) & (solutions["k"] == k)]["inertia"].item()
        assert kept == pytest.approx(distances.min(axis=1).sum())
        sizes = np.bincount(label)[1:]
        assert (np.diff(sizes) <= 0).all()


def test_blobs_are_found_by_validity(blobs, fitted, spark):
    labels = spark.createDataFrame(fitted[0])
    points = blobs.join(labels, ["study_id", "submission_id"]).withColumnRenamed("k", "solution")
    scores = K.silhouette(points, 2, ["study_id", "solution"]).withColumnRenamed("solution", "k")
    best = {r["study_id"]: r["k"] for r in K.select_best_k(scores).collect()}
    assert best == {1: 6, 2: 3}


def test_silhouette_and_variance_ratio_match_plain_numpy(blobs):
    labelled = blobs.withColumn("cluster", (F.col("submission_id") % 3).cast("int"))
    exact = {r["study_id"]: r for r in K.silhouette(labelled, 2).collect()}
    sampled = {r["study_id"]: r for r in K.silhouette(labelled, 2, max_anchors=60).collect()}
    ratio = {r["study_id"]: r["calinski_harabasz"] for r in K.calinski_harabasz(labelled, 2).collect()}
    for study, rows in labelled.toPandas().groupby("study_id"):
        x, label = rows[["x0", "x1"]].to_numpy(), rows["cluster"].to_numpy()
        distances = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
        parts = []
        for i in range(len(x)):
            own = label == label[i]
            a = distances[i, own].sum() / max(own.sum() - 1, 1)
            b = min(distances[i, label == c].mean() for c in set(label) - {label[i]})
            parts.append(0 if own.sum() == 1 or a == b == 0 else (b - a) / max(a, b))
        assert exact[study]["silhouette"] == pytest.approx(np.mean(parts), abs=1e-6)
        assert exact[study]["n_anchors"] == exact[study]["n"] == len(x)
        assert sampled[study]["silhouette"] == pytest.approx(np.mean(parts), abs=0.1)
        within = sum(((x[label == c] - x[label == c].mean(axis=0)) ** 2).sum() for c in set(label))
        between = ((x - x.mean(axis=0)) ** 2).sum() - within
        expected = 1.0 if within < 1e-9 else between / 2 / (within / (len(x) - 3))
        assert ratio[study] == pytest.approx(expected, abs=0.051)


def test_medians_and_scaling(spark):
    rows = [(1, 1, 1.0, None, "a"), (2, 1, 4.0, None, "b"), (3, 1, None, None, "c"), (4, 1, 2.0, None, "d"),
            (5, 2, 7.0, 1.0, "e"), (6, 2, 7.0, 3.0, "f")]
    table = spark.createDataFrame(rows, "submission_id long, study_id long, t double, u double, kept string")
    filled = T.impute_median(table, ["t", "u"])
    assert {r["submission_id"]: r["t"] for r in filled.collect()} == {1: 1.0, 2: 4.0, 3: 2.0, 4: 2.0, 5: 7.0, 6: 7.0}
    scaled = {r["submission_id"]: (r["t"], r["u"], r["kept"]) for r in T.standardize(filled, ["t", "u"]).collect()}
    spread = np.std([1.0, 4.0, 2.0, 2.0])
    assert scaled[2] == (pytest.approx((4.0 - 2.25) / spread), None, "b")
    assert scaled[5] == (0.0, -1.0, "e") and scaled[6] == (0.0, 1.0, "f")


def test_silhouette_is_exact_up_to_two_thousand_rows(spark):
    rows = spark.range(2000).selectExpr("1L as study_id", "id as submission_id", "cast(id % 2 as int) as cluster",
                                        "cast(id % 2 * 9 + id % 7 as double) as x0")
    assert K.silhouette(rows, 1).first()["n_anchors"] == 2000


def test_one_k_gives_the_same_clusters_as_all_ks(blobs, fitted):
    alone = K.kmeans(blobs, 2, K.KMeansSpec(ks=(3,), restarts=5))[0].toPandas()
    together = fitted[0][fitted[0]["k"] == 3]
    order = ["study_id", "submission_id"]
    assert (alone.sort_values(order)["cluster"].to_numpy() == together.sort_values(order)["cluster"].to_numpy()).all()


def test_rare_points_are_found_as_starts(spark):
    rows = spark.range(30_000).selectExpr("1L as study_id", "id as submission_id",
                                          "cast(if(id in (7, 12345), id, 0) as double) as x0")
    found = K.kmeans(rows, 1, K.KMeansSpec(ks=(2, 3, 4), restarts=2, pool=20))[0]
    sizes = {(r["k"], r["cluster"]): r["count"] for r in found.groupBy("k", "cluster").count().collect()}
    assert {k for k, _ in sizes} == {2, 3} and sizes[(3, 1)] == 29_998 and sizes[(3, 3)] == 1


def test_silhouette_in_parts_equals_the_whole(blobs, monkeypatch):
    labelled = blobs.withColumn("cluster", (F.col("submission_id") % 3).cast("int"))
    whole = {r["study_id"]: r["silhouette"] for r in K.silhouette(labelled, 2).collect()}
    monkeypatch.setattr(K, "PART_ROWS", 25)
    assert {r["study_id"]: r["silhouette"] for r in K.silhouette(labelled, 2).collect()} == pytest.approx(whole)


def test_profile_describes_the_three_clusters_of_the_sweep(spark, small):
    s = clustering.Segmentation(spark, small)
    rows = s.t.profile_rows(s.assignments.filter("k = 3"))
    expected = clustering.K.cluster_profile(rows, clustering.PROFILE_RATES, clustering.PROFILE_MEANS).collect()
    assert sorted(clustering.kmeans_cluster_profile(spark, small).collect()) == sorted(expected)


def test_tasks_meet_few_groups(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i % 20, i, *map(float, rng.normal(size=2))) for i in range(2000)]
    passes, add_up = [], K._cluster_sums
    monkeypatch.setattr(K, "_cluster_sums", lambda pts, *given: passes.append(pts) or add_up(pts, *given))
    K.kmeans(spark.createDataFrame(rows, "study_id long, submission_id long, x0 double, x1 double"), 2,
                   K.KMeansSpec(ks=(2,), restarts=2))
    met = passes[0].groupBy("study_id", F.input_file_name()).count()
    assert met.count() < 20 + 8 and met.agg(F.sum("count")).first()[0] == 2000
