"""K-means segmentation per study, validity scores and cluster profiles.

Points are rows of standardised traits.  A trait that is NULL throughout a
study is treated as 0 there, which is the same as dropping it, since it then
adds nothing to any distance.

* ``kmeans`` runs every (group, k, restart) at once until no centre moves.
  Each pass hands the centres to the tasks, which assign their points in
  vectorised blocks and return sums per cluster; Spark adds these up.
* ``calinski_harabasz`` needs one aggregation over the points.
* ``silhouette`` sums distances from anchor rows to every point.  In groups of
  up to ``max_anchors`` rows every row is an anchor and the score is exact;
  larger groups use a seeded hash sample of about that many, and report it.

What the driver holds - centres, start points, anchors - is bounded by the
number of groups times a parameter, never by the rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import round_half_even, share_pct
from quire.operators.store import materialize
from quire.session import shuffle_partitions

#: Rows of a group that are compared with its anchors in one part, and in one step.
PART_ROWS, STEP_ROWS = 100_000, 2_000


def _dims(names: list[str]) -> list[Column]:
    return [F.coalesce(F.col(n), F.lit(0.0)) for n in names]


def points(standardized: DataFrame, names: list[str], by: list[str] = ("study_id",),
           keep: list[str] = ()) -> DataFrame:
    """(by..., submission_id, keep..., x0..x{d-1}) with NULL traits as 0."""
    return standardized.select(*by, "submission_id", *keep,
                               *[c.alias(f"x{i}") for i, c in enumerate(_dims(names))])


def _hash_sample(pts: DataFrame, by: list[str], size: int, seed: int) -> DataFrame:
    """About ``size`` rows of each group, all rows of smaller groups; no sort."""
    counts = materialize(pts.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("submission_id")), F.lit(1 << 40)) / float(1 << 40)
    return pts.join(counts, by).filter((F.col("_n") <= size) | (place < F.lit(float(size)) / F.col("_n"))).drop("_n")


# ------------------------------------------------------------------ validity

def calinski_harabasz(pts: DataFrame, d: int, by: list[str] = ("study_id",),
                      cluster: str = "cluster") -> DataFrame:
    """Variance ratio per group: (B / (k - 1)) / (W / (n - k)), 1 dp.

    1.0 when W is 0; NULL when k < 2 or n <= k.  Both variances come from
    counts, sums and squares per cluster.
    """
    by = list(by)
    xs = [f"x{i}" for i in range(d)]
    squares = sum((F.col(x) * F.col(x) for x in xs), F.lit(0.0))
    per = pts.groupBy(*by, cluster).agg(F.count(F.lit(1)).alias("_n"), F.sum(squares).alias("_q"),
                                        *[F.sum(x).alias(x) for x in xs])
    total = per.groupBy(*by).agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum("_q").alias("_q"),
        F.sum(sum((F.col(x) ** 2 for x in xs), F.lit(0.0)) / F.col("_n")).alias("_between"),
        *[F.sum(x).alias(x) for x in xs])
    k, n = F.col("k"), F.col("n")
    within = F.col("_q") - F.col("_between")
    between = F.col("_between") - sum((F.col(x) ** 2 for x in xs), F.lit(0.0)) / n
    score = (F.when((k < 2) | (n <= k), F.lit(None).cast("double"))
             .when(within <= 1e-12 * F.col("_q"), F.lit(1.0))
             .otherwise((between / (k - 1)) / (within / (n - k))))
    return total.select(*by, n.cast("bigint").alias("n"), k.cast("int").alias("k"),
                        round_half_even(score, 1).alias("calinski_harabasz"))


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices."""
    sizes = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    squares = sizes - 2 * (a @ b.T)
    return np.where(squares > 1e-13 * sizes, squares, 0.0)


def silhouette(pts: DataFrame, d: int, by: list[str] = ("study_id",), cluster: str = "cluster",
               max_anchors: int = 2000, seed: int = 1) -> DataFrame:
    """Mean Euclidean silhouette per group, with the number of anchors used.

    Groups are dealt out in parts of about ``PART_ROWS`` rows, and each part
    meets the anchors of its own group only.  A task's memory thus follows
    neither the rows of a group nor the number of groups.
    """
    by = list(by)
    xs = [f"x{i}" for i in range(d)]
    pts = pts.select(*by, "submission_id", cluster, *xs)
    anchors = materialize(_hash_sample(pts, by, max_anchors, seed), "anchors")
    parts = materialize(pts.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("_parts")), "parts")
    dealt = pts.join(parts, by).withColumn("_part", F.pmod(F.xxhash64("submission_id"), F.col("_parts")).cast("int"))
    # New names for equal columns: both sides come from the same tables.
    given = anchors.join(parts.toDF(*by, "_all"), by).select(
        *[F.col(c).alias(c) for c in anchors.columns], F.explode(F.sequence(F.lit(0), F.col("_all") - 1)).alias("_part"))

    def add_up(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        to, found = anchors.sort_values("submission_id"), []
        places, own = to[xs].to_numpy(float), to[cluster].to_numpy()
        for label, members in rows.groupby(cluster):
            x, total = members[xs].to_numpy(float), np.zeros(len(to))
            for first in range(0, len(x), STEP_ROWS):
                total += np.sqrt(_square_distances(x[first:first + STEP_ROWS], places)).sum(axis=0)
            found.append(pd.DataFrame({**{c: rows[c].iloc[0] for c in by}, "_cluster": label, "_anchor": np.arange(len(to)),
                                       "_own": own == label, "_s": total, "_c": len(x)}))
        return pd.concat(found) if found else pd.DataFrame(columns=[*by, "_cluster", "_anchor", "_own", "_s", "_c"])

    keys = ", ".join(f"{c} long" for c in by)
    sums = dealt.groupBy(*by, "_part").cogroup(given.groupBy(*by, "_part")).applyInPandas(
        add_up, f"{keys}, _cluster long, _anchor long, _own boolean, _s double, _c long").groupBy(
        *by, "_anchor", "_cluster", "_own").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    own = F.col("_own")
    per_anchor = sums.groupBy(*by, "_anchor").agg(
        F.max(F.when(own, F.col("_c"))).alias("_nown"), F.max(F.when(own, F.col("_s"))).alias("_sown"),
        F.min(F.when(~own, F.col("_s") / F.col("_c"))).alias("b"),
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    a, b = F.try_divide(F.col("_sown"), F.col("_nown") - 1), F.col("b")
    s = (F.when((F.col("_nown") <= 1) | ((a == 0) & (b == 0)), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b)))
    return per_anchor.groupBy(*by).agg(
        F.max("_n").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_anchors"),
        F.when(F.max("_k") >= 2, F.avg(s)).alias("silhouette"))


# ------------------------------------------------------------------ k-means

@dataclass(frozen=True)
class KMeansSpec:
    """``restarts`` runs per k from different starts; ``pool`` rows per group to start from."""

    ks: tuple[int, ...] = (2, 3, 4, 5, 6)
    restarts: int = 10
    pool: int = 500
    tol: float = 1e-9
    seed: int = 1


def spread_starts(pool: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` different rows, each drawn in proportion to its squared distance from those before."""
    chosen = [pool[rng.integers(len(pool))]]
    while len(chosen) < k:
        nearest = _square_distances(pool, np.array(chosen)).min(axis=1)
        chosen.append(pool[rng.choice(len(pool), p=nearest / nearest.sum())])
    return np.array(chosen)


def settled_starts(pool: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Spread starts, moved until they settle on the pool alone; few passes over all rows then remain."""
    centres = spread_starts(pool, k, rng)
    while True:
        label = _square_distances(pool, centres).argmin(axis=1)
        after = np.array([pool[label == i].mean(axis=0) if (label == i).any() else centres[i] for i in range(k)])
        if np.abs(after - centres).max() <= 1e-9:
            return after
        centres = after


def start_centres(pts: DataFrame, by: list[str], xs: list[str], spec: KMeansSpec) -> DataFrame:
    """Settled starts of every run, worked out in one task per group from a bounded pool of its rows.

    One row per (group, k, restart, cluster).  Each run has a random stream of
    its own, so a k gets the same starts whatever other ks are asked for.  If
    the pool of a group has too few different points, others are looked up
    among all its rows.
    """
    most = max(spec.ks)
    pool = materialize(_hash_sample(pts, by, spec.pool, spec.seed), "start-pool")
    alike = pool.groupBy(*by).agg(F.count_distinct(*xs).alias("_n")).filter(F.col("_n") < most).select(*by)
    first = Window.partitionBy(*by).orderBy("submission_id")
    others = (pts.join(alike, by, "left_semi").groupBy(*by, *xs).agg(F.min("submission_id").alias("submission_id"))
              .withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= most).drop("_r"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        group = [int(rows[c].iloc[0]) for c in by]
        points = rows.sort_values("submission_id")[xs].to_numpy(float)
        different, found = len(np.unique(points, axis=0)), []
        for k in (k for k in spec.ks if k <= different):
            for restart in range(spec.restarts):
                rng = np.random.default_rng([spec.seed, k, restart, *(g & (1 << 64) - 1 for g in group)])
                centres = settled_starts(points, k, rng)
                found += [(*group, k, restart, i, *centre) for i, centre in enumerate(centres.tolist())]
        return pd.DataFrame(found, columns=[*by, "k", "restart", "cluster", *xs])

    return pool.unionByName(others).groupBy(*by).applyInPandas(settle, ", ".join(
        [f"{c} long" for c in by] + ["k int, restart int, cluster int"] + [f"{x} double" for x in xs]))


def _cluster_sums(pts: DataFrame, by: list[str], xs: list[str], centres: dict[tuple, np.ndarray]) -> pd.DataFrame:
    """Size, coordinate sums and inertia of every cluster when points join their nearest centre.

    ``centres`` maps (group..., k, restart) to a matrix of centres.
    """
    runs: dict[tuple, list] = {}
    for key, matrix in centres.items():
        runs.setdefault(key[:-2], []).append((key[-2:], matrix))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby(by):
                group = tuple(int(g) for g in group)
                own = runs.get(group)
                if own is None:
                    continue
                x = rows[xs].to_numpy(float)
                distances = _square_distances(x, np.concatenate([matrix for _, matrix in own]))
                member, row, at = np.zeros_like(distances), np.arange(len(x)), 0
                for _, matrix in own:
                    member[row, at + distances[:, at:at + len(matrix)].argmin(axis=1)] = 1
                    at += len(matrix)
                found = np.column_stack([member.sum(axis=0), member.T @ x, (member * distances).sum(axis=0)])
                sums[group] = sums[group] + found if group in sums else found
        if sums:
            keys = np.array([(*group, *run, i) for group in sums for run, matrix in runs[group] for i in range(len(matrix))])
            yield pd.DataFrame(np.column_stack([keys, np.concatenate(list(sums.values()))]), columns=columns)

    columns = [*by, "k", "restart", "cluster", "n", *xs, "inertia"]
    # Keys travel as doubles beside the sums; group ids beyond 2**53 would need a column of their own.
    summed = pts.mapInPandas(add_up, ", ".join(f"{c} double" for c in columns)).groupBy(
        *by, "k", "restart", "cluster").agg(*[F.sum(c).alias(c) for c in ["n", *xs, "inertia"]])
    return summed.toPandas()  # one row per cluster of a run


def kmeans(pts: DataFrame, d: int, spec: KMeansSpec = KMeansSpec(),
           by: list[str] = ("study_id",)) -> tuple[DataFrame, DataFrame]:
    """Best-of-restarts k-means for every k in ``spec.ks`` and every group.

    Returns (assignments, solutions): assignments (by..., k, submission_id,
    cluster) with clusters numbered 1..k by size (largest first, then by
    centre), and solutions (by..., k, restart, inertia) of the kept runs.
    Every run goes on until no centre moves by more than ``spec.tol``.  A
    cluster left without points keeps its centre.  Groups with fewer than k
    different points have no solution for that k.
    """
    by, spark = list(by), pts.sparkSession
    xs = [f"x{i}" for i in range(d)]
    # Rows of a group lie together, so a task meets few groups and few centres.
    pts = materialize(pts.select(*by, "submission_id", *xs).repartitionByRange(
        shuffle_partitions(spark), *by, "submission_id").sortWithinPartitions(*by), "kmeans-points")
    starts = start_centres(pts, by, xs, spec).toPandas()  # centres only
    centres = {tuple(map(int, key)): rows.sort_values("cluster")[xs].to_numpy(float)
               for key, rows in starts.groupby([*by, "k", "restart"])}
    inertia, sizes, moving = {}, {}, dict(centres)
    while moving:
        sums = _cluster_sums(pts, by, xs, moving).sort_values([*by, "k", "restart", "cluster"]).to_numpy(float)
        keys, moved = sums[:, :len(by) + 2], {}
        ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for rows in np.split(sums, ends) if len(sums) else ():
            key, (at, n, *_) = tuple(int(v) for v in rows[0, :len(by) + 2]), rows[:, len(by) + 2:].T
            after, at = centres[key].copy(), at.astype(int)
            after[at[n > 0]] = (rows[:, len(by) + 4:-1] / np.maximum(n, 1)[:, None])[n > 0]
            sizes[key] = np.zeros(len(after))
            sizes[key][at] = n
            inertia[key] = float(rows[:, -1].sum())
            if np.abs(after - centres[key]).max() > spec.tol:
                moved[key] = after
            centres[key] = after
        moving = moved

    best: dict[tuple, tuple] = {}
    for key in sorted(inertia):
        if key[:-1] not in best or inertia[key] < inertia[best[key[:-1]]]:
            best[key[:-1]] = key
    ordered: dict[tuple, list] = {}
    for solution, key in best.items():
        order = sorted(range(len(centres[key])), key=lambda i: (-sizes[key][i], centres[key][i].tolist()))
        ordered.setdefault(solution[:-1], []).append((solution[-1], centres[key][order]))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby(by):
                group = tuple(int(g) for g in group)
                for k, matrix in ordered.get(group, ()):
                    nearest = _square_distances(rows[xs].to_numpy(float), matrix).argmin(axis=1)
                    yield pd.DataFrame({**dict(zip(by, group)), "k": k, "submission_id": rows["submission_id"],
                                        "cluster": nearest + 1})

    keys = ", ".join(f"{c} long" for c in by)
    solutions = spark.createDataFrame([(*key, inertia[key]) for key in best.values()],
                                      f"{keys}, k int, restart int, inertia double")
    return pts.mapInPandas(assign, f"{keys}, k int, submission_id long, cluster int"), solutions


def select_best_k(validity: DataFrame, by: list[str] = ("study_id",)) -> DataFrame:
    """The k with the highest silhouette rounded to 3 dp; the smaller k on ties."""
    by = list(by)
    order = Window.partitionBy(*by).orderBy(round_half_even(F.col("silhouette"), 3).desc_nulls_last(), "k")
    return validity.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")


# ------------------------------------------------------------------ profiles

@dataclass(frozen=True)
class Rate:
    """100 * rows whose code equals ``true_code`` / rows with a valid code."""

    name: str
    variable: str
    true_code: str
    valid_codes: tuple[str, ...] = ()


def cluster_profile(rows: DataFrame, rates: list[Rate], means: list[str],
                    by: list[str] = ("study_id",), cluster: str = "cluster") -> DataFrame:
    """Per cluster: size, share of the group, answer rates (1 dp), raw trait means (2 dp).

    ``rows`` holds one row per member with the rate variables as codes and
    the un-imputed traits; NULL traits are skipped in the means.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("n")]
    for r in rates:
        code = F.col(r.variable)
        valid = code.isin(*r.valid_codes) if r.valid_codes else code.isNotNull()
        aggs.append(share_pct(F.count_if(valid & (code == r.true_code)), F.count_if(valid)).alias(r.name))
    aggs += [F.avg(m).alias(m) for m in means]
    per = rows.groupBy(*by, cluster).agg(*aggs)
    total = F.sum("n").over(Window.partitionBy(*by))
    return per.select(*by, F.col(cluster).cast("int").alias("cluster"), F.col("n").cast("bigint"),
                      round_half_even(share_pct(F.col("n"), total), 1).alias("sample_pct"),
                      *[round_half_even(F.col(r.name), 1).alias(r.name) for r in rates],
                      *[round_half_even(F.col(m), 2).alias(m) for m in means])


def standardized_profile(rows: DataFrame, names: list[str], by: list[str] = ("study_id",),
                         cluster: str = "cluster") -> DataFrame:
    """Mean of each standardised trait per cluster, 2 dp (NULL if NULL throughout)."""
    by = list(by)
    per = rows.groupBy(*by, cluster).agg(*[F.avg(n).alias(n) for n in names])
    return per.select(*by, F.col(cluster).cast("int").alias("cluster"),
                      *[round_half_even(F.col(n), 2).alias(n) for n in names])
