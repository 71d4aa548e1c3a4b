"""Cross-validation and grid search of the tree, all models in one job.

Every (criterion, min_leaf, held-out fold) tree is grown together by
``fit_trees``; each depth of the grid is read off the deepest tree.  Fitting
also counts the held-out rows of every leaf.  All rows of a leaf share its
score, so the seven metrics of each (config, fold) come from these counts.
Only the selected configuration scores the labelled rows one by one, each by
the tree that did not train on it.  The same folds choose and report the model, so the reported
scores are optimistic, as in any tune-and-report-on-the-same-folds study.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import metrics, tree
from quire.operators.store import materialize

SEVEN = ["roc_auc", "average_precision", "accuracy", "balanced_accuracy", "precision", "recall", "f1"]
CONFIG = ["criterion", "max_depth", "min_samples_leaf"]


@dataclass(frozen=True)
class Grid:
    criteria: tuple[str, ...] = ("gini", "entropy")
    depths: tuple[int, ...] = (2, 3, 4, 5)
    min_leaves: tuple[int, ...] = (20, 35, 50)
    k: int = 5

    def configs(self) -> list[tuple[str, int, int]]:
        """Grid order: criterion, then depth, then minimum leaf (last varies fastest)."""
        return [(c, d, m) for c in self.criteria for d in self.depths for m in self.min_leaves]


DEFAULT_GRID = Grid()


def tree_table(groups: DataFrame, by: list[str], criteria, min_leaves, folds) -> DataFrame:
    """One row per (group, tree): every criterion x min_leaf x held-out fold."""
    specs = [(c, m, f) for f in folds for c in criteria for m in min_leaves]
    arr = F.array(*[F.struct(F.lit(i).alias("tree_id"), F.lit(f).alias("fold_out"),
                             F.lit(c).alias("criterion"), F.lit(m).alias("min_leaf"))
                    for i, (c, m, f) in enumerate(specs)])
    return groups.select(*by, F.inline(arr))


def model_rows(table: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """(study_id, submission_id, keep..., label, feats) for the tree fitter."""
    return table.select("study_id", "submission_id", *keep, "label", tree.feature_map(table, features).alias("feats"))


def held_out_scores(nodes: DataFrame, depth: int) -> DataFrame:
    """Nodes that are leaves at ``depth``, as ``n`` held-out rows of one ``score`` and ``label``."""
    leaves = nodes.filter((F.col("depth") == depth) | ((F.col("depth") < depth) & F.col("variable").isNull()))
    return leaves.select("*", F.col("probability").alias("score"), F.inline(F.array(
        F.struct(F.lit(1).alias("label"), F.col("held_pos").alias("n")),
        F.struct(F.lit(0).alias("label"), F.col("held_neg").alias("n"))))).filter("n > 0")


@dataclass
class CrossValidation:
    """Everything a tuned study needs, as DataFrames."""

    rows: DataFrame
    nodes: DataFrame
    trees: DataFrame
    fold_metrics: DataFrame
    tuning: DataFrame
    best: DataFrame


def cross_validate_grid(rows: DataFrame, grid: Grid = DEFAULT_GRID,
                        by: list[str] = ("study_id",)) -> CrossValidation:
    """Fit the grid on every fold split plus the full data, score out of fold, summarise."""
    by = list(by)
    groups = rows.select(*by).distinct()
    folds = list(range(0, grid.k + 1))
    trees = materialize(tree_table(groups, by, grid.criteria, grid.min_leaves, folds), "cv-trees")
    max_depth = max(grid.depths)
    nodes = materialize(tree.fit_trees(rows, trees, by, max_depth), "cv-nodes")
    held_out = nodes.join(trees.filter("fold_out > 0").select(
        *by, "tree_id", "criterion", F.col("min_leaf").alias("min_samples_leaf"), F.col("fold_out").alias("fold")), by + ["tree_id"])
    keys = by + CONFIG + ["fold"]
    scores = materialize(reduce(DataFrame.unionByName, [
        held_out_scores(held_out, d).withColumn("max_depth", F.lit(d)).select(*keys, "score", "label", "n")
        for d in grid.depths]), "cv-scores")
    auc = metrics.roc_auc(scores, keys, count="n").select(*keys, "roc_auc")
    ap = metrics.average_precision(scores, keys, count="n").select(*keys, "average_precision")
    thr = metrics.threshold_metrics(scores, keys, count="n").select(*keys, *metrics.METRICS)
    fold_metrics = materialize(auc.join(ap, keys).join(thr, keys), "cv-fold-metrics")
    tuning = metrics.fold_summary(fold_metrics, by + CONFIG, SEVEN).drop("n_groups")
    index = F.lit(0)
    for i, (c, d, m) in enumerate(grid.configs()):
        index = F.when((F.col("criterion") == c) & (F.col("max_depth") == d)
                       & (F.col("min_samples_leaf") == m), F.lit(i)).otherwise(index)
    tuning = materialize(tuning.withColumn("grid_index", index), "cv-tuning")
    order = Window.partitionBy(*by).orderBy(F.col("roc_auc_mean").desc(),
                                            F.col("balanced_accuracy_mean").desc(),
                                            F.col("f1_mean").desc(), F.col("grid_index"))
    best = tuning.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")
    return CrossValidation(rows, nodes, trees, fold_metrics, tuning, best)


def selected_scores(cv: CrossValidation, by: list[str] = ("study_id",)) -> DataFrame:
    """Out-of-fold score of every row under its group's selected configuration."""
    by = list(by)
    chosen = cv.trees.filter("fold_out > 0").withColumnsRenamed({"min_leaf": "min_samples_leaf", "fold_out": "fold"}).join(
        cv.best.select(*by, *CONFIG), by + ["criterion", "min_samples_leaf"])
    nodes = cv.nodes.join(chosen.select(*by, "tree_id", "max_depth"), by + ["tree_id"]).filter("depth <= max_depth")
    # Written first: its true size tells Spark to broadcast it.
    cut = materialize(nodes.withColumn("variable", F.when(F.col("depth") < F.col("max_depth"), F.col("variable"))), "cv-selected")
    deepest = cut.agg(F.max("depth")).first()[0] or 0
    routed = tree.route(cv.rows.join(chosen.select(*by, "fold", "tree_id"), by + ["fold"]), cut, by, deepest)
    return tree.leaf_scores(routed.drop("feats"), cut, by, deepest)


def selected_tree(cv: CrossValidation, by: list[str] = ("study_id",)) -> DataFrame:
    """Node table of the selected configuration refitted on all labelled rows."""
    by = list(by)
    full = cv.trees.filter(F.col("fold_out") == 0).select(
        *by, "tree_id", "criterion", F.col("min_leaf").alias("min_samples_leaf"))
    chosen = full.join(cv.best.select(*by, *CONFIG), by + ["criterion", "min_samples_leaf"])
    nodes = cv.nodes.join(chosen.select(*by, "tree_id", "max_depth"), by + ["tree_id"])
    cut = nodes.filter(F.col("depth") <= F.col("max_depth"))
    at_cut = F.col("depth") == F.col("max_depth")
    return cut.select(*by, "node_id", "depth",
                      F.when(at_cut, None).otherwise(F.col("variable")).alias("variable"),
                      F.when(at_cut, None).otherwise(F.col("code")).alias("code"),
                      "n_pos", "n_neg",
                      F.when(at_cut, None).otherwise(F.col("gain")).alias("gain"),
                      "probability", "conditions")


def next_wave_metrics(rows: DataFrame, spec: tree.TreeSpec) -> DataFrame:
    """Metrics of every wave's rows under a tree fitted on all earlier waves of the study.

    ``rows`` has (study_id, submission_id, wave, label, feats).  One row per
    study and wave that has earlier rows.  Scores are rounded to nine decimals,
    so that equal shares worked out in different leaves count as ties.
    """
    by = ["study_id", "wave"]
    waves = rows.select(*by).distinct()
    first = waves.groupBy("study_id").agg(F.min("wave").alias("first"))
    tested = materialize(waves.join(first, "study_id").filter("wave > first").drop("first"), "tested-waves")
    seen = rows.withColumnRenamed("wave", "seen").join(tested, "study_id").filter("seen <= wave")
    # Fold 1 is the tested wave, which its tree never sees.
    split = materialize(seen.select(*by, "submission_id", "label", "feats",
                                    F.when(F.col("seen") == F.col("wave"), 1).otherwise(2).alias("fold")), "waves-split")
    trees = tree_table(tested, by, [spec.criterion], [spec.min_leaf], [1])
    nodes = materialize(tree.fit_trees(split, trees, by, spec.max_depth), "wave-nodes")
    scored = materialize(held_out_scores(nodes, spec.max_depth).select(
        *by, "label", "n", F.round("score", 9).alias("score")), "wave-scores")
    sizes = split.groupBy(*by).agg(F.count_if(F.col("fold") == 2).alias("n_train"), F.count_if(F.col("fold") == 1).alias("n_test"))
    return (sizes.join(metrics.roc_auc(scored, by, count="n"), by)
            .join(metrics.average_precision(scored, by, count="n").select(*by, "average_precision"), by)
            .join(metrics.threshold_metrics(scored, by, count="n").select(*by, *metrics.METRICS), by)
            .select(*by, "n_train", "n_test", "n_positive", *SEVEN))
