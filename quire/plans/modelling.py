"""Jobs that fit, score, explain and tune the class-balanced tree per study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.codes import round_half_even
from quire.operators import folds as fold_ops
from quire.operators import logistic, metrics, target, traits, tree, tuning
from quire.operators.store import materialize
from quire.plans.data import StudyData

SEED = 1
DEFAULT_TREE = tree.TreeSpec("gini", 3, 20)


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Fold 1..k for every labelled row, stratified by class within each study."""
    d = StudyData(spark, folder)
    rows = d.supervised().select("submission_id", "study_id", "label")
    return fold_ops.stratified_folds(rows, ["study_id"], k, seed)


def _single_tree(d: StudyData, spec: tree.TreeSpec, restricted: bool = False):
    table = d.supervised(restricted)
    feats = [f for f in d.roles.model_features if not (restricted and f in d.roles.direct)]
    rows = materialize(tuning.model_rows(table, feats, [F.lit(1).alias("fold")]), "tree-input")
    groups = rows.select("study_id").distinct()
    trees = tuning.tree_table(groups, ["study_id"], [spec.criterion], [spec.min_leaf], [0])
    nodes = materialize(tree.fit_trees(rows, trees, ["study_id"], spec.max_depth), "tree-nodes")
    return rows, nodes


def fit_tree(spark: SparkSession, folder: str, spec: tree.TreeSpec = DEFAULT_TREE) -> DataFrame:
    """Node table of one class-balanced, unpruned tree per study (all labelled rows)."""
    _, nodes = _single_tree(StudyData(spark, folder), spec)
    return nodes.select("study_id", "node_id", "depth", "variable", "code", "n_pos", "n_neg",
                        "gain", "probability")


def score_tree(spark: SparkSession, folder: str, spec: tree.TreeSpec = DEFAULT_TREE) -> DataFrame:
    """Leaf and class-balanced probability of every labelled row under its study tree."""
    rows, nodes = _single_tree(StudyData(spark, folder), spec)
    keyed = rows.withColumn("tree_id", F.lit(0))
    routed = tree.route(keyed, nodes, ["study_id"], spec.max_depth)
    scored = tree.leaf_scores(routed, nodes, ["study_id"], spec.max_depth)
    return scored.select("submission_id", "study_id", F.col("leaf").alias("node_id"),
                         F.col("score").alias("probability"),
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def feature_importances(spark: SparkSession, folder: str,
                        spec: tree.TreeSpec = DEFAULT_TREE) -> DataFrame:
    """Gain share of each (variable, code) in the study tree, with its value label."""
    d = StudyData(spark, folder)
    _, nodes = _single_tree(d, spec)
    return decode_importances(tree.importances(nodes, ["study_id"]), d.value_labels)


def decode_importances(imp: DataFrame, labels: DataFrame) -> DataFrame:
    """Round to 3 dp (after the > 0 filter) and attach the value label or the code."""
    lab = labels.select("study_id", "variable", "code", F.col("value_label").alias("_vl"),
                        F.lit(True).alias("_has"))
    j = imp.join(lab, ["study_id", "variable", "code"], "left")
    return j.select("study_id", "variable", "code",
                    F.when(F.col("_has"), F.col("_vl")).otherwise(F.col("code")).alias("value_label"),
                    round_half_even(F.col("importance"), 3).alias("importance"))


def tree_rules(spark: SparkSession, folder: str, spec: tree.TreeSpec = DEFAULT_TREE) -> DataFrame:
    """Each leaf of the study tree as its path conditions, rows and predicted class."""
    _, nodes = _single_tree(StudyData(spark, folder), spec)
    return leaf_rules(nodes)


def leaf_rules(nodes: DataFrame) -> DataFrame:
    leaves = nodes.filter(F.col("variable").isNull())
    return leaves.select("study_id", "node_id", "conditions",
                         (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_rows"),
                         "probability", (F.col("probability") > 0.5).cast("int").alias("class_label"))


# ------------------------------------------------------------------ tuning

def folded_rows(d: StudyData, k: int = tuning.DEFAULT_GRID.k, seed: int = SEED) -> DataFrame:
    """Labelled rows with all their features and their fold, written once for any number of searches."""
    rows = materialize(tuning.model_rows(d.supervised(), list(d.roles.model_features)), "cv-answers")
    return materialize(fold_ops.stratified_folds(rows, ["study_id"], k, seed), "cv-input")


def tuned(d: StudyData, restricted: bool = False, grid: tuning.Grid = tuning.DEFAULT_GRID,
          seed: int = SEED, rows: DataFrame | None = None) -> tuning.CrossValidation:
    """Search the grid on ``rows`` of ``folded_rows``, which are made when not given."""
    rows = folded_rows(d, grid.k, seed) if rows is None else rows
    if restricted:
        rows = rows.withColumn("feats", F.map_filter("feats", lambda variable, _: ~variable.isin(list(d.roles.direct))))
    return tuning.cross_validate_grid(rows, grid)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Seven metrics per fold of the default tree (gini, depth 3, min leaf 20)."""
    grid = tuning.Grid(("gini",), (3,), (20,))
    cv = tuned(StudyData(spark, folder), grid=grid)
    return cv.fold_metrics.select("study_id", "fold", *tuning.SEVEN)


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population SD of the seven metrics for all 24 configurations."""
    cv = tuned(StudyData(spark, folder))
    return cv.tuning.select("study_id", *tuning.CONFIG, *[
        c for m in tuning.SEVEN for c in (m + "_mean", m + "_sd")])


def select_best_params(spark: SparkSession, folder: str) -> DataFrame:
    """The configuration with the best mean ROC-AUC, then balanced accuracy, then F1."""
    cv = tuned(StudyData(spark, folder))
    return cv.best.select("study_id", *tuning.CONFIG, "roc_auc_mean", "balanced_accuracy_mean",
                          "f1_mean")


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One held-out probability per labelled row from the selected configuration."""
    cv = tuned(StudyData(spark, folder))
    return tuning.selected_scores(cv).select("submission_id", "study_id", "fold", "label",
                                             F.col("score").alias("probability"))


def measure_table(base: DataFrame, cv: tuning.CrossValidation) -> DataFrame:
    """The ten-row measure table: cases, rate, all-negative accuracy, seven metrics."""
    best = cv.best.join(base, "study_id")
    names = [("roc_auc", "ROC-AUC"), ("average_precision", "Average precision"),
             ("accuracy", "Accuracy"), ("balanced_accuracy", "Balanced accuracy"),
             ("precision", "Precision"), ("recall", "Recall"), ("f1", "F1")]

    def pct(c):
        return F.format_string("%.1f%%", round_half_even(F.col(c) * 100.0, 1))

    def pm(m):
        return F.format_string("%.3f +/- %.3f", round_half_even(F.col(m + "_mean"), 3),
                               round_half_even(F.col(m + "_sd"), 3))
    rows = [("Valid cases", F.col("n_cases").cast("string")),
            ("Positive class rate", pct("positive_rate")),
            ("All-negative accuracy", pct("all_negative_accuracy"))]
    rows += [(label, pm(m)) for m, label in names]
    arr = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("measure"), v.alias("result"))
                    for i, (n, v) in enumerate(rows)])
    return best.select("study_id", F.inline(arr))


def classification_report(spark: SparkSession, folder: str, restricted: bool = False) -> DataFrame:
    """The selected configuration's report as one long table of named sections.

    Sections: measures (10 rows), fold metrics, the pooled confusion matrix,
    decoded importances and the leaf rules of the refitted tree; each row is
    (study_id, section, position, name, value).
    """
    d = StudyData(spark, folder)
    cv = tuned(d, restricted)
    return report_sections(d, cv, target.class_baseline(d.labelled))


def report_sections(d: StudyData, cv: tuning.CrossValidation, base: DataFrame) -> DataFrame:
    meas = measure_table(base, cv).select("study_id", F.lit("measures").alias("section"),
                                          "position", F.col("measure").alias("name"),
                                          F.col("result").alias("value"))
    fm = cv.fold_metrics.join(cv.best.select("study_id", *tuning.CONFIG), ["study_id", *tuning.CONFIG])
    fold_rows = fm.select("study_id", F.lit("fold_metrics").alias("section"), F.col("fold").alias("position"),
                          F.lit("roc_auc, average_precision, accuracy, balanced_accuracy, precision, recall, f1")
                          .alias("name"),
                          F.concat_ws(", ", *[F.format_string("%.6f", F.col(m)) for m in tuning.SEVEN]).alias("value"))
    conf = metrics.confusion_matrix(tuning.selected_scores(cv), ["study_id"])
    conf_rows = conf.select("study_id", F.lit("confusion_matrix").alias("section"),
                            F.col("actual").alias("position"), F.format_string("actual %d", F.col("actual")).alias("name"),
                            F.format_string("predicted_0=%d, predicted_1=%d", "predicted_0", "predicted_1").alias("value"))
    nodes = tuning.selected_tree(cv)
    imp = decode_importances(tree.importances(nodes, ["study_id"], keys=[]), d.value_labels)
    imp_rows = imp.select("study_id", F.lit("importances").alias("section"),
                          F.row_number().over(Window.partitionBy("study_id").orderBy(
                              F.col("importance").desc(), "variable", "code")).alias("position"),
                          F.concat_ws(" = ", "variable", "value_label").alias("name"),
                          F.format_string("%.3f", F.col("importance")).alias("value"))
    leaves = leaf_rules(nodes).select("study_id", F.lit("tree").alias("section"),
                                      F.col("node_id").cast("int").alias("position"),
                                      F.array_join("conditions", " AND ").alias("name"),
                                      F.format_string("n=%d, p=%.3f, class=%d", "n_rows", "probability",
                                                      "class_label").alias("value"))
    out = meas
    for part in (fold_rows, conf_rows, imp_rows, leaves):
        out = out.unionByName(part)
    return out.withColumn("position", F.col("position").cast("int"))


def leakage_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned ROC-AUC and balanced accuracy with and without direct signals, side by side."""
    d = StudyData(spark, folder)
    rows = folded_rows(d)
    full = tuned(d, rows=rows).best
    rest = tuned(d, restricted=True, rows=rows).best
    cols = ["roc_auc", "balanced_accuracy"]
    f = full.select("study_id", *[F.col(c + "_mean").alias(c + "_full") for c in cols],
                    *[F.col(c).alias(c + "_full") for c in tuning.CONFIG])
    r = rest.select("study_id", *[F.col(c + "_mean").alias(c + "_restricted") for c in cols],
                    *[F.col(c).alias(c + "_restricted") for c in tuning.CONFIG])
    j = f.join(r, "study_id")
    return j.select("study_id", *j.columns[1:],
                    (F.col("roc_auc_full") - F.col("roc_auc_restricted")).alias("roc_auc_drop"),
                    (F.col("balanced_accuracy_full") - F.col("balanced_accuracy_restricted"))
                    .alias("balanced_accuracy_drop"))


def outcome_drivers(spark: SparkSession, folder: str, penalty: float = logistic.PENALTY) -> DataFrame:
    """How much each attitude raises or lowers the odds of the outcome, all others held equal.

    A logistic regression per study on the standardized traits of its labelled
    rows; traits are scaled over all current rows.
    """
    d = StudyData(spark, folder)
    names = [t.name for t in d.roles.traits]
    oriented = traits.orient_scales(d.outcome, list(d.roles.traits), d.layout, [F.col("label")])
    scaled = traits.standardize(traits.impute_median(oriented, names), names)
    found = logistic.fit_by_group(scaled.filter("label is not null"), "study_id", "label", names, penalty)
    return found.select("study_id", F.col("name").alias("trait"), "n_rows", "n_positive", "coefficient", "standard_error",
                        F.exp("coefficient").alias("odds_ratio"))


def next_wave_validation(spark: SparkSession, folder: str, spec: tree.TreeSpec = DEFAULT_TREE) -> DataFrame:
    """How well a study's tree, fitted on all earlier waves, predicts the outcome in the next one."""
    d = StudyData(spark, folder)
    wave = F.col(d.layout.wave_col).alias("wave")
    rows = tuning.model_rows(d.supervised(keep=[wave]), list(d.roles.model_features), ["wave"])
    return tuning.next_wave_metrics(materialize(rows, "wave-rows"), spec)
