"""Classification metrics of a score, computed per group in one pass each.

Every metric works on any grouping (study, study and fold, model and fold),
so the scores of many models are evaluated together.  Ranking metrics are
exact: they use the histogram of distinct scores per group, never bins.
Rows may stand for several equal ones; ``count`` then names their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.codes import safe_ratio
from quire.operators.prefix import sums_before

METRICS = ("accuracy", "balanced_accuracy", "precision", "recall", "f1")


def score_histogram(scored: DataFrame, by: list[str], score: str = "score",
                    label: str = "label", count: str | None = None) -> DataFrame:
    """(by..., score, pos, neg): positives and negatives at each distinct score."""
    n = F.col(count) if count else F.lit(1)
    return scored.groupBy(*by, score).agg(
        F.sum((F.col(label) * n).cast("long")).alias("pos"),
        F.sum(((F.lit(1) - F.col(label)) * n).cast("long")).alias("neg"))


def _ranked(scored: DataFrame, by: list[str], score: str, label: str, count: str | None) -> DataFrame:
    hist = score_histogram(scored, by, score, label, count)
    ranked = sums_before(hist, by, score, ["pos", "neg"])
    totals = hist.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return ranked.join(totals, list(by))


def roc_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
            count: str | None = None) -> DataFrame:
    """Exact ROC-AUC per group: P(positive outscores negative), ties counting half.

    Returns (by..., n_positive, n_negative, roc_auc); NULL without both classes.
    """
    r = _ranked(scored, by, score, label, count)
    term = F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / 2.0)
    agg = r.groupBy(*by).agg(F.sum(term).alias("_s"), F.first("n_pos").alias("n_positive"),
                             F.first("n_neg").alias("n_negative"))
    denom = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return agg.select(*by, F.col("n_positive").cast("bigint"), F.col("n_negative").cast("bigint"),
                      F.when(denom > 0, F.col("_s") / denom).alias("roc_auc"))


def average_precision(scored: DataFrame, by: list[str], score: str = "score",
                      label: str = "label", count: str | None = None) -> DataFrame:
    """Average precision per group as a step sum over distinct scores (no interpolation).

    Σ_t (pos_t / P) · (cum_pos_t / cum_rows_t) with cumulative counts over
    scores ≥ t; NULL when the group has no positives.
    """
    r = _ranked(scored, by, score, label, count)
    big_p = F.col("n_pos").cast("double")
    cum_pos = big_p - F.col("pos_before")
    cum_rows = (F.col("n_pos") + F.col("n_neg")).cast("double") - F.col("pos_before") - F.col("neg_before")
    term = (F.col("pos") / big_p) * (cum_pos / cum_rows)
    agg = r.groupBy(*by).agg(F.sum(F.when(F.col("n_pos") > 0, term)).alias("_s"),
                             F.first("n_pos").alias("n_positive"))
    return agg.select(*by, F.col("n_positive").cast("bigint"),
                      F.when(F.col("n_positive") > 0, F.col("_s")).alias("average_precision"))


def counts_at(scored: DataFrame, by: list[str], predicted, label: str = "label",
              count: str | None = None) -> DataFrame:
    """tp, fp, tn, fn per group for a boolean prediction Column."""
    y = F.col(label) == 1
    n = F.col(count) if count else F.lit(1)
    return scored.groupBy(*by).agg(*[
        F.sum(F.when(cell, n).otherwise(0)).alias(name)
        for name, cell in (("tp", predicted & y), ("fp", predicted & ~y), ("tn", ~predicted & ~y), ("fn", ~predicted & y))])


def with_threshold_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, balanced accuracy, precision, recall and F1 (0 for 0/0)."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return counts.select(
        *counts.columns,
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ((recall + specificity) / 2.0).alias("balanced_accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        recall.alias("recall"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"))


def threshold_metrics(scored: DataFrame, by: list[str], score: str = "score",
                      label: str = "label", threshold: float = 0.5, count: str | None = None) -> DataFrame:
    """Per group: counts and the five threshold metrics, positive when score > threshold."""
    counts = counts_at(scored, by, F.col(score) > F.lit(threshold), label, count)
    out = with_threshold_metrics(counts)
    return out.select(*by, *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")], *METRICS)


def confusion_matrix(scored: DataFrame, by: list[str], score: str = "score",
                     label: str = "label", threshold: float = 0.5) -> DataFrame:
    """Two rows per group (actual 0 and 1), predicted positive when score >= threshold."""
    c = counts_at(scored, by, F.col(score) >= F.lit(threshold), label)
    rows = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")))
    out = c.select(*by, F.inline(rows))
    return out.select(*by, F.col("actual").cast("int"), F.col("predicted_0").cast("bigint"),
                      F.col("predicted_1").cast("bigint"))


def fold_summary(per_group: DataFrame, by: list[str], metrics: list[str]) -> DataFrame:
    """Mean and population SD of each metric across the rows of a group.

    NULL metric values are left out of that metric's mean and SD.
    """
    aggs = [F.count(F.lit(1)).cast("int").alias("n_groups")]
    for m in metrics:
        aggs += [F.avg(m).alias(m + "_mean"), F.stddev_pop(m).alias(m + "_sd")]
    return per_group.groupBy(*by).agg(*aggs)
