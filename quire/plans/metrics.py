"""Metric jobs over a simple feeling-thermometer score.

These jobs check the metric operators on real rows without fitting a model:
the score of a labelled submission is its 0-10 thermometer answer for the
fourth party (``feel_p4``) divided by 10, and 0.0 when that answer is missing
or off the scale.  The same operators evaluate the tree models in
:mod:`quire.plans.modelling`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.codes import numeric_clean
from quire.operators import metrics as M
from quire.plans import sqltext as _q
from quire.plans.data import StudyData

SCORE_VARIABLE = "feel_p4"


def thermometer_score(cell: Column | str) -> Column:
    """num(cell) / 10 when the number lies in [0, 10], else 0.0."""
    value = numeric_clean(cell)
    return F.when(value.between(0.0, 10.0), value / 10.0).otherwise(F.lit(0.0))


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(study_id, wave, label, score) for every labelled current submission."""
    d = StudyData(spark, folder)
    return d.labelled.select(F.col(d.layout.study_col).alias("study_id"),
                             F.col(d.layout.wave_col).alias("wave"),
                             F.col("label").cast("int").alias("label"),
                             thermometer_score(SCORE_VARIABLE).alias("score"))


def feeling_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC of the thermometer score per study (ties count half)."""
    return M.roc_auc(scored_rows(spark, folder), ["study_id"])


def feeling_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-sum average precision of the thermometer score per study."""
    return M.average_precision(scored_rows(spark, folder), ["study_id"])


def feeling_threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and five threshold metrics per study and wave, positive when score > 0.5."""
    return M.threshold_metrics(scored_rows(spark, folder), ["study_id", "wave"])


def feeling_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled confusion matrix per study, positive when score >= 0.5."""
    return M.confusion_matrix(scored_rows(spark, folder), ["study_id"])


def feeling_wave_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population SD over the waves of a study of six per-wave metrics.

    Waves play the part of cross-validation folds: the summary has the shape
    of the fold table of :func:`quire.plans.modelling.cross_validate`.
    """
    scored = scored_rows(spark, folder)
    by = ["study_id", "wave"]
    per_wave = (M.threshold_metrics(scored, by)
                .join(M.roc_auc(scored, by).select(*by, "roc_auc"), by))
    metrics = list(M.METRICS) + ["roc_auc"]
    out = M.fold_summary(per_wave, ["study_id"], metrics)
    cols = ["study_id", "n_groups"] + [f"{m}_{s}" for m in metrics for s in ("mean", "sd")]
    return out.select(*cols)


# Reference SQL (DuckDB) over the tables registered as views by name.

_SCORED = ("WITH " + _q.CURRENT_CTE + ", " + _q.OUTCOME_CTE + ", "
           "sv AS (SELECT study_id, wave, label, " + _q.num(_q.code("feel_p4")) + " AS v FROM lab), "
           "sc AS (SELECT study_id, wave, label, "
           "CASE WHEN v BETWEEN 0 AND 10 THEN v / 10.0 ELSE 0.0 END AS score FROM sv), "
           "h AS (SELECT study_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM sc GROUP BY ALL)")

ROC_AUC_SQL = _SCORED + """,
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY study_id ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM h)
SELECT study_id, CAST(sum(pos) AS BIGINT) AS n_positive, CAST(sum(neg) AS BIGINT) AS n_negative,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r GROUP BY study_id"""

AVERAGE_PRECISION_SQL = _SCORED + """,
r AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(pos + neg) OVER w AS cum_rows,
             sum(pos) OVER (PARTITION BY study_id) AS big_p
      FROM h WINDOW w AS (PARTITION BY study_id ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT study_id, CAST(max(big_p) AS BIGINT) AS n_positive,
       CASE WHEN max(big_p) > 0 THEN sum((pos / big_p) * (cum_pos / cum_rows)) END AS average_precision
FROM r GROUP BY study_id"""

THRESHOLD_METRICS_SQL = _SCORED + """,
c AS (SELECT study_id, wave,
             count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
      FROM sc GROUP BY ALL),
m AS (SELECT *,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS spec FROM c)
SELECT study_id, wave, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
       CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       (rec + spec) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       rec AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM m"""

CONFUSION_MATRIX_SQL = _SCORED + """,
s AS (SELECT DISTINCT study_id FROM sc), a AS (SELECT * FROM s, (VALUES (0), (1)) t(actual))
SELECT a.study_id, CAST(a.actual AS INTEGER) AS actual,
       CAST(count(sc.label) FILTER (WHERE sc.score < 0.5) AS BIGINT) AS predicted_0,
       CAST(count(sc.label) FILTER (WHERE sc.score >= 0.5) AS BIGINT) AS predicted_1
FROM a LEFT JOIN sc ON sc.study_id = a.study_id AND sc.label = a.actual
GROUP BY a.study_id, a.actual"""
