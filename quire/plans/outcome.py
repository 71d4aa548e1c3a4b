"""Jobs that summarise the binary outcome and build the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import features, target
from quire.plans.data import StudyData
from quire.plans import sqltext as _q


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per study: rows, labelled, positives, negatives, shares and flag mismatches."""
    return target.target_summary(StudyData(spark, folder).outcome)


def target_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose stored outcome flag disagrees with the answer code."""
    d = StudyData(spark, folder)
    return target.flag_audit(d.outcome, d.layout)


def data_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-line data summary per study, as text."""
    d = StudyData(spark, folder)
    summary = target.target_summary(d.outcome)
    names = d.studies.select("study_id", "target_variable")
    return target.data_summary_text(summary.join(names, "study_id", "left"),
                                    len(d.raw.columns), "target_variable")


def class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per study: cases, positive rate and all-negative accuracy."""
    return target.class_baseline(StudyData(spark, folder).labelled)


def target_rate_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome rate per study and wave."""
    d = StudyData(spark, folder)
    out = target.target_rate_by(d.outcome.withColumnRenamed(d.layout.study_col, "study_id"),
                                ["study_id", d.layout.wave_col])
    return out.withColumnRenamed(d.layout.wave_col, "wave")


def supervised_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled modelling table: label and every feature as a code, "Missing" explicit."""
    return StudyData(spark, folder).supervised()


def supervised_table_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table with the direct-signal columns left out (NULL)."""
    return StudyData(spark, folder).supervised(restricted=True)


def target_rate_by_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome rate and lift for every code of every feature, per study."""
    d = StudyData(spark, folder)
    return features.target_rate_by_answer(d.supervised(), list(d.roles.model_features))


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The (variable, code) indicator vocabulary of each study's labelled rows."""
    d = StudyData(spark, folder)
    return features.one_hot_vocabulary(d.supervised(), list(d.roles.model_features))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights n / (2 n_class) per study."""
    d = StudyData(spark, folder)
    return features.balanced_weights(d.labelled.select(
        F.col(d.layout.study_col).alias("study_id"), "label"))


# Reference SQL (DuckDB) over the tables registered as views by name.

_OUT = "WITH " + _q.CURRENT_CTE + ", " + _q.OUTCOME_CTE

TARGET_SUMMARY_SQL = _OUT + """
SELECT study_id, count(*) AS n_rows, count(tcode) AS n_labelled, count(*) - count(tcode) AS n_unlabelled,
  count(*) FILTER (WHERE tcode = positive_code) AS n_positive,
  count(*) FILTER (WHERE tcode IS NOT NULL AND tcode IS DISTINCT FROM positive_code) AS n_negative,
  100.0 * count(*) FILTER (WHERE tcode = positive_code) / nullif(count(tcode), 0) AS positive_pct,
  100.0 * count(*) FILTER (WHERE tcode IS NOT NULL AND tcode IS DISTINCT FROM positive_code)
        / nullif(count(tcode), 0) AS negative_pct,
  count(*) FILTER (WHERE coalesce(vote_flag = '1', false) <> coalesce(tcode = positive_code, false))
        AS n_flag_mismatch
FROM outcome GROUP BY study_id"""

FLAG_AUDIT_SQL = _OUT + """
SELECT submission_id, study_id, vote_flag AS stored_flag, tcode AS code,
       CAST(coalesce(tcode = positive_code, false) AS INTEGER) AS recomputed
FROM outcome WHERE coalesce(vote_flag = '1', false) <> coalesce(tcode = positive_code, false)"""

DATA_SUMMARY_TEXT_SQL = (_OUT + """,
ts AS (SELECT study_id, count(*) AS n_rows, count(tcode) AS nl,
         count(*) FILTER (WHERE tcode = positive_code) AS np,
         count(*) FILTER (WHERE tcode IS NOT NULL AND tcode IS DISTINCT FROM positive_code) AS nn,
         count(*) FILTER (WHERE coalesce(vote_flag = '1', false) <> coalesce(tcode = positive_code, false)) AS nm
       FROM outcome GROUP BY study_id),
tv AS (SELECT ts.*, s.target_variable FROM ts LEFT JOIN studies s USING (study_id))
SELECT study_id, position, characteristic, value FROM (
  SELECT study_id, 1 AS position, 'rows' AS characteristic, CAST(n_rows AS VARCHAR) AS value FROM tv
  UNION ALL SELECT study_id, 2, 'columns', '48' FROM tv
  UNION ALL SELECT study_id, 3, 'columns_with_target', '49' FROM tv
  UNION ALL SELECT study_id, 4, 'labelled', CAST(nl AS VARCHAR) FROM tv
  UNION ALL SELECT study_id, 5, 'unlabelled', CAST(n_rows - nl AS VARCHAR) FROM tv
  UNION ALL SELECT study_id, 6, 'positive', CAST(np AS VARCHAR) || ' (' ||
     CASE WHEN nl = 0 THEN 'nan' ELSE printf('%.1f', """ + _q.round_even("100.0 * np / nl", 1) + """) END
     || '% of valid ' || target_variable || ')' FROM tv
  UNION ALL SELECT study_id, 7, 'negative', CAST(nn AS VARCHAR) || ' (' ||
     CASE WHEN nl = 0 THEN 'nan' ELSE printf('%.1f', """ + _q.round_even("100.0 * nn / nl", 1) + """) END
     || '% of valid ' || target_variable || ')' FROM tv
  UNION ALL SELECT study_id, 8, 'flag_mismatch', CAST(nm AS VARCHAR) FROM tv)""")

CLASS_BASELINE_SQL = _OUT + """
SELECT study_id, count(*) AS n_cases, avg(label) AS positive_rate, 1 - avg(label) AS all_negative_accuracy
FROM lab GROUP BY study_id"""

TARGET_RATE_BY_WAVE_SQL = _OUT + """
SELECT study_id, wave, count(*) AS n_rows, count(tcode) AS n_labelled,
  count(*) FILTER (WHERE tcode = positive_code) AS n_positive,
  100.0 * count(*) FILTER (WHERE tcode = positive_code) / nullif(count(tcode), 0) AS positive_pct
FROM outcome GROUP BY study_id, wave"""

_FEATURES = _q.CELLS[5:-1]

SUPERVISED_TABLE_SQL = (_OUT + " SELECT submission_id, study_id, label, "
                        + ", ".join(f"coalesce({_q.code(c)}, 'Missing') AS {c}" for c in _FEATURES)
                        + " FROM lab")

_SUP_LONG = (_OUT + ", sup AS (" + SUPERVISED_TABLE_SQL[len(_OUT) + 1:] + "), long AS ("
             + " UNION ALL ".join(f"SELECT study_id, label, '{c}' AS variable, {c} AS code FROM sup"
                                  for c in _FEATURES) + ")")

TARGET_RATE_BY_ANSWER_SQL = _SUP_LONG + """,
tot AS (SELECT study_id, count(*) AS nall, sum(label) AS pall FROM sup GROUP BY study_id)
SELECT l.study_id, variable, code, count(*) AS n_rows, sum(label) AS n_positive,
  100.0 * sum(label) / count(*) AS positive_pct,
  CASE WHEN any_value(pall) > 0 THEN (sum(label) / count(*)) / (any_value(pall) / any_value(nall)) END AS lift
FROM long l JOIN tot USING (study_id) GROUP BY l.study_id, variable, code"""

BALANCED_WEIGHTS_SQL = _OUT + """
SELECT study_id, label, count(*) AS n_class,
  sum(count(*)) OVER (PARTITION BY study_id) / (2.0 * count(*)) AS weight
FROM lab GROUP BY study_id, label"""
