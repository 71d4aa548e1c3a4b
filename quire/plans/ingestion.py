"""Jobs that turn raw deliveries into the current answer table and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import edits, history, ingest
from quire.plans.data import StudyData
from quire.plans import sqltext as _q


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Current answer table: one row per study, respondent and wave, cells cleaned."""
    return StudyData(spark, folder).current


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: (submission, study, reason) for each failed register check."""
    d = StudyData(spark, folder)
    return ingest.submission_failures(d.raw, d.studies, d.layout)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per study: raw rows, re-deliveries, submissions, current rows, superseded, late."""
    d = StudyData(spark, folder)
    return ingest.delivery_audit(d.raw, d.layout)


def apply_answer_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Current answer table with the latest manual edit of each cell merged in."""
    d = StudyData(spark, folder)
    return edits.apply_edits(d.current, d.table("answer_edits"), d.layout)


def ignored_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits that cannot apply, with the problem: unknown variable, unknown or superseded submission."""
    d = StudyData(spark, folder)
    return edits.ignored_edits(d.raw, d.table("answer_edits"), d.layout)


def answer_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each answer row, with the time from and to which it was the known one."""
    d = StudyData(spark, folder)
    return history.answer_history(d.raw, d.table("answer_edits"), d.layout)


# Reference SQL (DuckDB) over the tables registered as views by name.

CURRENT_RESPONSES_SQL = "WITH " + _q.CURRENT_CTE + " SELECT * FROM cur"

SUBMISSION_FAILURES_SQL = """
WITH r AS (SELECT DISTINCT submission_id, study_id, wave, submitted_at, received_at FROM responses),
j AS (SELECT r.*, s.study_id AS sid, s.n_waves, s.field_start, s.field_end
      FROM r LEFT JOIN studies s ON r.study_id = s.study_id)
SELECT submission_id, study_id, 'unknown_study' AS reason FROM j WHERE sid IS NULL
UNION SELECT submission_id, study_id, 'bad_wave' FROM j WHERE wave < 1 OR wave > n_waves
UNION SELECT submission_id, study_id, 'outside_field' FROM j
  WHERE sid IS NOT NULL AND (submitted_at < field_start OR submitted_at > field_end)
UNION SELECT submission_id, study_id, 'received_before_submitted' FROM j WHERE received_at < submitted_at
"""

DELIVERY_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT submission_id, study_id, serial, wave, submitted_at, received_at FROM responses)
SELECT study_id,
  (SELECT count(*) FROM responses r WHERE r.study_id = s.study_id) AS n_raw,
  (SELECT count(*) FROM responses r WHERE r.study_id = s.study_id) - count(*) AS n_redelivered,
  count(*) AS n_submissions,
  count(DISTINCT (serial, wave)) AS n_current,
  count(*) - count(DISTINCT (serial, wave)) AS n_superseded,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 604800000000) AS n_late,
  max(epoch_us(received_at) - epoch_us(submitted_at)) / 86400000000.0 AS max_delay_days,
  min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM s GROUP BY study_id
"""

APPLY_EDITS_SQL = ("WITH " + _q.CURRENT_CTE + """,
ed AS (SELECT * FROM answer_edits WHERE variable IN """ + _q.in_list(_q.CELLS[1:]) + """
       QUALIFY row_number() OVER (PARTITION BY submission_id, variable
                                  ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT """ + ", ".join(_q.RESPONSE_IDS) + ", weight, " + ", ".join(
    f"(CASE WHEN EXISTS (SELECT 1 FROM ed WHERE ed.submission_id = cur.submission_id AND ed.variable = '{c}') "
    f"THEN (SELECT {_q.clean('ed.new_value')} FROM ed WHERE ed.submission_id = cur.submission_id "
    f"AND ed.variable = '{c}') ELSE cur.{c} END) AS {c}" for c in _q.CELLS[1:]) + " FROM cur")
