"""Jobs over the flattened codebook rows and their fit to the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import answers, codebook
from quire.plans.data import StudyData
from quire.plans import sqltext as _q


def load_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(study, variable, normalised code) -> value label, the last sheet row winning."""
    return StudyData(spark, folder).value_labels


def load_variable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(study, variable) -> question label, the first sheet row winning."""
    return codebook.variable_labels(StudyData(spark, folder).codebook_rows)


def codebook_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codebook entries defined more than once with different labels."""
    return codebook.codebook_conflicts(StudyData(spark, folder).codebook_rows)


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every current code with its study value label (or the code itself)."""
    d = StudyData(spark, folder)
    return codebook.label_codes(answers.normalised_codes(d.current, d.layout), d.value_labels)


def codebook_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Answer codes that the study codebook does not label."""
    d = StudyData(spark, folder)
    return codebook.codebook_coverage(answers.normalised_codes(d.current, d.layout), d.value_labels)


# Reference SQL (DuckDB) over the tables registered as views by name.

VALUE_LABELS_SQL = "WITH " + _q.VALUE_LABELS_CTE + " SELECT * FROM vl"

VARIABLE_LABELS_SQL = """
WITH cb AS (SELECT DISTINCT ON (study_id, row_no) * FROM codebook_rows)
SELECT study_id, variable, coalesce(arg_min_null(label, row_no), '') AS label
FROM cb WHERE variable IS NOT NULL AND variable <> '' GROUP BY ALL
"""

CODEBOOK_CONFLICTS_SQL = "WITH " + _q.VALUE_LABELS_CTE + """
SELECT study_id, variable, code, count(*) AS n_rows,
       count(DISTINCT coalesce(value_labels, chr(0) || 'null')) AS n_labels,
       arg_max_null(value_labels, row_no) AS winner, min(row_no) AS first_row, max(row_no) AS last_row
FROM cbe WHERE code <> '' GROUP BY ALL
HAVING count(DISTINCT coalesce(value_labels, chr(0) || 'null')) >= 2
"""

LABEL_VALUES_SQL = "WITH " + _q.CURRENT_CTE + ", " + _q.CODES_CTE + ", " + _q.VALUE_LABELS_CTE + """
SELECT c.submission_id, c.study_id, c.variable, c.code,
       CASE WHEN vl.code IS NOT NULL THEN vl.value_label ELSE c.code END AS value_label,
       vl.code IS NOT NULL AS labelled
FROM codes c LEFT JOIN vl ON c.study_id = vl.study_id AND c.variable = vl.variable AND c.code = vl.code
"""

CODEBOOK_COVERAGE_SQL = "WITH " + _q.CURRENT_CTE + ", " + _q.CODES_CTE + ", " + _q.VALUE_LABELS_CTE + """
SELECT c.study_id, c.variable, c.code, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM vl v2 WHERE v2.study_id = c.study_id AND v2.variable = c.variable) AS variable_known
FROM codes c WHERE NOT EXISTS (SELECT 1 FROM vl WHERE vl.study_id = c.study_id
                               AND vl.variable = c.variable AND vl.code = c.code)
GROUP BY ALL
"""
