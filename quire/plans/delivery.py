"""The daily delivery job: raw submissions and corrections into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import codebook, edits, ingest
from quire.plans.data import StudyData
from quire.sources.versions import write_version


def write_delivery(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Write the tables that analysts read, each replacing its last version in ``out``.

    * ``quarantine``: submissions that break the study register, with the reason;
    * ``current_responses``: the latest valid submission per study, respondent and wave;
    * ``corrected_responses``: the same with manual corrections merged in;
    * ``ignored_edits``: corrections that could not be applied;
    * ``value_labels``: one label per study, variable and code.
    """
    d = StudyData(spark, folder)
    failures = write_version(ingest.submission_failures(d.raw, d.studies, d.layout), out, "quarantine")
    valid = d.raw.join(failures.select(d.layout.id_col).distinct(), d.layout.id_col, "left_anti").select(d.raw.columns)
    current = write_version(ingest.current_responses(valid, d.layout), out, "current_responses")
    log = d.table("answer_edits")
    return {
        "quarantine": failures,
        "current_responses": current,
        "corrected_responses": write_version(edits.apply_edits(current, log, d.layout), out, "corrected_responses"),
        "ignored_edits": write_version(edits.ignored_edits(valid, log, d.layout), out, "ignored_edits"),
        "value_labels": write_version(codebook.value_labels(d.codebook_rows), out, "value_labels"),
    }
