"""From raw deliveries to the current answer table.

Raw deliveries contain exact re-deliveries (same submission_id) and
resubmissions of the same questionnaire (same study, respondent and wave,
later submitted_at).  The current table keeps one row per
(study, respondent, wave): the latest submission, ties to the larger id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell
from quire.session import shuffle_partitions
from quire.spec import DEFAULT_LAYOUT, Layout

LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000
MICROS_PER_DAY = 24 * 3600 * 1_000_000
#: Wide rows that a task sorts at most, on average.
TASK_ROWS = 500_000


def latest_per_key(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per (study, respondent, wave): the latest submitted, then largest id.

    A single shuffle on the fine-grained questionnaire key; a hot study does
    not make a hot key because respondents and waves split it.  Copies of a
    submission are identical, so whichever copy wins gives the same row.
    Large deliveries are dealt out to more tasks than the session's default,
    so that the memory of a task does not grow with the delivery.
    """
    order = Window.partitionBy(*layout.key).orderBy(
        F.col(layout.submitted_col).desc(), F.col(layout.id_col).desc())
    # Dealt out first: ranking alone would sort the wide rows on both sides of the shuffle.
    tasks = math.ceil(raw.count() / TASK_ROWS)
    dealt = raw.repartition(*([tasks] if tasks > shuffle_partitions(raw.sparkSession) else []), *layout.key)
    return (dealt.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def clean_cells(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Apply ``clean_cell`` to every raw answer column in one projection."""
    cells = set(layout.cell_columns(df.columns))
    return df.select(*[clean_cell(c).alias(c) if c in cells else F.col(c) for c in df.columns])


def current_responses(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The current answer table: latest submission per questionnaire, cells cleaned."""
    return clean_cells(latest_per_key(raw, layout), layout)


def submission_failures(raw: DataFrame, studies: DataFrame,
                        layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per (submission, failed check) against the study register.

    Checks: unknown_study, bad_wave (outside 1..n_waves), outside_field
    (submitted outside the inclusive fieldwork window) and
    received_before_submitted.  Only failing rows are de-duplicated, so the
    shuffle carries the few quarantined rows, not the whole delivery.
    """
    s = layout
    register = studies.select(
        F.col("study_id").alias("_study"), "n_waves", "field_start", "field_end")
    rows = raw.select(s.id_col, s.study_col, s.wave_col, s.submitted_col, s.received_col)
    joined = rows.join(register, rows[s.study_col] == register["_study"], "left")
    known = F.col("_study").isNotNull()
    wave, sub, rec = F.col(s.wave_col), F.col(s.submitted_col), F.col(s.received_col)
    checks = [
        ("unknown_study", ~known),
        ("bad_wave", (wave < 1) | (wave > F.col("n_waves"))),
        ("outside_field", known & ((sub < F.col("field_start")) | (sub > F.col("field_end")))),
        ("received_before_submitted", rec < sub),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (joined.select(s.id_col, s.study_col, F.explode(reasons).alias("reason"))
            .dropDuplicates([s.id_col, "reason"]))


def delivery_audit(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per study: how raw rows reduce to submissions and to current rows.

    The rows are shuffled once, hash-partitioned by questionnaire key; the
    per-submission and per-questionnaire aggregates then run without further
    exchanges, and only per-questionnaire partials reach the final per-study
    aggregate.
    """
    s = layout
    delay = F.unix_micros(F.col(s.received_col)) - F.unix_micros(F.col(s.submitted_col))
    rows = (raw.select(*s.key, s.id_col, s.submitted_col, delay.alias("_delay"))
            .repartition(*s.key))
    per_submission = rows.groupBy(*s.key, s.id_col).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("_delay").alias("_delay"),
        F.min(s.submitted_col).alias("_sub"))
    per_key = per_submission.groupBy(*s.key).agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_subs"),
        F.count_if(F.col("_delay") > LATE_AFTER_MICROS).alias("_late"),
        F.max("_delay").alias("_delay"),
        F.min("_sub").alias("_first"),
        F.max("_sub").alias("_last"))
    out = per_key.groupBy(s.study_col).agg(
        F.sum("_rows").alias("n_raw"),
        F.sum("_subs").alias("n_submissions"),
        F.count(F.lit(1)).alias("n_current"),
        F.sum("_late").alias("n_late"),
        (F.max("_delay") / float(MICROS_PER_DAY)).alias("max_delay_days"),
        F.min("_first").alias("first_submitted"),
        F.max("_last").alias("last_submitted"))
    return out.select(
        F.col(s.study_col).alias("study_id"),
        F.col("n_raw").cast("bigint"),
        (F.col("n_raw") - F.col("n_submissions")).cast("bigint").alias("n_redelivered"),
        F.col("n_submissions").cast("bigint"),
        F.col("n_current").cast("bigint"),
        (F.col("n_submissions") - F.col("n_current")).cast("bigint").alias("n_superseded"),
        F.col("n_late").cast("bigint"),
        F.col("max_delay_days").cast("double"),
        "first_submitted", "last_submitted")
