"""Every version of each row of the current answer table, with the time it was valid.

Submissions arrive late and out of order, and single cells are corrected by
hand, so the table known last month differs from today's.  Versions are worked
out from the two logs, not from saved copies: a study can be repeated on the
table as it was known at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell
from quire.operators.edits import editable_columns
from quire.operators.ingest import clean_cells
from quire.spec import DEFAULT_LAYOUT, Layout


def reigning_submissions(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Submissions that were current for a time, with that time as ``_from`` and ``_until``.

    A submission reigns from its arrival if nothing that arrived by then was
    submitted later; the next one to do so ends it.  Late arrivals that are
    older than the current submission never reign.
    """
    s = layout
    by_arrival = Window.partitionBy(*s.key).orderBy(s.received_col)
    exact = Window.partitionBy(*s.key).orderBy(s.received_col, s.id_col)
    rank = F.struct(s.submitted_col, s.id_col)
    # Without a frame the running maximum includes everything that arrived at the same time.
    return (raw.withColumn("_copy", F.lag(s.id_col).over(exact).eqNullSafe(F.col(s.id_col)))
            .withColumn("_top", F.max(rank).over(by_arrival))
            .filter(~F.col("_copy") & (F.col("_top") == rank))
            .withColumn("_from", F.col(s.received_col))
            .withColumn("_until", F.lead(s.received_col).over(by_arrival)).drop("_copy", "_top"))


def edit_states(reigning: DataFrame, edits: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """What all edits so far have set, for each time at which an edited submission may change.

    One row per (submission, time) with a column ``_e_<variable>`` for every
    editable column: a struct with the new value, or null while nothing was
    set.  Edits dated before their submission reigns count from its start;
    those after its end never show.
    """
    names = editable_columns(reigning.columns, layout)
    reign = reigning.select(F.col(layout.id_col).alias("submission_id"), "_from", "_until")
    known = edits.filter(F.col("variable").isin(*names)).join(reign, "submission_id").filter(
        F.col("_until").isNull() | (F.col("edited_at") < F.col("_until")))
    value, latest = F.struct(clean_cell("new_value").alias("value")), F.struct("edited_at", "edit_id")
    at = known.select("submission_id", F.greatest("edited_at", "_from").alias("_at"), "variable",
                      value.alias("set"), latest.alias("latest"))
    starts = known.select("submission_id", F.col("_from").alias("_at")).distinct()
    changes = at.unionByName(starts, allowMissingColumns=True).groupBy("submission_id", "_at").agg(*[
        F.max_by(F.when(F.col("variable") == c, F.col("set")), F.when(F.col("variable") == c, F.col("latest"))).alias(c)
        for c in names])
    so_far = Window.partitionBy("submission_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("submission_id", "_at", *[F.last(c, ignorenulls=True).over(so_far).alias("_e_" + c) for c in names])


def answer_history(raw: DataFrame, edits: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """All versions of the current answer table with manual edits merged in.

    One row per questionnaire and time ``valid_from`` at which its row appeared
    or changed; ``valid_to`` is the time of its next version, null for the
    newest.  Events that alter nothing make no version.

    The wide rows are shuffled once, by questionnaire; edits touch few of them
    and join as a table of their own.
    """
    s, names = layout, editable_columns(raw.columns, layout)
    reigning = reigning_submissions(raw, s)
    states = edit_states(reigning, edits, s).withColumnRenamed("submission_id", "_sid")
    rows = clean_cells(reigning.select(*raw.columns, "_from", "_until"), s)
    joined = rows.join(states, rows[s.id_col] == states["_sid"], "left")
    cells = {c: F.when(F.col("_e_" + c).isNotNull(), F.col("_e_" + c + ".value")).otherwise(F.col(c)) for c in names}
    versions = joined.select(F.coalesce("_at", "_from").alias("valid_from"), "_until",
                             *[cells[c].alias(c) if c in cells else F.col(c) for c in raw.columns])
    in_reign = Window.partitionBy(*s.key, s.id_col).orderBy("valid_from")
    row = F.struct(*names)
    return (versions.withColumn("_before", F.lag(row).over(in_reign))
            .filter(~F.col("_before").eqNullSafe(row))
            .select("valid_from", F.coalesce(F.lead("valid_from").over(in_reign), "_until").alias("valid_to"), *raw.columns))


def known_at(history: DataFrame, time) -> DataFrame:
    """The answer table as it was known at ``time``."""
    return history.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop(
        "valid_from", "valid_to")
