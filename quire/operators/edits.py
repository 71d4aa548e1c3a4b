"""Manual cell corrections merged into the current answer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell
from quire.operators.ingest import latest_per_key
from quire.spec import DEFAULT_LAYOUT, Layout


def editable_columns(columns: list[str], layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    """Answer columns an edit may name: first coded question to the last cell."""
    return layout.span(columns, layout.first_code, layout.last_cell)


def latest_edits(edits: DataFrame) -> DataFrame:
    """The edit that applies to each (submission, variable): latest, then largest id."""
    order = Window.partitionBy("submission_id", "variable").orderBy(
        F.col("edited_at").desc(), F.col("edit_id").desc())
    return (edits.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def apply_edits(current: DataFrame, edits: DataFrame,
                layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Merge the winning edit of each cell into the current rows.

    Edits are folded into one map per submission (at most one entry per
    answer column), so the merge is a single join on submission id.  The new
    raw value is cleaned like any loaded cell; a NULL value clears the cell.
    Edits of other variables or of non-current submissions change nothing,
    and applying the same edits again gives the same table.
    """
    names = editable_columns(current.columns, layout)
    valid = latest_edits(edits.filter(F.col("variable").isin(*names)))
    per_submission = valid.groupBy(F.col("submission_id").alias("_sid")).agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "new_value"))).alias("_edits"))
    joined = current.join(per_submission, current[layout.id_col] == per_submission["_sid"], "left")
    edits_map = F.col("_edits")
    cols = []
    for c in current.columns:
        if c in names:
            has = F.coalesce(F.map_contains_key(edits_map, F.lit(c)), F.lit(False))
            cols.append(F.when(has, clean_cell(F.element_at(edits_map, F.lit(c))))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def ignored_edits(raw: DataFrame, edits: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Edits that cannot apply, one row per (edit, problem).

    An edit names an unknown variable, or a submission that was never
    delivered or has been superseded by a later one.
    """
    names = editable_columns(raw.columns, layout)
    delivered = raw.select(F.col(layout.id_col).alias("_sid")).distinct()
    current = latest_per_key(raw, layout).select(F.col(layout.id_col).alias("_cid"))
    tagged = (edits.join(delivered, edits["submission_id"] == delivered["_sid"], "left")
              .join(current, edits["submission_id"] == current["_cid"], "left"))
    problems = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("variable").isin(*names), F.lit(False)), F.lit("unknown_variable")),
        F.when(F.col("_sid").isNull(), F.lit("unknown_submission")).when(
            F.col("_cid").isNull(), F.lit("superseded_submission"))))
    return tagged.select("edit_id", F.explode(problems).alias("problem"), "submission_id", "variable",
                         "new_value", "editor", "edited_at")
