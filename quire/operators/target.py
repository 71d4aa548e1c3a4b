"""The binary outcome: labelled rows, summaries, the stored-flag audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.codes import round_half_even, share_pct
from quire.operators.answers import code_of
from quire.spec import DEFAULT_LAYOUT, Layout


def target_columns(studies: DataFrame, current: DataFrame,
                   layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    """The answer columns that some study names as its outcome.

    Only names of answer columns are collected, so the list is bounded by the
    width of the table.  The layout's own target is always among them.
    """
    coded = layout.code_columns(current.columns)
    named = studies.select("target_variable").filter(F.col("target_variable").isin(coded)).distinct().collect()
    names = {layout.target, *(r[0] for r in named)}
    return [c for c in coded if c in names]


def target_code(targets: list[str]) -> Column:
    """Code of the study's target column, chosen per row by ``target_variable``.

    Studies name their outcome column in the register; the choice is a CASE
    over the named columns only, so no per-row map is built.
    """
    expr = None
    for c in targets:
        cond = F.col("target_variable") == F.lit(c)
        expr = F.when(cond, code_of(c)) if expr is None else expr.when(cond, code_of(c))
    return expr


def with_outcome(current: DataFrame, studies: DataFrame,
                 layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Current rows with ``target_code``, ``labelled``, ``label`` and ``flag_mismatch``.

    The register has one row per study; Spark broadcasts it under the size
    threshold.  Studies missing from it use the layout's target and positive
    code.  ``label`` is NULL on unlabelled rows; sentinel codes are
    labelled negatives.  ``flag_mismatch`` compares the stored flag with the
    recomputed positive, a NULL side counting as false.
    """
    register = studies.select(F.col("study_id").alias("_study"), F.col("target_variable").alias("_target"),
                              F.col("positive_code").alias("_code"))
    joined = (current.join(register, current[layout.study_col] == register["_study"], "left")
              .withColumn("target_variable", F.coalesce("_target", F.lit(layout.target)))
              .withColumn("_positive", F.coalesce("_code", F.lit(layout.positive))))
    code = target_code(target_columns(studies, current, layout))
    positive = F.coalesce(code == F.col("_positive"), F.lit(False))
    flag_true = F.coalesce(F.col(layout.flag) == F.lit(layout.flag_true), F.lit(False))
    return joined.select(
        *[F.col(c) for c in current.columns],
        F.col("_positive").alias("positive_code"),
        code.alias("target_code"),
        code.isNotNull().alias("labelled"),
        F.when(code.isNotNull(), positive.cast("int")).alias("label"),
        (flag_true != positive).alias("flag_mismatch"))


def labelled_rows(outcome: DataFrame) -> DataFrame:
    """Rows whose target code is not NULL."""
    return outcome.filter(F.col("labelled"))


def target_summary(outcome: DataFrame) -> DataFrame:
    """Per study: rows, labelled/unlabelled, positives/negatives and their shares."""
    agg = outcome.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("labelled")).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_if(F.col("flag_mismatch")).alias("n_flag_mismatch"))
    return agg.select(
        "study_id", F.col("n_rows").cast("bigint"), F.col("n_labelled").cast("bigint"),
        (F.col("n_rows") - F.col("n_labelled")).cast("bigint").alias("n_unlabelled"),
        F.col("n_positive").cast("bigint"), F.col("n_negative").cast("bigint"),
        share_pct(F.col("n_positive"), F.col("n_labelled")).alias("positive_pct"),
        share_pct(F.col("n_negative"), F.col("n_labelled")).alias("negative_pct"),
        F.col("n_flag_mismatch").cast("bigint"))


def flag_audit(outcome: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Current rows whose stored flag disagrees with the recomputed outcome."""
    return outcome.filter(F.col("flag_mismatch")).select(
        F.col(layout.id_col).alias("submission_id"), F.col(layout.study_col).alias("study_id"),
        F.col(layout.flag).alias("stored_flag"), F.col("target_code").alias("code"),
        F.coalesce(F.col("target_code") == F.col("positive_code"), F.lit(False))
        .cast("int").alias("recomputed"))


def data_summary_text(summary: DataFrame, n_columns: int, target_name: Column | str) -> DataFrame:
    """The eight-line printed data summary per study, values as text.

    Shares carry one decimal, rounded half to even; with no labelled rows
    the share reads "nan".
    """
    target_name = F.col(target_name) if isinstance(target_name, str) else target_name

    def share(count: str, pct: str) -> Column:
        s = F.when(F.col(pct).isNull(), F.lit("nan")).otherwise(
            F.format_string("%.1f", round_half_even(F.col(pct), 1)))
        return F.format_string("%s (%s%% of valid %s)", F.col(count).cast("string"), s, target_name)

    lines = [
        ("rows", F.col("n_rows").cast("string")),
        ("columns", F.lit(str(n_columns))),
        ("columns_with_target", F.lit(str(n_columns + 1))),
        ("labelled", F.col("n_labelled").cast("string")),
        ("unlabelled", F.col("n_unlabelled").cast("string")),
        ("positive", share("n_positive", "positive_pct")),
        ("negative", share("n_negative", "negative_pct")),
        ("flag_mismatch", F.col("n_flag_mismatch").cast("string")),
    ]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("characteristic"),
                              value.alias("value")) for i, (name, value) in enumerate(lines)])
    return summary.select("study_id", F.inline(rows))


def class_baseline(labelled: DataFrame) -> DataFrame:
    """Per study: cases, positive rate, accuracy of always predicting negative."""
    agg = labelled.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_cases"), F.avg(F.col("label").cast("double")).alias("positive_rate"))
    return agg.select("study_id", F.col("n_cases").cast("bigint"), "positive_rate",
                      (F.lit(1.0) - F.col("positive_rate")).alias("all_negative_accuracy"))


def target_rate_by(outcome: DataFrame, by: list[str]) -> DataFrame:
    """Outcome rate per group of current rows (NULL share with no labelled rows)."""
    agg = outcome.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("labelled")).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_positive"))
    return agg.select(*by, F.col("n_rows").cast("bigint"), F.col("n_labelled").cast("bigint"),
                      F.col("n_positive").cast("bigint"),
                      share_pct(F.col("n_positive"), F.col("n_labelled")).alias("positive_pct"))
