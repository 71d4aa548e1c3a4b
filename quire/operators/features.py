"""The labelled modelling table and the per-study statistics built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import MISSING_CATEGORY, share_pct
from quire.operators.answers import code_of
from quire.spec import DEFAULT_LAYOUT, Layout


def supervised_table(labelled: DataFrame, features: list[str], excluded: list[str] = (),
                     layout: Layout = DEFAULT_LAYOUT, keep: list[str] = ()) -> DataFrame:
    """Label plus each feature as a categorical code, NULL made the category "Missing".

    Columns in ``excluded`` (for example the direct signals) stay in the
    schema as NULL so that both feature sets share one layout.  ``keep`` names
    further columns of the labelled rows.
    """
    cols = [F.col(layout.id_col).alias("submission_id"), F.col(layout.study_col).alias("study_id"),
            F.col("label").cast("int").alias("label"), *keep]
    for f in features:
        if f in excluded:
            cols.append(F.lit(None).cast("string").alias(f))
        else:
            cols.append(F.coalesce(code_of(f), F.lit(MISSING_CATEGORY)).alias(f))
    return labelled.select(*cols)


def feature_cells(table: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """Long form (ids, label, variable, code) of the non-NULL feature cells."""
    pairs = F.array(*[F.struct(F.lit(f).alias("variable"), F.col(f).alias("code")) for f in features])
    return (table.select("submission_id", "study_id", "label", *keep, F.inline(pairs))
            .filter(F.col("code").isNotNull()))


def study_totals(table: DataFrame, by: list[str] = ("study_id",)) -> DataFrame:
    """Labelled rows N and positives P per group."""
    return table.groupBy(*by).agg(F.count(F.lit(1)).alias("n_all"),
                                  F.sum("label").cast("bigint").alias("p_all"))


def target_rate_by_answer(table: DataFrame, features: list[str]) -> DataFrame:
    """Outcome rate and lift for every feature code, "Missing" included."""
    counts = feature_cells(table, features).groupBy("study_id", "variable", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").alias("n_positive"))
    joined = counts.join(study_totals(table), "study_id")
    rate = F.col("n_positive") / F.col("n_rows")
    base = F.try_divide(F.col("p_all").cast("double"), F.col("n_all").cast("double"))
    return joined.select(
        "study_id", "variable", "code", F.col("n_rows").cast("bigint"),
        F.col("n_positive").cast("bigint"), share_pct(F.col("n_positive"), F.col("n_rows")).alias("positive_pct"),
        F.when(F.col("p_all") > 0, rate / base).alias("lift"))


def one_hot_vocabulary(table: DataFrame, features: list[str]) -> DataFrame:
    """Every (variable, code) of a study's labelled rows with a 0-based position.

    Positions follow (variable, code) order; the window partitions hold a
    study's vocabulary, which is bounded by the codes, not by the rows.
    """
    counts = feature_cells(table, features).groupBy("study_id", "variable", "code").agg(
        F.count(F.lit(1)).alias("n_rows"))
    pos = F.row_number().over(Window.partitionBy("study_id").orderBy("variable", "code")) - 1
    return counts.select("study_id", "variable", "code", F.col("n_rows").cast("bigint"),
                         pos.cast("int").alias("position"))


def balanced_weights(table: DataFrame, by: list[str] = ("study_id",)) -> DataFrame:
    """Class weight n / (2 * n_class) per group and present class."""
    classes = table.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy(*by))
    return classes.select(*by, F.col("label").cast("int"), F.col("n_class").cast("bigint"),
                          (total / (F.lit(2.0) * F.col("n_class"))).alias("weight"))
