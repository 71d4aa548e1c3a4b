"""Codebook rows turned into value labels and question labels, per study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.codes import normalise_codebook_value


def codebook_entries(rows: DataFrame) -> DataFrame:
    """Rows that define a (variable, code): named variable, non-blank code.

    Variable names are not trimmed, so " interest" and "interest" differ.
    Copies of a sheet row (same study and row number) count once.
    """
    return (rows.dropDuplicates(["study_id", "row_no"])
            .filter(F.col("variable").isNotNull() & (F.col("variable") != ""))
            .withColumn("code", normalise_codebook_value("value"))
            .filter(F.col("code") != ""))


def value_labels(rows: DataFrame) -> DataFrame:
    """One label per (study, variable, code): the row with the largest row_no wins."""
    return (codebook_entries(rows)
            .groupBy("study_id", "variable", "code")
            .agg(F.max_by("value_labels", "row_no").alias("value_label")))


def variable_labels(rows: DataFrame) -> DataFrame:
    """One question label per (study, variable): the first row wins, even if blank."""
    named = (rows.dropDuplicates(["study_id", "row_no"])
             .filter(F.col("variable").isNotNull() & (F.col("variable") != "")))
    return (named.groupBy("study_id", "variable")
            .agg(F.coalesce(F.min_by("label", "row_no"), F.lit("")).alias("label")))


def codebook_conflicts(rows: DataFrame) -> DataFrame:
    """Entries defined on several rows with different labels, and the winning label."""
    entries = codebook_entries(rows)
    grouped = entries.groupBy("study_id", "variable", "code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("value_labels")
         + F.max(F.col("value_labels").isNull().cast("int"))).alias("n_labels"),
        F.max_by("value_labels", "row_no").alias("winner"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"))
    return (grouped.filter(F.col("n_labels") >= 2)
            .select("study_id", "variable", "code", F.col("n_rows").cast("bigint"),
                    F.col("n_labels").cast("bigint"), "winner",
                    F.col("first_row").cast("int"), F.col("last_row").cast("int")))


def label_codes(codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the study's value label to each code, falling back to the code.

    The label table is bounded by the codebooks, not by the answers; Spark
    broadcasts it when its estimated size is under the broadcast threshold
    and falls back to a sort-merge join otherwise.
    """
    lab = labels.select("study_id", "variable", "code", "value_label",
                        F.lit(True).alias("_labelled"))
    joined = codes.join(lab, ["study_id", "variable", "code"], "left")
    labelled = F.coalesce(F.col("_labelled"), F.lit(False))
    return joined.select(
        "submission_id", "study_id", "variable", "code",
        F.when(labelled, F.col("value_label")).otherwise(F.col("code")).alias("value_label"),
        labelled.alias("labelled"))


def codebook_coverage(codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Answer codes without a codebook entry, and whether the variable is known."""
    counts = codes.groupBy("study_id", "variable", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = labels.select("study_id", "variable", "code")
    unlabelled = counts.join(keys, ["study_id", "variable", "code"], "left_anti")
    known = labels.select("study_id", "variable").distinct().withColumn("_known", F.lit(True))
    return (unlabelled.join(known, ["study_id", "variable"], "left")
            .select("study_id", "variable", "code", F.col("n_rows").cast("bigint"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("variable_known")))
