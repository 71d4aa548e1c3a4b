"""Oriented numeric traits: parse, orient, summarise, impute and standardise per study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.codes import numeric_from_code
from quire.operators.answers import code_of
from quire.operators.store import materialize
from quire.spec import DEFAULT_LAYOUT, Layout, Trait


def orient_scales(current: DataFrame, traits: list[Trait], layout: Layout = DEFAULT_LAYOUT,
                  keep: list[Column] = ()) -> DataFrame:
    """One row per current row: trait = offset + sign * num(answer), no range check.

    ``keep`` adds other columns of the same row, which later steps carry along.
    """
    def const(v):
        return F.lit(None if v is None else float(v)).cast("double")
    # Codes are columns of their own step, so each is worked out once per row.
    coded = current.select("*", *[code_of(t.variable).alias(f"_code{i}") for i, t in enumerate(traits)])
    cols = [(const(t.offset) + const(t.sign) * numeric_from_code(f"_code{i}")).alias(t.name)
            for i, t in enumerate(traits)]
    return coded.select(F.col(layout.id_col).alias("submission_id"),
                        F.col(layout.study_col).alias("study_id"), *cols, *keep)


def _long(wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.unpivot(["submission_id", "study_id"], names, "trait", "value")


def trait_statistics(oriented: DataFrame, names: list[str]) -> DataFrame:
    """Per (study, trait): count, missing, mean, population SD, min and max."""
    agg = _long(oriented, names).groupBy("study_id", "trait").agg(
        F.count("value").alias("n"), F.count(F.lit(1)).alias("_rows"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd_pop"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return agg.select("study_id", "trait", F.col("n").cast("bigint"),
                      (F.col("_rows") - F.col("n")).cast("bigint").alias("n_missing"),
                      "mean", "sd_pop", "min_value", "max_value")


def study_medians(oriented: DataFrame, names: list[str]) -> DataFrame:
    """Exact interpolated median of every trait per study (one wide row per study).

    Spark's exact percentile keeps a value -> count map per group and
    merges the maps of partial aggregates, so its memory follows the
    distinct values of a scale, not the rows of a study.
    """
    return oriented.groupBy("study_id").agg(*[F.median(n).alias("_m_" + n) for n in names])


def impute_median(oriented: DataFrame, names: list[str]) -> DataFrame:
    """Replace NULL traits by the study median; traits with no value stay NULL."""
    # One row per study, written first: its true size tells Spark to broadcast it.
    med = materialize(study_medians(oriented, names), "medians")
    j = oriented.join(med, "study_id", "left")
    return j.select(*[F.coalesce(F.col(c), F.col("_m_" + c)).alias(c) if c in names else F.col(c)
                      for c in oriented.columns])


def approx_medians(oriented: DataFrame, names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per (study, trait): exact count and an approximate median that occurs in the data.

    ``percentile_approx`` returns an observed value whose rank is within
    n / accuracy of the middle, from mergeable sketches of bounded size.
    """
    agg = _long(oriented, names).groupBy("study_id", "trait").agg(
        F.count("value").alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median_approx"))
    return agg.filter(F.col("n") > 0).select("study_id", "trait", F.col("n").cast("bigint"),
                                              F.col("median_approx").cast("double"))


def standardize(imputed: DataFrame, names: list[str]) -> DataFrame:
    """Z-score each trait within its study (population SD); SD 0 gives 0, NULL stays NULL."""
    stats = materialize(imputed.groupBy("study_id").agg(
        *[F.avg(n).alias("_mu_" + n) for n in names], *[F.stddev_pop(n).alias("_sd_" + n) for n in names]), "spreads")
    j = imputed.join(stats, "study_id", "left")
    cols = []
    for n in imputed.columns:
        if n not in names:
            cols.append(F.col(n))
            continue
        x, mu, sd = F.col(n), F.col("_mu_" + n), F.col("_sd_" + n)
        cols.append(F.when(x.isNull(), F.lit(None).cast("double"))
                    .when(sd == 0, F.lit(0.0)).otherwise((x - mu) / sd).alias(n))
    return j.select(*cols)
