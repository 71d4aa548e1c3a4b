"""Weighted shares per wave of a panel, and how sure their changes are.

The same people answer several waves, so the errors of two waves are not
independent.  Each respondent's influence on a share is ``w * (y - share) / W``;
the variance of a change sums the squared difference of their influences in both
waves.  Multiplied out, these sums need only weights summed by code and by the
code of the wave before, which is all that leaves the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.store import materialize

#: Sums per code: rows, weights, squared weights; then, over respondents who also answered the wave before, rows and
#: products of both weights by the code now, by the code before, and where both are the same.
SUMS = ["n", "w", "w2", "n_both", "p_now", "p_before", "p_same"]


def sums_by_code(rows: DataFrame) -> DataFrame:
    """``SUMS`` of every study, wave and code."""
    earlier = Window.partitionBy("study_id", "respondent").orderBy("wave")
    follows = F.lag("wave").over(earlier) == F.col("wave") - 1
    pairs = rows.select("study_id", "wave", "code", "weight", F.when(follows, F.lag("code").over(earlier)).alias("before"),
                        F.when(follows, F.lag("weight").over(earlier)).alias("weight_before"))
    cells = pairs.groupBy("study_id", "wave", "code", "before").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") ** 2).alias("w2"),
        F.coalesce(F.sum(F.col("weight") * F.col("weight_before")), F.lit(0.0)).alias("p"))
    nothing, none = F.lit(0.0), F.lit(0).cast("long")
    both = F.when(F.col("before").isNotNull(), F.col("n")).otherwise(none)
    same = F.when(F.col("before") == F.col("code"), F.col("p")).otherwise(nothing)

    def line(code: str, *values: Column) -> Column:
        return F.struct(F.col(code).alias("code"), *[v.alias(name) for v, name in zip(values, SUMS)])

    lines = F.array(line("code", F.col("n"), F.col("w"), F.col("w2"), both, F.col("p"), nothing, same),
                    line("before", none, nothing, nothing, none, nothing, F.col("p"), nothing))
    return (cells.select("study_id", "wave", F.inline(lines)).filter("code is not null")
            .groupBy("study_id", "wave", "code").agg(*[F.sum(c).alias(c) for c in SUMS]))


def weighted_shares(rows: DataFrame) -> DataFrame:
    """Share of every code per study and wave, its change since the wave before, and their standard errors.

    ``rows`` has ``study_id``, ``respondent``, ``wave``, ``code`` (not null) and
    ``weight`` (above zero), one row per respondent and wave.  Each wave lists
    all codes that its study has in any wave.  Changes are null if the wave
    before has no rows; errors are null where they would rest on one respondent.
    """
    sums = materialize(sums_by_code(rows), "code-sums")
    grid = sums.select("study_id", "wave").distinct().join(sums.select("study_id", "code").distinct(), "study_id")
    cells = grid.join(sums, ["study_id", "wave", "code"], "left").fillna(0, SUMS)
    wave = Window.partitionBy("study_id", "wave")
    for name, total in [("n", "all_n"), ("w", "all_w"), ("w2", "all_w2"), ("n_both", "all_both"), ("p_now", "all_p")]:
        cells = cells.withColumn(total, F.sum(name).over(wave))
    share = 100 * F.col("w") / F.col("all_w")
    squares = (F.col("w2") * (100 - F.col("share")) ** 2 + (F.col("all_w2") - F.col("w2")) * F.col("share") ** 2) / F.col("all_w") ** 2
    cells = cells.withColumn("share", share).withColumn("squares", F.greatest(squares, F.lit(0.0)))

    earlier = Window.partitionBy("study_id", "code").orderBy("wave")
    follows = F.lag("wave").over(earlier) == F.col("wave") - 1

    def last(name: str) -> Column:
        return F.when(follows, F.lag(name).over(earlier))

    cells = cells.withColumns({"share_0": last("share"), "squares_0": last("squares"), "n_0": last("all_n"), "w_0": last("all_w")})
    product = (10_000 * F.col("p_same") - 100 * F.col("share_0") * F.col("p_now") - 100 * F.col("share") * F.col("p_before")
               + F.col("share") * F.col("share_0") * F.col("all_p")) / (F.col("all_w") * F.col("w_0"))
    changed = F.col("squares") + F.col("squares_0") - 2 * product

    def error(total: Column, n: Column) -> Column:
        return F.when(n > 1, F.sqrt(F.greatest(total, F.lit(0.0)) * n / (n - 1)))

    return cells.select(
        "study_id", "wave", "code", F.col("n").alias("n_rows"), "share", error(F.col("squares"), F.col("all_n")).alias("share_se"),
        (F.col("share") - F.col("share_0")).alias("change"),
        F.when(F.col("share_0").isNotNull(), error(changed, F.col("all_n") + F.col("n_0") - F.col("all_both"))).alias("change_se"))
