"""Which few answers single a respondent out.

Counts are taken on the different answer profiles of a group, not on its rows,
so only the first step, which gathers each respondent's profiles, follows the
size of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.store import materialize

#: Fewest respondents that may share a combination of answers.
LEAST = 5


def known_combinations(variables: list[str], answer: Callable[[str], Column]) -> Column:
    """All combinations of variables that have an answer, as (``parts``, ``answers``).

    ``parts`` has one bit per variable and ``answers`` the codes of those variables.
    """
    found = []
    for size in range(1, len(variables) + 1):
        for chosen in combinations(range(len(variables)), size):
            codes = [answer(variables[i]) for i in chosen]
            known = codes[0].isNotNull()
            for code in codes[1:]:
                known = known & code.isNotNull()
            found.append(F.when(known, F.struct(F.lit(sum(1 << i for i in chosen)).alias("parts"),
                                                F.array(*codes).alias("answers"))))
    return F.array_compact(F.array(*found))


def rare_combinations(rows: DataFrame, group: str, owner: str, variables: list[str], least: int = LEAST) -> DataFrame:
    """The smallest combinations of ``variables`` that fewer than ``least`` owners of a group share.

    One row per input row and combination: the columns of ``rows``,
    ``combination`` (names joined by commas) and ``n_owners``.  A combination
    with a smaller rare one inside is left out, and so are those with a null.
    An owner with several rows counts once.
    """
    profile = F.struct(*variables)
    owners = rows.groupBy(group, owner).agg(F.collect_set(profile).alias("profiles"))
    held = F.array_distinct(F.flatten(F.transform("profiles", lambda p: known_combinations(variables, lambda v: p[v]))))
    counts = owners.select(group, F.explode(held).alias("held")).groupBy(group, "held").agg(F.count(F.lit(1)).alias("n_owners"))
    rare = materialize(counts.filter(F.col("n_owners") < least), "rare-combinations")

    profiles = owners.select(group, F.explode("profiles").alias("profile")).distinct()
    met = (profiles.select(group, "profile", F.explode(known_combinations(variables, lambda v: F.col("profile")[v])).alias("held"))
           .join(rare, [group, "held"]).groupBy(group, "profile")
           .agg(F.collect_list(F.struct(F.col("held.parts").alias("parts"), "n_owners")).alias("rare")))
    smallest = F.filter("rare", lambda r: ~F.exists("rare", lambda other: (other["parts"] != r["parts"]) & (
        other["parts"].bitwiseAND(r["parts"]) == other["parts"])))
    found = materialize(met.select(F.col(group).alias("_group"), F.col("profile").alias("_profile"),
                                   smallest.alias("_rare")), "rare-profiles")
    names = F.array_join(F.array_compact(F.array(*[
        F.when(F.col("_found.parts").bitwiseAND(F.lit(1 << i)) != 0, F.lit(v)) for i, v in enumerate(variables)])), ",")
    return (rows.withColumn("_own", profile).join(found, (F.col(group) == F.col("_group")) & (F.col("_own") == F.col("_profile")))
            .select(*rows.columns, F.explode("_rare").alias("_found"))
            .select(*rows.columns, names.alias("combination"), F.col("_found.n_owners").alias("n_owners")))
