"""Where panel respondents go from one wave to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import normalise_code, share_pct
from quire.operators.ingest import latest_per_key
from quire.spec import DEFAULT_LAYOUT, Layout


def wave_transitions(raw: DataFrame, variable: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Respondents by their code in a wave, whether they answered the next one, and their code there.

    Waves after which a study has no next wave are left out; a respondent who
    skips the next wave counts as not returned, also if they come back later.
    Missing codes, and codes of those who did not return, are ''.

    Rows are shuffled once, by respondent; the rest works on counts.
    """
    s = layout
    rows = raw.select(*s.key, s.id_col, s.submitted_col, variable).repartition(s.study_col, s.respondent_col)
    current = latest_per_key(rows, s).select(*s.key, F.coalesce(normalise_code(variable), F.lit("")).alias("from_code"))
    next_row = Window.partitionBy(s.study_col, s.respondent_col).orderBy(s.wave_col)
    returned = F.coalesce(F.lead(s.wave_col).over(next_row) == F.col(s.wave_col) + 1, F.lit(False))
    moves = current.select(F.col(s.study_col).alias("study_id"), F.col(s.wave_col).alias("wave"), "from_code",
                           returned.alias("returned"), F.lead("from_code").over(next_row).alias("next_code"))
    counts = moves.groupBy("study_id", "wave", "from_code", "returned", F.when(
        F.col("returned"), F.col("next_code")).otherwise("").alias("to_code")).agg(F.count(F.lit(1)).alias("n_respondents"))
    followed = counts.select("study_id", (F.col("wave") - 1).alias("wave")).distinct()
    total = F.sum("n_respondents").over(Window.partitionBy("study_id", "wave", "from_code"))
    return counts.join(followed, ["study_id", "wave"], "left_semi").withColumn(
        "row_pct", share_pct(F.col("n_respondents"), total))
