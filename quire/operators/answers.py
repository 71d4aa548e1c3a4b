"""Code-level views of the current answer table.

Current rows hold cleaned cells; ``code`` rewrites float integers and
``num`` parses numbers with sentinels and junk as missing.  The long views
unpivot without a shuffle; the per-study counts aggregate the wide rows
first and unpivot only the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.codes import (SENTINELS, bin_code, numeric_from_code,
                                   rewrite_float_integer, share_pct)
from quire.spec import DEFAULT_LAYOUT, Layout


def code_of(cell: Column | str) -> Column:
    """Normalised code of an already cleaned cell."""
    return rewrite_float_integer(F.col(cell) if isinstance(cell, str) else cell)


def _long(df: DataFrame, ids: list[str], variables: list[str], value: Column | None = None,
          name: str = "code") -> DataFrame:
    """Unpivot ``variables`` into (ids..., variable, name) with code(x) values.

    The unpivot is an Expand over the cleaned cells; the code expression is
    applied once to the single value column, which keeps the generated code
    small however many questions the table has.
    """
    out = (df.unpivot(ids, variables, "variable", "_cell")
           .select(*ids, "variable", code_of("_cell").alias("code")))
    if value is not None:
        out = out.select(*ids, "variable", value.alias(name))
    return out


def normalised_codes(current: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                     with_wave: bool = False) -> DataFrame:
    """One row per current row and coded question with a non-NULL code."""
    ids = [layout.id_col, layout.study_col] + ([layout.wave_col] if with_wave else [])
    variables = layout.code_columns(current.columns)
    return _long(current, ids, variables).filter(F.col("code").isNotNull())


def numeric_values(current: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per current row and coded question whose number is not NULL."""
    ids = [layout.id_col, layout.study_col]
    variables = layout.code_columns(current.columns)
    return (_long(current, ids, variables, numeric_from_code(F.col("code")), "value")
            .filter(F.col("value").isNotNull()))


def scale_bins(current: DataFrame, bins: dict[str, str],
               layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per current row and binned scale that falls in a bin."""
    ids = [layout.id_col, layout.study_col]
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               bin_code(code_of(v), preset).alias("bin"))
                      for v, preset in bins.items()])
    return current.select(*ids, F.inline(pairs)).filter(F.col("bin").isNotNull())


def nonresponse_rates(current: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per study and coded question: missing, sentinel, unparsed and valid cells.

    The unpivoted cells are counted with map-side partial aggregation, so a
    hot study only adds rows to already-combined (study, question) groups.
    """
    ids = [layout.study_col]
    cells = _long(current, ids, layout.code_columns(current.columns))
    code = F.col("code")
    sentinel = code.isin(*SENTINELS)
    agg = cells.groupBy(F.col(layout.study_col).alias("study_id"), "variable").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(code.isNull()).alias("n_missing"),
        F.count_if(sentinel).alias("n_sentinel"),
        F.count_if(code.isNotNull() & ~sentinel & numeric_from_code(code).isNull()).alias("n_unparsed"))
    bad = F.col("n_missing") + F.col("n_sentinel") + F.col("n_unparsed")
    return agg.select(
        "study_id", "variable", F.col("n_rows").cast("bigint"),
        F.col("n_missing").cast("bigint"), F.col("n_sentinel").cast("bigint"),
        F.col("n_unparsed").cast("bigint"), (F.col("n_rows") - bad).cast("bigint").alias("n_valid"),
        share_pct(bad, F.col("n_rows")).alias("missing_pct"))


def answer_frequencies(codes: DataFrame, by: list[str]) -> DataFrame:
    """Share of each code among the non-NULL codes of a question, per ``by`` group.

    The window runs over the aggregated (group, variable, code) table, whose
    partitions hold one question's distinct codes, not its rows.
    """
    counts = codes.groupBy(*by, "variable", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*by, "variable"))
    return counts.select(*by, "variable", "code", F.col("n_rows").cast("bigint"),
                         share_pct(F.col("n_rows"), total).alias("valid_pct"))
