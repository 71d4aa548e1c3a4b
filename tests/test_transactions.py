"""Items of transactions: decoded as the column functions do, without label tables in every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.functions import codes as C

# Codes made up for the test.
CELLS = ["4", "4.0", "-3.0", "007.0", "-0.0", "00.0", "4.00", "04", "1e1", "+5", ".5", "10.1", "-1", "x", "99", "2.0.0"]


def test_texts_are_decoded_like_columns(spark):
    rows = spark.createDataFrame([(c,) for c in CELLS], "cell string").select(
        "cell", C.rewrite_float_integer(F.col("cell")).alias("code")).withColumns(
        {p: C.bin_code("code", p) for p in C.BIN_PRESETS}).collect()
    for row in rows:
        assert C.code_text(row.cell) == row.code
        assert [C.bin_text(row.code, p) for p in C.BIN_PRESETS] == [row[p] for p in C.BIN_PRESETS]
