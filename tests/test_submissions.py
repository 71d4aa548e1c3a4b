"""Current answers from a response table kept as one file or as many, and how cells are cleaned."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.functions.codes import NULL_TOKENS, WHITESPACE_CHARS, clean_cell, normalise_code
from quire.operators import ingest
from quire.operators.ingest import latest_per_key
from quire.plans import outcome
from quire.sources.tables import read_table


def test_wide_rows_are_sorted_once(spark, small):
    latest = latest_per_key(read_table(spark, small, "responses"))
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    planned = latest._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and planned.count("Sort [") == 1


def test_large_deliveries_are_sorted_by_more_tasks(spark, small, monkeypatch):
    raw = read_table(spark, small, "responses")
    expected = latest_per_key(raw)
    monkeypatch.setattr(ingest, "TASK_ROWS", 50)
    latest = latest_per_key(raw)
    assert latest.rdd.getNumPartitions() >= raw.count() / 50 > 8
    assert latest.exceptAll(expected).isEmpty() and latest.count() == expected.count()


def test_cells_are_cleaned_as_python_strips_them(spark):
    """Invented cells, with white space and signs in all places."""
    parts = ["", "4", "0", "~", "!", "é", "nan", "None", "a b", "x" * 30, "\x7f", "-", *NULL_TOKENS]
    spaces = ["", " ", "\t", "\u3000", WHITESPACE_CHARS]
    cells = sorted({a + part + b for part in parts for a in spaces for b in spaces})
    table = spark.createDataFrame([(c,) for c in cells], "cell string")
    found = {r[0]: r[1] for r in table.select("cell", clean_cell("cell")).collect()}
    for cell in cells:
        kept = None if cell in NULL_TOKENS or cell.strip() in ("", "nan", "None") else cell.strip()
        assert found[cell] == kept, repr(cell)
    codes = {"4.0": "4", "0.0": "0", "-.0": "-.0", "-0.0": "0", "x.0": "x.0", "007.0": "7", "98.0": "98", "4.5": "4.5", ".0": ".0"}
    given = spark.createDataFrame(list(codes.items()), "cell string, code string")
    assert given.filter(~F.col("code").eqNullSafe(normalise_code("cell"))).isEmpty()
