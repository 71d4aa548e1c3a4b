"""Survey exports stay readable by many tasks however large the table is."""

from __future__ import annotations

from quire.sources import exports


def test_large_tables_become_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "FILE_ROWS", 40)
    # Answers made up for the test, with line breaks inside.
    table = spark.range(100).selectExpr("cast(id as string) id", "concat('line ', id, '\n', 'next') text").coalesce(1)
    exports.write_csv(table, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 3
    assert exports.read_coded_csv(spark, str(tmp_path / "export")).exceptAll(table).isEmpty()
