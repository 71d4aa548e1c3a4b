"""The delivery job writes every table, keeps failing rows out and replaces earlier versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.plans.delivery import write_delivery
from quire.sources.tables import read_table, table_path
from quire.sources.versions import read_latest, write_version


@pytest.fixture
def folder(spark, small, tmp_path):
    """The small tables, with the first hundred submissions moved to an impossible wave."""
    for name in ("studies", "variable_roles", "codebook_rows", "answer_edits", "responses"):
        table = read_table(spark, small, name)
        if name == "responses":
            broken = F.col("submission_id").isin([r[0] for r in table.select("submission_id").distinct()
                                                  .orderBy("submission_id").limit(100).collect()])
            table = table.withColumn("wave", F.when(broken, 0).otherwise(F.col("wave")))
        table.write.parquet(table_path(str(tmp_path / "in"), name))
    return str(tmp_path / "in")


def test_delivery_is_written_and_replaced(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    written = write_delivery(spark, folder, out)
    for name, table in written.items():
        assert read_latest(spark, out, name).count() == table.count() > 0
    failing = written["quarantine"].filter("reason = 'bad_wave'")
    assert failing.count() == 100
    assert written["current_responses"].join(failing, "submission_id").isEmpty()
    keys = ["study_id", "serial", "wave"]
    assert written["corrected_responses"].select(keys).distinct().count() == written["current_responses"].count()
    write_version(spark.range(3), out, "quarantine")
    assert read_latest(spark, out, "quarantine").count() == 3
    with pytest.raises(FileNotFoundError):
        read_latest(spark, out, "missing")
