"""Tables kept as versions: a new version replaces the last one in a single step.

Each write goes to a folder of its own, named by its time.  Readers take the
newest folder that was written completely, so they never see half a table and
a failed write changes nothing.  Old versions stay until someone clears them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def write_version(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``table`` as the newest version of ``name`` and read it back."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder}/{name}/{version}"
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def read_latest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest complete version of ``name``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = sorted(status.getPath().getParent().toString() for status in found or ())
    if not versions:
        raise FileNotFoundError(f"no complete version of {name} in {folder}")
    return spark.read.parquet(versions[-1])
