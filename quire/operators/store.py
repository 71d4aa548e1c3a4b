"""Intermediate tables written to the shared checkpoint folder.

Iterative operators (rule levels, tree levels, k-means steps) write each
step's result as Parquet under ``spark.checkpoint.dir`` and read it back.
That cuts the lineage, survives the loss of executors, and gives the
optimizer true file sizes, so a small step result is broadcast by the size
threshold while a large one falls back to a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import scratch_dir, shuffle_partitions

_MADE: list[str] = []


def materialize(df: DataFrame, name: str, spread: bool = False) -> DataFrame:
    """Write ``df`` to a fresh folder in the checkpoint folder and read it back.

    With ``spread`` the rows are first spread over the configured shuffle
    partitions, for tables that feed CPU-heavy per-row steps: adaptive
    execution may have coalesced a small shuffle into one partition, and a
    single file would then feed a single task on every later read.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    if spread:
        df = df.repartition(shuffle_partitions(spark))
    df.write.mode("errorifexists").parquet(path)
    _MADE.append(path)
    return spark.read.parquet(path)


def tables_made() -> int:
    """How many tables ``materialize`` has written in this process."""
    return len(_MADE)


def remove_tables(spark: SparkSession, since: int, keep_last: bool = True) -> None:
    """Remove tables written after the first ``since``, the very last one excepted.

    For jobs that have read them for the last time; only folders that this
    process made are ever removed.
    """
    end = len(_MADE) - 1 if keep_last else len(_MADE)
    for i in range(since, end):
        if _MADE[i]:
            path = spark._jvm.org.apache.hadoop.fs.Path(_MADE[i])
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _MADE[i] = ""
