"""Readers for the study tables kept as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, name + ".parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table.  Filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_roles(spark: SparkSession, folder: str) -> list[dict]:
    """The column-role spec as plain dicts, in table order.

    The spec has one row per answer column, so its size is bounded by the
    schema, not by the data; it shapes the plans (which columns to unpivot,
    bin or orient) and is therefore read on the driver.
    """
    roles = read_table(spark, folder, "variable_roles")
    return [r.asDict() for r in roles.collect()]
