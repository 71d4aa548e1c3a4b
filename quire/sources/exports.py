"""Survey exports: CSV files with a header row and free text in their cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.codes import clean_cell

#: Quotes are doubled inside quoted cells; no other character is special.  White
#: space is left to the cell cleaning, and cells may hold line breaks and be long.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
#: Rows of a written file: cells may hold line breaks, so a file is always read by one task.
FILE_ROWS = 200_000


def read_coded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a survey export with every column as text and missing tokens as NULL.

    Columns are named by the header; no types are inferred.  A path that does
    not exist raises an error.
    """
    raw = spark.read.options(**CSV_OPTIONS, inferSchema="false", enforceSchema="false").csv(path)
    return raw.select(*[clean_cell(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as CSV files that ``read_coded_csv`` reads back cell by cell.

    Timestamps carry six decimals.  Large tables become more files, not larger ones.
    """
    cells = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if kind.startswith("timestamp")
             else F.col(c).cast("string").alias(c) for c, kind in table.dtypes]
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "maxCharsPerColumn")}
    table.select(*cells).write.options(**options, quoteAll="true", emptyValue="", nullValue="",
                                       maxRecordsPerFile=FILE_ROWS).csv(path)
