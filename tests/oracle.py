"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (TEST_DATA_DIR must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-9, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree as bags of rows)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        common = [c for c in left.columns if c in right.columns]
    else:
        common = list(left.columns)
    a = sorted(rows_of(left, common), key=_key)
    b = sorted(rows_of(right, common), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
        sa, sb = set(map(repr, a)), set(map(repr, b))
        problems += ["only spark: " + r for r in list(sa - sb)[:max_report]]
        problems += ["only sql: " + r for r in list(sb - sa)[:max_report]]
        return problems
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    for x, y in bad[:max_report]:
        problems.append(f"row differs:\n  spark {x}\n  sql   {y}")
    if bad:
        problems.append(f"{len(bad)} differing rows of {len(a)}")
    return problems
