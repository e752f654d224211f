"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["users", "records", "checkups", "checkup_answers", "activity_logs", "panel", "screening",
               "record_changes", "member_requests", "band_targets", "embeddings"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat() if not hasattr(v, "hour") else v.replace(tzinfo=None).isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list:
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> tuple[bool, str]:
    """Compare as multisets of rows over the Spark result's columns."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return False, f"oracle lacks columns {missing}"
    from pyspark.sql.types import DateType
    for f in spark_df.schema.fields:
        if isinstance(f.dataType, DateType):
            exp[f.name] = pd.to_datetime(exp[f.name]).dt.date
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(exp, cols), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            return False, f"first difference:\n spark  {x}\n oracle {y}"
    return True, f"{len(a)} rows equal"
