"""Helpers that compare a Spark result with the result of DuckDB check SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

from martlens.sources.raw import RAW_TABLES, table_path


def duckdb_result(source_root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in (*RAW_TABLES, "events"):
        path = table_path(source_root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def mismatches(spark_rows: list[tuple], ref_rows: list[tuple], tol: float = 1e-9) -> list:
    """Rows that differ after sorting both sides; empty when they agree."""
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            bad.append((x, y))
    return bad
