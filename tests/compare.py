"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("members", "purchases", "member_updates", "upload_lines", "postal_areas", "customer", "orders")


def duck_query(sql: str, data_dir: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating, float)):
        # Integer columns holding nulls arrive as floats; compare them as integers.
        return int(v) if float(v).is_integer() and abs(v) < 2**53 else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # Dates come back from some engines as midnight timestamps.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def diff_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns=None, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the differences."""
    columns = list(columns or spark_pdf.columns)
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return f"columns missing from reference result: {missing}"
    a, b = rows_of(spark_pdf, columns), rows_of(duck_pdf, columns)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return ""
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)][:limit]
    return f"rows {len(a)} vs {len(b)}; first differing (spark, reference): {bad}"
