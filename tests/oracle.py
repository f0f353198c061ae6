"""Comparison of Spark results with the same results computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "listings", "region_states")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows, spark_cols, oracle_cols, oracle_rows, ordered=False, rel=1e-9):
    """Returns None when equal, else a short description of the first difference."""
    if list(spark_cols) != list(oracle_cols):
        return f"columns differ: {spark_cols} vs {oracle_cols}"
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in oracle_rows]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"rows differ: {ra} vs {rb}"
    return None


def canonical(rows) -> list[tuple]:
    """Rows as tuples in a fixed order that tolerates nulls."""
    return sorted((tuple(r) for r in rows), key=_key)
