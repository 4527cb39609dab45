"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _rounded(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, digits))
        else:
            out.append(v)
    return tuple(out)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert that ``df`` holds the same multiset of rows as ``sql`` on DuckDB."""
    got = _rows(df.collect())
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    got_s = sorted(got, key=lambda r: _sort_key(_rounded(r)))
    want_s = sorted(want, key=lambda r: _sort_key(_rounded(r)))
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
