"""Compare a Spark result with the same question asked of DuckDB.

Tables are registered as DuckDB views under their own names, so reference SQL
reads exactly what the Spark job reads.  Results are compared as unordered sets
of rows, numbers within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, 0.0, str(v)))
        elif isinstance(v, (int, float)):
            exact = isinstance(v, int) or float(v).is_integer()
            out.append((2, float(v) if exact else float(f"{float(v):.9g}"), ""))
        else:
            out.append((3, 0.0, repr(v)))
    return out


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list:
    return [[_norm_value(v) for v in rec] for rec in pdf[list(columns)].itertuples(index=False)]


def assert_same(spark_df, duck_pdf: pd.DataFrame, key=None, rel=1e-6, abs_tol=1e-9):
    """Assert a Spark DataFrame and a DuckDB result hold the same rows."""
    got_pdf = spark_df.toPandas()
    cols = list(got_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    assert not missing, f"expected result lacks columns {missing}"
    got = rows_of(got_pdf, cols)
    want = rows_of(duck_pdf, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        idx = [cols.index(k) for k in key]
        kf = lambda r: _sort_key([r[i] for i in idx]) + _sort_key(r)
    else:
        kf = _sort_key
    got.sort(key=kf)
    want.sort(key=kf)
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, a, b, g[:3]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
