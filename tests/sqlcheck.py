"""Compare a DataFrame with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6e}" if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same(df, con, sql):
    got = df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False, name=None)), key=_key)
    b = sorted(([_norm(v) for v in r] for r in want.itertuples(index=False, name=None)), key=_key)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _close(tuple(x), tuple(y))]
    assert not bad, bad[:3]
