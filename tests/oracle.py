"""Compare a Spark job with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
                rel: float = 1e-7, abs_: float = 1e-9) -> int:
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    k = [cols.index(c) for c in (key or cols)]

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in (r[i] for i in k))

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"\nspark:  {a}\nduckdb: {b}"
    return len(g)
