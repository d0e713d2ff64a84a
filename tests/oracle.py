"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "headlines", "page_fetches", "stage_lines", "position_pairs", "price_lines", "climate_lines", "survey_lines", "grid_maps",
    "readings", "route_logs", "graph_lines", "estimates",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return v.replace(tzinfo=None)
        except TypeError:
            return v
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-6):
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(columns) <= set(names), f"SQL lacks columns {set(columns) - set(names)}"
    want = rows_of(want, columns)
    key = lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
