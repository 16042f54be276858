"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    got_cols = rel.columns
    missing = [c for c in columns if c not in got_cols]
    assert not missing, f"SQL lacks columns {missing}"
    pdf = rel.df()[list(columns)]
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, (bool, int, float)):
            out.append((1, v))
        elif isinstance(v, str):
            out.append((2, v))
        else:
            out.append((3, str(v)))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, columns, key_cols=None):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    if key_cols:
        idx = [columns.index(k) for k in key_cols]
        kf = lambda r: _key([r[i] for i in idx])
    else:
        kf = _key
    a = sorted(spark_rows, key=kf)
    b = sorted(duck_rows, key=kf)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            assert _close(va, vb), f"column {c} differs: spark {va!r} vs sql {vb!r}\nspark row {ra}\nsql row {rb}"
