"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:+.9e}") for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf, columns=None) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    columns = columns or list(pdf.columns)
    return columns, rows_of(pdf, columns)


def assert_same(sdf, ddf: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    columns = list(sdf.columns)
    assert set(columns) == set(ddf.columns), (columns, list(ddf.columns))
    _, srows = spark_rows(sdf, columns)
    drows = rows_of(ddf, columns)
    if len(srows) != len(drows):
        sset, dset = set(map(repr, srows)), set(map(repr, drows))
        only_s = sorted(sset - dset)[:5]
        only_d = sorted(dset - sset)[:5]
        raise AssertionError(f"row count {len(srows)} != {len(drows)}\nonly spark: {only_s}\nonly duckdb: {only_d}")
    if key:
        idx = [columns.index(k) for k in key]
        srows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        drows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        srows.sort(key=_sort_key)
        drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        assert _close(a, b, rel), f"\nspark : {a}\nduckdb: {b}"
