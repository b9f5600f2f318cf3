"""Shared test helpers: DuckDB views over the Parquet tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')"
            )
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, places)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        v = v.item()
        return _norm(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return cols, sorted(
        (tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql: str, cols, places: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], places) for c in cols))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str, places: int = 6):
    cols, got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, cols, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
