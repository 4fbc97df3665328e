"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def normalised_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_as_sql(df, data_dir: str, sql: str) -> None:
    """The Spark result equals the SQL result: same columns and the same multiset of rows."""
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalised_rows(df.collect())
    want = normalised_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
