"""Comparison helpers: Spark results against DuckDB equivalent SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = ["projects", "participations", "topic_links", "legal_basis", "priority_links",
          "web_links", "web_items", "science_links", "search_clicks", "csv_lines", "file_drops", "indexed_docs", "search_queries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits: int = 15) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 15) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, digits: int = 15) -> None:
    """Same columns and the same multiset of rows (floats equal to a relative 1e-9)."""
    cols, expected = rows_of_duck(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert _close(g, e), f"first differing row:\n spark {g}\n sql   {e}"
