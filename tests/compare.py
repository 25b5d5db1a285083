"""Row-set comparison of a DataFrame with the result of reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from careops.sources.tables import TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of `folder` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), str(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[1:])) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (Decimal, int)) and isinstance(b, (Decimal, int)):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(df, con, sql: str, tol: float = 1e-9) -> None:
    """The DataFrame and the SQL give the same multiset of rows and columns."""
    got_cols = df.columns
    res = con.execute(sql)
    exp_cols = [c[0] for c in res.description]
    assert got_cols == exp_cols, f"columns {got_cols} != {exp_cols}"
    expected = sorted(res.fetchall(), key=_key)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_same(x, y, tol) for x, y in zip(g, e)), f"row {g} != {e}"
