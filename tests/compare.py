"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

FEED_TABLES = ("customers", "plans", "internet_usage", "recharge", "complaints", "churn_dates",
               "customer_extracts", "session_towers", "towers", "locations")


def duckdb_rows(source_dir: str, sql: str, tables=FEED_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append((1, round(n[1], 6)))
        elif n[0] == "nan":
            out.append((2, 0))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((3, str(v)))
    return tuple(out)


def values_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, exact: bool = False):
    """Same multiset of rows (or same sequence when ordered); floats compared closely, or
    bit for bit when ``exact``."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i} widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            ok = values_equal(x, y, rel=0.0, abs_tol=0.0) if exact else values_equal(x, y)
            assert ok, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
