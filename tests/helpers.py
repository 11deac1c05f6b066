"""Comparison helpers: DuckDB over the same Parquet files, and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v) and not _is_map(v):
            return tuple(norm(x) for x in v.values())
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


STRUCT_SHAPES = [{"t", "x", "y"}, {"x", "y"}, {"type", "ref", "role"}]


def _is_map(d: dict) -> bool:
    """DuckDB returns both structs and maps as dicts; the tables' structs have these field sets."""
    return set(d) not in STRUCT_SHAPES


def spark_rows(df) -> list[tuple]:
    def conv(v):
        if hasattr(v, "asDict") and hasattr(v, "__fields__"):
            return tuple(conv(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((conv(k), conv(x)) for k, x in v.items()))
        if isinstance(v, (list, tuple)):
            return tuple(conv(x) for x in v)
        return norm(v)
    return [conv(r) for r in df.collect()]


def _key(v):
    if isinstance(v, float):
        return ("f", round(v, 4) if math.isfinite(v) else str(v))
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    want = [norm(tuple(r)) for r in want]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        assert close(a, b), f"rows differ:\n  got  {a}\n  want {b}"
