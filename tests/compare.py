"""Compare a Spark result with the same question answered by SQL on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["ticks", "raw_lines", "archives", "day_files", "manifest_snapshots", "commodity_dim"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """Spark DataFrame ``df`` and ``sql`` on DuckDB return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    exact_got = Counter(tuple(_norm(v, 6) for v in r) for r in got)
    exact_exp = Counter(tuple(_norm(v, 6) for v in r) for r in expected)
    if exact_got == exact_exp:
        return
    # Fall back to a tolerant pairwise match after sorting on a stable key.
    def key(r):
        return tuple((x is None, str(_norm(x, 3))) for x in r)

    g = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=key)
    e = sorted((tuple(_norm(v, 12) for v in r) for r in expected), key=key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, bad[:5]
