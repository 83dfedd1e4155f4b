"""Comparing query results as multisets, tolerant of float noise and engine type spelling."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("bi_events", "raw_payments", "raw_reservations", "service_states", "allowed_transitions",
              "payload_contracts")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, str):
            try:
                out.append((1, f"{float(v):.6e}"))
            except ValueError:
                out.append((2, v))
        else:
            out.append((3, repr(v)))
    return tuple(out)


def _same(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, str) and isinstance(b, str) and a != b:
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except ValueError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, columns, rel=1e-6) -> None:
    a = normalized(actual)
    e = normalized(expected)
    assert len(a) == len(e), f"row count differs: spark {len(a)} vs reference {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not _same(x, y, rel):
            diffs = [(c, p, q) for c, p, q in zip(columns, x, y) if not _same(p, q, rel)]
            raise AssertionError(f"row {i} differs in {diffs}\nspark:     {x}\nreference: {y}")
