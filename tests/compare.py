"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, limit: int = 10):
    """Assert two row lists are equal as multisets (numbers within 1e-9)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ on {columns}; first: " + "; ".join(
        f"spark={a} sql={b}" for a, b in bad[:limit]
    )
