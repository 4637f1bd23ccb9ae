"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            items = zip(v["key"], v["value"])
        else:
            items = v.items()
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in items)))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if isinstance(v, bytes):
        return ("b", v)
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v[0] == "f":
            out.append((1, f"{v[1]:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] != b[0]:
        return False
    if a[0] == "m":
        return len(a[1]) == len(b[1]) and all(
            k1 == k2 and _close(v1, v2) for (k1, v1), (k2, v2) in zip(a[1], b[1])
        )
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def diff(actual_rows, expected_rows, limit: int = 5) -> str:
    """Empty when the two row multisets agree (doubles to 1e-9), else a report."""
    a, e = normalize(actual_rows), normalize(expected_rows)
    if len(a) != len(e):
        return f"row counts differ: got {len(a)}, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"got {x} expected {y}" for x, y in bad[:limit])
    return ""
