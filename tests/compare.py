"""Row comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", float(v))
    if isinstance(v, float):
        return ("d", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] == "d" and b[0] == "d":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple(str(x[1]) if x[1] is not None else "" for x in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    s = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    d = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} vs sql {len(d)}"
    for a, b in zip(s, d):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, ""
