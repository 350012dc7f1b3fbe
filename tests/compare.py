"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def normalized(rows, places: int = 6):
    """Rows as sorted tuples with floats rounded, NaN and structs made comparable."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def first_difference(left, right, places: int = 6):
    """None when the row multisets match, else a short description."""
    a, b = normalized(left, places), normalized(right, places)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row:\n  {x}\n  {y}"
    return None
