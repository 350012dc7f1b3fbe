"""Join helpers for keys where null is a value of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating null as equal to null; keys appear once.

    The condition is ``<=>`` on every key, which Spark still plans as a hash
    or sort-merge equi-join.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("right", "right_outer"):
        fixed = [F.col(f"_r_{k}").alias(k) for k in keys]
    elif how in ("full", "full_outer", "outer"):
        fixed = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        fixed = [left[k].alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*fixed, *[F.col(c) for c in rest])
