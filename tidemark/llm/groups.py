"""Comparing the members of many groups, however large one group is.

A group is split into blocks of bounded size, and every pair of blocks
becomes a piece of work of its own.  Rows of a piece lie together in a sorted
partition and are handed over as arrays, many pieces per batch, because most
groups have only two or three members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pieces(members: DataFrame, weight: str, rows: int, total: int) -> DataFrame:
    """``members`` (group, id, ...) of groups with two members or more, dealt to pieces (group, left, right).

    No block is expected to hold more than ``rows`` members or a sum of
    ``weight`` above ``total``.  A member of block b is in the pieces (b, x)
    and (x, b) of all blocks x; column ``block`` says which side it is on.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(weight).alias("sum")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / rows), F.ceil(F.col("sum") / total)).cast("int")
    dealt = members.join(sizes.select("group", blocks.alias("blocks")), "group")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", F.lit(3)), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other)
    return dealt.select(
        *members.columns, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )


def together(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with equal ``keys`` next to each other in one partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with equal ``keys``, across batch borders."""
    rest: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch}
        if rest is not None:
            columns = {c: np.concatenate([rest[c], columns[c]]) for c in columns}
        changed = np.zeros(len(columns[keys[0]]) - 1, dtype=bool)
        for k in keys:
            changed |= columns[k][1:] != columns[k][:-1]
        borders = [0, *(np.flatnonzero(changed) + 1)]
        for a, b in zip(borders, borders[1:]):
            yield {c: v[a:b] for c, v in columns.items()}
        rest = {c: v[borders[-1] :] for c, v in columns.items()}
    if rest is not None:
        yield rest
