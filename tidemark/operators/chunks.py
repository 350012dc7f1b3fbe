"""Deterministic splitting of hot groups into contiguous chunks.

Ordered work per group (a successor, a running count, a rank) is normally a
window partitioned by the group, which puts a hot group into one task.  A
chunk id splits each group into contiguous ranges of an ordering value, so
the window can run per (group, chunk) and only the chunk boundaries need a
second, tiny step.

The largest groups above a chunk's size are hot; at most as many as there
are shuffle partitions are taken, so their cut points form a table with a proven
size bound, which is broadcast to every task; each row then finds its chunk
with one hash lookup.  Every other group is one chunk.  The cut points are
found once and stand in the plan as values, so every branch that recomputes
a chunk id agrees.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per chunk of a hot group: about one task's worth of sorting.
ROWS_PER_CHUNK = 500_000
# Upper bound on chunks per group, so chunk tables stay small.
MAX_CHUNKS = 4096
# Chunk sizes are off by at most one part in this many of a group.
QUANTILE_ACCURACY = 20_000


def with_chunks(
    df: DataFrame,
    groups,
    value: Column,
    out: str = "_chunk",
    rows_per_chunk: int = ROWS_PER_CHUNK,
    max_groups: int | None = None,
    max_chunks: int = MAX_CHUNKS,
) -> DataFrame:
    """``df`` with column ``out``: the row's chunk (0-based, increasing with ``value``).

    ``value`` is a numeric expression over ``df`` that orders rows within a
    group; equal values share a chunk.  The ``max_groups`` largest groups
    with more than ``rows_per_chunk`` rows (default: as many as there are
    shuffle partitions) are cut at approximate quantiles, so an outlying
    value does not leave the other rows in one chunk.  Any group left whole
    is no larger than the smallest of those, so at most a ``1 / max_groups``
    share of all rows.  Two small jobs find the hot groups and their cuts.
    """
    groups = list(groups)
    spark = df.sparkSession
    limit = max_groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*groups, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sizes = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(rows_per_chunk))
    hot = sizes.orderBy(F.col("_n").desc()).limit(limit).collect()
    if not hot:
        return df.withColumn(out, F.lit(0))
    pieces = min(max_chunks, math.ceil(hot[0]["_n"] / rows_per_chunk))
    shares = [i / pieces for i in range(1, pieces)]

    def table(rows, *more):
        keys = [T.StructField(f"_g_{g}", df.schema[g].dataType) for g in groups]
        return F.broadcast(spark.createDataFrame(rows, T.StructType(keys + list(more))))

    def same(left, right):
        return reduce(and_, [left[g].eqNullSafe(right[f"_g_{g}"]) for g in groups])

    named = table([tuple(r[g] for g in groups) for r in hot])
    cuts = values.join(named, same(values, named), "left_semi").groupBy(*groups).agg(
        F.percentile_approx("_v", shares, QUANTILE_ACCURACY).alias("_cuts")
    )
    found = [(*(r[g] for g in groups), r["_cuts"]) for r in cuts.collect()]
    cut_table = table(found, T.StructField("_cuts", T.ArrayType(T.DoubleType())))
    joined = df.join(cut_table, same(df, cut_table), "left")
    below = F.size(F.filter("_cuts", lambda c: c <= value.cast("double")))
    return joined.withColumn(out, F.when(F.col("_cuts").isNull(), 0).otherwise(below)).drop(*[f"_g_{g}" for g in groups], "_cuts")
