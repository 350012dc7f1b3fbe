"""Exact order statistics per group without gathering a group in one task.

``exact_lower_quantile`` finds, for each group, the smallest value ``v``
such that at least ``q`` of the group's values are at most ``v``.  Repeated
values are first counted map-side; the distinct (group, value) rows are then
cut into contiguous value chunks (hot groups into several), counts per
(group, chunk) locate the chunk holding the target rank, and only that chunk
is ranked, per group and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.chunks import ROWS_PER_CHUNK, with_chunks
from tidemark.sources.tables import materialize as materialize_frame
from tidemark.operators.joins import null_safe_join


def _monotone(col: str) -> Column:
    """An order-preserving transform that spreads heavy-tailed values evenly."""
    v = F.col(col).cast("double")
    return F.signum(v) * F.log1p(F.abs(v))


def exact_lower_quantile(
    df: DataFrame,
    groups,
    value: str,
    q: float,
    out: str | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    materialize: bool = False,
) -> DataFrame:
    """One row per group with a non-null value: the group keys and the quantile.

    With ``materialize`` the per-value counts are written out first, so
    the input runs once for every branch of the plan.
    """
    groups = list(groups)
    out = out or value
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    if materialize:
        counted = materialize_frame(counted, "quantile-counts")
    chunked = with_chunks(counted, groups, _monotone(value), rows_per_chunk=rows_per_chunk)
    per_chunk = chunked.groupBy(*groups, "_chunk").agg(F.sum("_c").alias("_cc"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    located = per_chunk.select(
        *groups,
        "_chunk",
        "_cc",
        F.coalesce(F.sum("_cc").over(before), F.lit(0)).alias("_before"),
        F.sum("_cc").over(Window.partitionBy(*groups)).alias("_n"),
    ).withColumn("_k", F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)))
    target = located.where((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_cc"))).select(
        *groups, "_chunk", (F.col("_k") - F.col("_before")).alias("_k_local")
    )
    inside = null_safe_join(chunked, target, groups + ["_chunk"], "inner")
    running = Window.partitionBy(*groups, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("_cum", F.sum("_c").over(running))
    pick = cum.where((F.col("_cum") >= F.col("_k_local")) & (F.col("_cum") - F.col("_c") < F.col("_k_local")))
    return pick.select(*groups, F.col(value).alias(out))
