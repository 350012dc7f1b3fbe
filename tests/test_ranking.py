"""Exact quantiles and hot-group chunks against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tidemark.operators.chunks import with_chunks
from tidemark.operators.ranking import exact_lower_quantile


def _lower_quantile(values, q):
    s = sorted(values)
    k = max(1, math.ceil(q * len(s)))
    return s[k - 1]


def test_exact_median_with_hot_group_and_ties(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.choice([0, 0, 0, 1, 5, 60, 3600, 86400 * rnd.random()]))) for _ in range(3000)]
    rows += [(f"g{i % 7}", float(rnd.expovariate(1 / 500))) for i in range(700)]
    rows += [(None, 3.0), (None, 1.0), ("one", -2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["v"] for r in exact_lower_quantile(df, ["g"], "v", 0.5, rows_per_chunk=100).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: _lower_quantile(vs, 0.5) for g, vs in groups.items()}


def test_chunks_are_contiguous_and_split_hot_groups(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v long")
    chunked = with_chunks(df, ["g"], F.col("v"), rows_per_chunk=100)
    per = chunked.groupBy("g", "_chunk").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    hot = sorted((r["lo"], r["hi"]) for r in per if r["g"] == "hot")
    assert len(hot) > 1
    assert all(a[1] < b[0] for a, b in zip(hot, hot[1:]))
    assert [r["_chunk"] for r in per if r["g"] == "cold"] == [0]


def test_an_outlier_leaves_no_chunk_with_most_rows(spark):
    rows = [("hot", float(i)) for i in range(10_000)] + [("hot", -1e15), ("cold", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    sizes = with_chunks(df, ["g"], F.col("v"), rows_per_chunk=1000).groupBy("g", "_chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 2000 and len(sizes) >= 10
