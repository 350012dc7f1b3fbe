"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (a, b); a component is named by its smallest node.

    Each round points every node's larger neighbours, then every node itself,
    to the smallest neighbour (alternating stars), which halves long chains.
    It ends when the links no longer change: each is then a node and its
    component.  Every round is written to the shared work folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where("near > least").select(F.col("near").alias("node"), "least")
        edges = materialize(small.union(least).distinct().toDF("node", "near"), "links")
    return edges.select("node", F.col("near").alias("component"))
