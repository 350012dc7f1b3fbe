"""Updates overtaken by a later-sequenced update of the same order.

For each update ``u`` the report needs how many updates of its order have a
higher sequence (event time, offset) but reached the broker strictly
earlier, and the earliest such broker time.  That count is a
two-dimensional dominance count per order.  It is computed without pairing
updates:

1. Each update gets its rank ``r`` in its order's sequence (row numbers per
   order chunk plus the sizes of earlier chunks, so a hot order is ranked by
   many tasks).
2. The ranks above ``r`` split into at most ``log2(n)`` aligned blocks: at
   every level ``L`` where bit ``L`` of ``r`` is 0, the block
   ``(r >> L) + 1`` holds only higher ranks, and these blocks cover all of
   them once.  Every update is a marker in its own block at every level; an
   update asks, at those levels, how many markers of the asked block have a
   smaller broker time.
3. Each answer is a running count of markers in broker-time order within
   one (order, level, block); big blocks are cut into broker-time chunks and
   continue from the marker counts of the chunks before them.

Work is ``O(n log n)`` rows for an order of ``n`` updates, spread over
tasks however hot the order.  The earliest overtaking broker time is the
minimum broker time among all later updates, a running minimum from the end of
each chunk backwards.  Collapsed and ranked updates are written to the shared
work folder, since several steps read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.chunks import ROWS_PER_CHUNK, with_chunks
from tidemark.operators.joins import null_safe_join
from tidemark.sources.tables import materialize

_ID = ["topic", "partition", "offset"]


def collapse_with_broker_time(updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Updates with key and sequence, equal sequences collapsed (highest partition wins)."""
    valid = updates.where(F.col(key).isNotNull() & F.col("event_time").isNotNull() & F.col("offset").isNotNull())
    pick = F.max(F.struct("partition", "topic", "new_status", "kafka_timestamp")).alias("_pick")
    return valid.groupBy(key, "event_time", "offset").agg(pick).select(
        key,
        "event_time",
        "offset",
        F.col("_pick.topic").alias("topic"),
        F.col("_pick.partition").alias("partition"),
        F.col("_pick.kafka_timestamp").alias("kafka_timestamp"),
    )


def _ranked(rows: DataFrame, key: str, rows_per_chunk: int) -> DataFrame:
    chunked = with_chunks(rows, [key], F.unix_micros("event_time"), rows_per_chunk=rows_per_chunk)
    # Latest first: a frame that reaches to the end of a chunk would be read again for every row.
    from_end = Window.partitionBy(key, "_chunk").orderBy(F.desc("event_time"), F.desc("offset"))
    local = chunked.select(
        "*",
        F.row_number().over(from_end).alias("_from_end"),
        F.min("kafka_timestamp").over(from_end.rowsBetween(Window.unboundedPreceding, -1)).alias("_later_min_local"),
    )
    sizes = chunked.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_size"), F.min("kafka_timestamp").alias("_cmin"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks_from_end = Window.partitionBy(key).orderBy(F.desc("_chunk"))
    prefix = sizes.select(
        key,
        "_chunk",
        "_size",
        F.coalesce(F.sum("_size").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(key)).alias("_n"),
        F.min("_cmin").over(chunks_from_end.rowsBetween(Window.unboundedPreceding, -1)).alias("_later_min_chunks"),
    )
    joined = local.join(prefix, [key, "_chunk"], "left")
    return joined.select(
        key,
        *_ID,
        "event_time",
        "kafka_timestamp",
        (F.col("_before") + F.col("_size") - F.col("_from_end")).alias("_rank"),
        "_n",
        F.least("_later_min_local", "_later_min_chunks").alias("_later_min"),
    )


def overtaken_updates(updates: DataFrame, key: str = "order_id", rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row per update overtaken by at least one later-sequenced update.

    ``updates`` needs the key, ``new_status``, ``event_time``, ``topic``,
    ``partition``, ``offset`` and ``kafka_timestamp``.
    """
    collapsed = materialize(collapse_with_broker_time(updates, key), "collapsed-updates")
    ranked = materialize(_ranked(collapsed, key, rows_per_chunk).where(F.col("_n") > 1), "ranked-updates")
    levels = F.greatest(F.ceil(F.log2(F.col("_n").cast("double"))).cast("int"), F.lit(1))
    per_level = ranked.select("*", F.explode(F.sequence(F.lit(0), levels - 1)).alias("_level"))
    kts = F.unix_micros("kafka_timestamp")
    markers = per_level.select(
        key,
        "_level",
        F.expr("shiftright(_rank, _level)").alias("_block"),
        kts.alias("_kts"),
        F.lit(1).alias("_marker"),
        *[F.lit(None).cast(t).alias(f"_q_{c}") for c, t in (("topic", "string"), ("partition", "int"), ("offset", "long"))],
    )
    asks = per_level.where((F.expr("shiftright(_rank, _level)") % 2) == 0).where(F.col("kafka_timestamp").isNotNull()).select(
        key,
        "_level",
        (F.expr("shiftright(_rank, _level)") + 1).alias("_block"),
        kts.alias("_kts"),
        F.lit(0).alias("_marker"),
        *[F.col(c).alias(f"_q_{c}") for c in _ID],
    )
    events = markers.where(F.col("_kts").isNotNull()).unionByName(asks)
    groups = [key, "_level", "_block"]
    chunked = with_chunks(events, groups, F.col("_kts"), out="_kchunk", rows_per_chunk=rows_per_chunk)
    # Asks sort before markers at an equal broker time, so only strictly earlier markers count.
    running = Window.partitionBy(*groups, "_kchunk").orderBy("_kts", "_marker").rowsBetween(Window.unboundedPreceding, 0)
    counted = chunked.withColumn("_run", F.sum("_marker").over(running))
    chunk_markers = chunked.groupBy(*groups, "_kchunk").agg(F.sum("_marker").alias("_m"))
    earlier = chunk_markers.select(
        *groups,
        "_kchunk",
        F.coalesce(
            F.sum("_m").over(Window.partitionBy(*groups).orderBy("_kchunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_earlier"),
    )
    answers = (
        counted.where(F.col("_marker") == 0)
        .join(earlier, groups + ["_kchunk"], "left")
        .select(*[F.col(f"_q_{c}").alias(c) for c in _ID], (F.col("_run") + F.col("_earlier")).alias("_cnt"))
    )
    totals = answers.groupBy(*_ID).agg(F.sum("_cnt").alias("overtaken_by"))
    out = null_safe_join(ranked, totals, _ID, "inner").where(F.col("overtaken_by") > 0)
    return out.select(
        key,
        *_ID,
        "event_time",
        "kafka_timestamp",
        F.col("overtaken_by").cast("long").alias("overtaken_by"),
        ((F.unix_micros("kafka_timestamp") - F.unix_micros("_later_min")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
