"""Reports over landed messages: delivery, offsets, keys and payload health.

All are aggregates keyed by message position, key or value hash; none needs
more than one shuffle, and per-key work is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.schemas import TOPIC_OF_EVENT
from tidemark.functions.parse import utf8_length
from tidemark.operators.chunks import with_chunks
from tidemark.operators.quality import VALID_EVENT_TIME, VALID_EVENT_TYPE


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Positions (topic, partition, offset) stored more than once, and whether copies agree.

    Copies agree when key, value and broker time are equal, null equal to
    null; grouping treats nulls inside the struct as equal.
    """
    per_pos = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("key", "value", "timestamp")).alias("_variants"),
    )
    return per_pos.where(F.col("copies") >= 2).select(
        "topic", "partition", "offset", "copies", (F.col("_variants") == 1).alias("identical")
    )


def repeated_business_events(raw: DataFrame) -> DataFrame:
    """The same (topic, key, value) landed at two or more positions."""
    rows = raw.where(F.col("message_value").isNotNull())
    per_msg = rows.groupBy("topic", "message_key", "message_value").agg(
        F.count_distinct("partition", "offset").alias("occurrences"),
        F.min("kafka_timestamp").alias("first_timestamp"),
        F.max("kafka_timestamp").alias("last_timestamp"),
    )
    return per_msg.where(F.col("occurrences") >= 2)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Holes between consecutive distinct offsets of each topic partition.

    Offsets are made distinct and each topic partition is cut into offset
    chunks, so a partition's offsets spread over many tasks; the successor
    of the last offset in each chunk is the next chunk's first offset.
    """
    offs = messages.select("topic", "partition", "offset").where(F.col("offset").isNotNull()).distinct()
    chunked = with_chunks(offs, ["topic", "partition"], F.col("offset"))
    local = chunked.withColumn(
        "_next", F.lead("offset").over(Window.partitionBy("topic", "partition", "_chunk").orderBy("offset"))
    )
    heads = chunked.groupBy("topic", "partition", "_chunk").agg(F.min("offset").alias("_head"))
    next_head = heads.select(
        "topic",
        "partition",
        "_chunk",
        F.lead("_head").over(Window.partitionBy("topic", "partition").orderBy("_chunk")).alias("_next_head"),
    )
    from tidemark.operators.joins import null_safe_join

    joined = null_safe_join(local, next_head, ["topic", "partition", "_chunk"], "left")
    nxt = F.coalesce("_next", "_next_head")
    gaps = joined.select(
        "topic", "partition", F.col("offset").alias("after_offset"), nxt.alias("next_offset")
    ).where(F.col("next_offset") - F.col("after_offset") > 1)
    return gaps.withColumn("missing", F.col("next_offset") - F.col("after_offset") - 1)


def partition_progress(raw: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and broker-time range, null keys."""
    return raw.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("kafka_timestamp").alias("min_timestamp"),
        F.max("kafka_timestamp").alias("max_timestamp"),
        F.count_if(F.col("message_key").isNull()).alias("null_keys"),
    )


def landing_batches(raw: DataFrame) -> DataFrame:
    """Per topic partition of the raw table: messages, offset range, the batches that landed them and the largest of these.

    All rows that a batch lands have the same ``ingested_at``.
    """
    batches = raw.groupBy("topic", "partition", "ingested_at").agg(
        F.count(F.lit(1)).alias("landed"), F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    return batches.groupBy("topic", "partition").agg(
        F.sum("landed").alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.count(F.lit(1)).alias("batches"),
        F.max("landed").alias("largest_batch"),
    )


def hot_keys(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with most messages and their share of all messages."""
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("message_key").isNotNull()).groupBy("message_key").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("message_key").asc()).limit(n)
    w = Window.orderBy(F.col("messages").desc(), F.col("message_key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "message_key",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def oversized_messages(parsed: DataFrame, limit_bytes: int = 4096) -> DataFrame:
    """Messages whose value is longer than ``limit_bytes`` in UTF-8 bytes."""
    return parsed.select(
        "topic", "partition", "offset", utf8_length(F.col("message_value")).alias("value_bytes"), "event_type"
    ).where(F.col("value_bytes") > F.lit(limit_bytes))


def key_payload_mismatch(silver_with_key: DataFrame) -> DataFrame:
    """Cleaned events whose message key is missing or differs from the payload order id."""
    mismatch = (
        F.col("message_key").isNull() | F.col("order_id").isNull() | (F.col("message_key") != F.col("order_id"))
    )
    return silver_with_key.where(mismatch).select("topic", "partition", "offset", "message_key", "order_id", "event_type")


def topic_type_mismatch(events: DataFrame, expected=None) -> DataFrame:
    """Cleaned events whose type is unknown or belongs to another topic."""
    expected = expected or TOPIC_OF_EVENT
    mapping = F.create_map(*[F.lit(x) for kv in expected.items() for x in kv])
    want = mapping[F.col("event_type")]
    bad = events.where(want.isNull() | (want != F.col("topic")))
    return bad.groupBy("topic", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("offset").alias("first_offset")
    )


def text_variants(events: DataFrame, fields=("event_type", "region", "new_status", "payment_method")) -> DataFrame:
    """Raw values of category fields that differ only in case or surrounding space."""
    stacked = ", ".join(f"'{f}', `{f}`" for f in fields)
    values = events.select(F.expr(f"stack({len(fields)}, {stacked}) as (field_name, raw_value)")).where(
        F.col("raw_value").isNotNull()
    )
    counts = values.groupBy("field_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    normal = F.lower(F.regexp_replace(F.col("raw_value"), r"^\s+|\s+$", ""))
    with_norm = counts.withColumn("normal_form", normal)
    variants = with_norm.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("field_name", "normal_form"))
    )
    return variants.where(F.col("_n") >= 2).select("field_name", "normal_form", "raw_value", "rows")


def lateness_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay quantiles (broker time minus event time) per topic."""
    late = events.select(
        "topic",
        ((F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)).alias("lateness"),
    )
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    out = late.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"), F.max("lateness").alias("max_seconds"))
    return out.select(
        "topic", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_seconds"
    )


def quarantine(parsed_raw: DataFrame, rules=(VALID_EVENT_TYPE, VALID_EVENT_TIME)) -> DataFrame:
    """Raw rows dropped by the cleaning rules, with the reasons."""
    from tidemark.operators.quality import failed_rule_names, fails_any

    bad = parsed_raw.where(fails_any(rules))
    return bad.select(
        "topic",
        "partition",
        "offset",
        "message_key",
        "message_value",
        "kafka_timestamp",
        F.col("event_type").isNull().alias("missing_type"),
        F.col("event_time").isNull().alias("missing_time"),
        "unparsable",
        failed_rule_names(rules).alias("failed_rules"),
    )
