"""Raw messages to cleaned, typed events (bronze to silver).

``parse_messages`` keeps every raw row with its parsed payload; ``refine``
applies the cleaning rules and returns the silver row shape.  Both are plain
projections and filters, so they run unchanged on streaming input and need no
shuffle.  Routing downstream is by ``event_type`` only, never by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import (
    decode_envelope,
    is_json_object,
    parse_event_time,
    payload_all_null,
    with_payload,
)
from tidemark.functions.schemas import (
    LINEAGE_COLUMNS,
    MESSAGE_KEY,
    ORDER_TOPICS,
    PAYLOAD_RENAMES,
    PAYLOAD_SCHEMA,
    TOPIC_OF_EVENT,
)
from tidemark.operators.quality import CLEANING_RULES, expect_or_drop, expected, fails_any

#: What is kept of a rejected message beside its fields; all null for a cleaned event, ``unparsable`` for these only.
REJECTED_COLUMNS = ("message_key", "message_value", "unparsable")


def subscribed(messages: DataFrame, topics=ORDER_TOPICS) -> DataFrame:
    """Messages of the subscribed topics only."""
    return messages.where(F.col("topic").isin(list(topics)))


def parse_messages(bronze: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA, keep_raw: bool = False) -> DataFrame:
    """Every raw row with its payload fields lifted to columns.

    ``event_time`` is the parsed UTC timestamp and ``event_time_text`` the
    text it came from.  With ``keep_raw`` the raw key and value and an
    ``unparsable`` flag (null value, or not one JSON object) are kept too.
    """
    parsed = with_payload(bronze, "message_value", schema)
    cols = []
    for name in schema.fieldNames():
        if name == "event_time":
            cols.append(parse_event_time(F.col("payload.event_time")).alias("event_time"))
            cols.append(F.col("payload.event_time").alias("event_time_text"))
        else:
            cols.append(F.col(f"payload.{name}").alias(PAYLOAD_RENAMES.get(name, name)))
    extra = []
    if keep_raw:
        extra = [
            "message_key",
            "message_value",
            (
                F.col("message_value").isNull()
                | (payload_all_null("payload", schema.fieldNames()) & ~is_json_object(F.col("message_value")))
            ).alias("unparsable"),
        ]
    return parsed.select(*cols, *LINEAGE_COLUMNS, *extra)


def silver_columns(schema: T.StructType = PAYLOAD_SCHEMA) -> list[str]:
    """Column order of the cleaned table for a payload schema."""
    fields = [PAYLOAD_RENAMES.get(n, n) for n in schema.fieldNames()]
    base = [n for n in fields if n in PAYLOAD_RENAMES.values() or n in PAYLOAD_SCHEMA.fieldNames()]
    added = [n for n in fields if n not in base]
    return base + list(LINEAGE_COLUMNS) + added


def refine(
    bronze: DataFrame,
    schema: T.StructType = PAYLOAD_SCHEMA,
    rules=CLEANING_RULES,
    observation: Observation | str | None = "auto",
) -> DataFrame:
    """Silver rows: parsed events passing every cleaning rule."""
    events = parse_messages(bronze, schema)
    kept = expect_or_drop(events, rules, observation)
    return kept.select(*silver_columns(schema))


def refine_all(bronze: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA, rules=CLEANING_RULES) -> DataFrame:
    """Every message in the silver row shape; those failing a cleaning rule have ``REJECTED_COLUMNS`` as well."""
    events = expected(parse_messages(bronze, schema, keep_raw=True), rules, "auto")
    rejected = fails_any(rules)
    return events.select(*silver_columns(schema), *[F.when(rejected, F.col(c)).alias(c) for c in REJECTED_COLUMNS])


def repaired(quarantined: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Cleaned events from quarantined messages that lack only a usable type or time.

    They must be readable and name an order.  A missing type is that of the
    topic; a missing time is read from seconds since 1970 (ten digits) or
    else is the broker's.  ``type_repaired`` and ``time_repaired`` tell what
    was replaced; ``ingested_at`` is the time of the repair.
    """
    events = parse_messages(quarantined.withColumn("ingested_at", F.current_timestamp()), schema, keep_raw=True)
    text = F.col("event_time_text")
    seconds = F.when(text.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("long")))
    type_of_topic = F.create_map(*[F.lit(name) for event, topic in TOPIC_OF_EVENT.items() for name in (topic, event)])
    fixed = events.where(~F.col("unparsable") & F.col("order_id").isNotNull()).withColumns(
        {
            "type_repaired": F.col("event_type").isNull(),
            "time_repaired": F.col("event_time").isNull(),
            "event_type": F.coalesce("event_type", type_of_topic[F.col("topic")]),
            "event_time": F.coalesce("event_time", seconds, "kafka_timestamp"),
        }
    )
    usable = fixed.where(F.col("event_type").isNotNull() & F.col("event_time").isNotNull())
    return usable.select(*silver_columns(schema), "type_repaired", "time_repaired")


def cleaned_events(
    messages: DataFrame,
    where=None,
    columns=None,
    schema: T.StructType = PAYLOAD_SCHEMA,
    topics=ORDER_TOPICS,
    dedupe: bool = True,
) -> DataFrame:
    """Silver rows straight from a message table, for analytic queries.

    Parsing, the cleaning rules, ``where`` and the projection to ``columns``
    all run before the de-duplication of re-read offsets, so the shuffle
    carries only the parsed columns a query needs.  Copies of a message are
    identical, so they pass or fail every filter together.
    """
    silver = refine(decode_envelope(subscribed(messages, topics)), schema)
    if where is not None:
        silver = silver.where(where)
    return _dedupe(silver, columns, dedupe)


def raw_rows(messages: DataFrame, columns=None, topics=ORDER_TOPICS, dedupe: bool = True) -> DataFrame:
    """Raw table rows (decoded envelope), projected before de-duplication."""
    return _dedupe(decode_envelope(subscribed(messages, topics)), columns, dedupe)


def parsed_rows(messages: DataFrame, columns=None, keep_raw: bool = False, topics=ORDER_TOPICS, dedupe: bool = True,
                schema: T.StructType = PAYLOAD_SCHEMA, where=None) -> DataFrame:
    """Raw rows with their parsed fields, de-duplicated; all of them, or those that ``where`` holds for.

    The count observed before the filter keeps the optimizer from copying
    the parse into it.
    """
    rows = parse_messages(decode_envelope(subscribed(messages, topics)), schema, keep_raw=keep_raw)
    if where is not None:
        rows = rows.observe(Observation(), F.count(F.lit(1)).alias("parsed")).where(where)
    return _dedupe(rows, columns, dedupe)


def _dedupe(rows: DataFrame, columns, dedupe: bool) -> DataFrame:
    """Project to ``columns`` plus the message key, then drop re-read copies.

    Copies of a message are identical, so ``distinct`` over the projection
    keeps exactly one row per (topic, partition, offset).  Every column is a
    grouping key: later filters still push below the shuffle, and the
    aggregate is a hash aggregate combining copies on the map side.
    """
    if columns is not None:
        rows = rows.select(*dict.fromkeys(list(columns) + list(MESSAGE_KEY)))
    if dedupe:
        rows = rows.distinct()
    if columns is not None:
        rows = rows.select(*columns)
    return rows
