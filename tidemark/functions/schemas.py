"""Schemas of the message envelope, the event payload and the stored tables.

The payload is one struct covering the three event shapes (order created,
order updated, payment authorized); ``event_type`` tells them apart.  Every
field is nullable because producers are not trusted.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topics the shop producer writes to, and the event type each one carries.
TOPIC_ORDERS_CREATED = "orders.created"
TOPIC_ORDERS_UPDATED = "orders.updated"
TOPIC_PAYMENTS_AUTHORIZED = "payments.authorized"
ORDER_TOPICS = (TOPIC_ORDERS_CREATED, TOPIC_ORDERS_UPDATED, TOPIC_PAYMENTS_AUTHORIZED)

ORDER_CREATED = "order.created"
ORDER_UPDATED = "order.updated"
PAYMENT_AUTHORIZED = "payment.authorized"

# Expected topic of each known event type.
TOPIC_OF_EVENT = {
    ORDER_CREATED: TOPIC_ORDERS_CREATED,
    ORDER_UPDATED: TOPIC_ORDERS_UPDATED,
    PAYMENT_AUTHORIZED: TOPIC_PAYMENTS_AUTHORIZED,
}

# Columns of a topic source (key and value as raw bytes).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The fixed eleven-field payload schema.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("method", T.StringType()),
    ]
)

# Fields a producer added later; the payload schema widened with them.
EXTENSION_FIELDS = (
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
)


def extend_payload_schema(
    base: T.StructType = PAYLOAD_SCHEMA, fields=EXTENSION_FIELDS
) -> T.StructType:
    """Return ``base`` with ``fields`` appended (names already present are skipped)."""
    names = set(base.fieldNames())
    return T.StructType(list(base.fields) + [f for f in fields if f.name not in names])


# Payload fields renamed when flattened into the cleaned table.
PAYLOAD_RENAMES = {"amount": "payment_amount", "method": "payment_method"}

# Lineage columns the cleaned table keeps from the raw table.
LINEAGE_COLUMNS = ("kafka_timestamp", "topic", "partition", "offset", "ingested_at")

MESSAGE_KEY = ("topic", "partition", "offset")


SEQUENCE_TYPE = T.StructType(
    [T.StructField("event_time", T.TimestampType()), T.StructField("offset", T.LongType())]
)

HISTORY_COLUMNS = (
    "order_id",
    "new_status",
    "event_time",
    "topic",
    "partition",
    "offset",
    "__START_AT",
    "__END_AT",
)
