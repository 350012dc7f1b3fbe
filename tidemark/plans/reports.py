"""Batch jobs over a folder of shop tables, one function per report.

Every function takes a SparkSession and the folder holding the tables
(``order_messages``, ``product_catalog``, ``shoppers``, ``shop_orders``,
``order_lines``, ``status_changes``, ``payment_auths``) and returns a
DataFrame.  Stored tables and shared inputs are written to the session's work
folder while a report is put together.  Reports built on cleaned events derive them from the message
table the way the cleaning step does (parse, check, de-duplicate re-read
offsets), projecting first so only the needed columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.schemas import (
    ORDER_CREATED,
    PAYMENT_AUTHORIZED,
)
from tidemark.operators import aggregates as agg
from tidemark.operators import history as hist
from tidemark.operators import messages as msg
from tidemark.operators import metrics as met
from tidemark.operators import orders as ords
from tidemark.operators import producer as prod
from tidemark.operators import status as st
from tidemark.operators.quality import CLEANING_RULES, failure_counts, fails_any, passes_all
from tidemark.operators.refine import cleaned_events, parsed_rows, raw_rows
from tidemark.sources.tables import materialize, read_messages, read_table

# Instants used by the point-in-time reports.
STATUS_AS_OF = "2026-03-15T12:00:00Z"
FEED_SNAPSHOT_BEFORE = "2026-03-16T00:00:00Z"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_messages(spark, base)


def _events(spark: SparkSession, base: str, where=None, columns=None) -> DataFrame:
    return cleaned_events(_messages(spark, base), where=where, columns=columns)


def _created(spark: SparkSession, base: str, columns) -> DataFrame:
    return _events(spark, base, where=F.col("event_type") == F.lit(ORDER_CREATED), columns=["event_type", *columns])


def _updates(spark: SparkSession, base: str, extra=()) -> DataFrame:
    silver = _events(
        spark,
        base,
        where=F.col("event_type") == F.lit("order.updated"),
        columns=["event_type", "order_id", "new_status", "event_time", "topic", "partition", "offset", *extra],
    )
    return hist.status_update_stream(silver) if not extra else silver


def _events_with_history(spark: SparkSession, base: str, columns, where=None):
    """Cleaned events (the given columns) and the status history built from them.

    The cleaned rows are written out once, so the messages are parsed a
    single time for both the event side and the history side of a report.
    """
    needed = ["event_type", "order_id", "new_status", "event_time", "topic", "partition", "offset"]
    cols = list(dict.fromkeys([*columns, *needed]))
    silver = materialize(_events(spark, base, where=where, columns=cols), "cleaned-events")
    return silver, hist.build_history(hist.status_update_stream(silver))


def status_history(spark: SparkSession, base: str) -> DataFrame:
    """The whole status history rebuilt from the messages (batch).

    The collapsed updates are written out once, so the messages are parsed once
    however many branches the report's plan has.
    """
    return hist.build_history(_updates(spark, base))


# Parsing and cleaning --------------------------------------------------------


def envelope_decode(spark: SparkSession, base: str) -> DataFrame:
    """Message envelopes as text columns with lineage; every row kept."""
    from tidemark.functions.parse import decode_envelope

    return decode_envelope(_messages(spark, base))


def json_payload_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parsed payload fields per distinct message position."""
    from tidemark.functions.parse import with_payload

    raw = raw_rows(_messages(spark, base), columns=["topic", "partition", "offset", "message_value"])
    parsed = with_payload(raw, "message_value", out="p")
    return parsed.select("topic", "partition", "offset", "p.*")


def event_time_parse(spark: SparkSession, base: str) -> DataFrame:
    """Payload event-time text and its parsed UTC timestamp per message position."""
    rows = parsed_rows(_messages(spark, base), columns=["topic", "partition", "offset", "event_time_text", "event_time"])
    return rows.select(
        "topic",
        "partition",
        "offset",
        "event_time_text",
        "event_time",
        (F.col("event_time_text").isNotNull() & F.col("event_time").isNull()).alias("parse_failed"),
    )


def expectation_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows failing each cleaning rule, and failing any, out of all raw rows."""
    rows = parsed_rows(_messages(spark, base), columns=["event_type", "event_time"])
    return failure_counts(rows, CLEANING_RULES)


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows the cleaning rules drop, with the reasons."""
    rows = parsed_rows(
        _messages(spark, base),
        columns=["topic", "partition", "offset", "message_key", "message_value", "kafka_timestamp", "event_type", "event_time", "unparsable"],
        keep_raw=True,
        where=fails_any(CLEANING_RULES),
    )
    return materialize(msg.quarantine(rows), "quarantine").drop("failed_rules")


# Gold aggregates and metrics ---------------------------------------------------


def orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Created orders and revenue per region."""
    return agg.orders_by_region(_created(spark, base, ["region", "total_amount"]))


def gold_orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    """The same as a stored table, written anew on each refresh."""
    return materialize(orders_by_region(spark, base), "gold-orders-by-region")


def gold_payments_by_method(spark: SparkSession, base: str) -> DataFrame:
    pays = _events(
        spark,
        base,
        where=F.col("event_type") == F.lit(PAYMENT_AUTHORIZED),
        columns=["event_type", "payment_method", "payment_amount"],
    )
    return materialize(agg.payments_by_method(pays), "gold-payments-by-method")


def gold_event_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    return materialize(agg.event_counts_by_type(_events(spark, base, columns=["event_type"])), "gold-event-counts-by-type")


def metric_orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    return met.orders_metric(gold_orders_by_region(spark, base)).query(by=["region"])


def metric_payments_by_method(spark: SparkSession, base: str) -> DataFrame:
    return met.payments_metric(gold_payments_by_method(spark, base)).query(by=["payment_method"])


def metric_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return met.event_counts_metric(gold_event_counts_by_type(spark, base)).query(by=["event_type"])


def metric_query(spark: SparkSession, base: str) -> DataFrame:
    """Events, orders, revenue and paid by event date and event type."""
    silver = _events(
        spark, base, columns=["event_type", "topic", "region", "event_time", "order_id", "total_amount", "payment_amount"]
    )
    return met.events_metric(silver).query(by=["event_date", "event_type"])


def metric_dimension_cube(spark: SparkSession, base: str) -> DataFrame:
    silver = materialize(_events(spark, base, columns=["event_type", "topic", "order_id"]), "cleaned-events")
    cube = met.events_metric(silver).cube(["event_type", "topic"], ["events", "orders"])
    return cube.select("event_type", "topic", F.col("all_event_type").alias("all_types"), F.col("all_topic").alias("all_topics"), "events", "orders")


def metric_status_current(spark: SparkSession, base: str) -> DataFrame:
    return met.status_current_metric(status_history(spark, base)).query(by=["new_status"])


def metric_status_history(spark: SparkSession, base: str) -> DataFrame:
    return met.status_history_metric(status_history(spark, base)).query(by=["new_status", "is_current"])


def daily_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    return agg.daily_revenue_by_region(_created(spark, base, ["event_time", "region", "total_amount"]))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    return agg.revenue_rollup(_created(spark, base, ["event_time", "region", "total_amount"]))


def distinct_customers_by_region(spark: SparkSession, base: str) -> DataFrame:
    return agg.distinct_customers_by_region(_created(spark, base, ["region", "customer_id"]))


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return agg.approx_distinct_customers(_created(spark, base, ["event_time", "region", "customer_id"]))


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return agg.approx_order_value_quantiles(_created(spark, base, ["region", "total_amount"]))


def hourly_event_volume(spark: SparkSession, base: str) -> DataFrame:
    return agg.hourly_event_volume(_events(spark, base, columns=["topic", "event_type", "event_time", "order_id"]))


def product_item_revenue(spark: SparkSession, base: str) -> DataFrame:
    return agg.product_item_revenue(_created(spark, base, ["order_id", "items"]))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return agg.top_products(_created(spark, base, ["order_id", "items"]), read_table(spark, base, "product_catalog"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Which products share orders, and how much more often than chance."""
    items = _created(spark, base, ["order_id", "items"]).where("order_id is not null")
    lines = items.select("order_id", F.explode("items.product_id").alias("product_id")).where("product_id is not null")
    return agg.products_bought_together(materialize(lines.distinct(), "order-products"))


def payment_method_mix_by_region(spark: SparkSession, base: str) -> DataFrame:
    events = _events(
        spark,
        base,
        where=F.col("event_type").isin(ORDER_CREATED, PAYMENT_AUTHORIZED),
        columns=["event_type", "order_id", "region", "payment_method", "payment_amount", "event_time", "offset"],
    )
    return agg.payment_method_mix_by_region(events, ords.payment_regions(events))


# Status history -----------------------------------------------------------------


def status_history_batch(spark: SparkSession, base: str) -> DataFrame:
    return status_history(spark, base)


def current_order_status(spark: SparkSession, base: str) -> DataFrame:
    return hist.latest_status(_updates(spark, base))


def status_as_of(spark: SparkSession, base: str) -> DataFrame:
    return hist.status_as_of(status_history(spark, base), STATUS_AS_OF)


def status_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """History changes between the snapshot of messages brokered before a cut-off and now."""
    messages = _messages(spark, base)
    cols = ["event_type", "order_id", "new_status", "event_time", "topic", "partition", "offset"]
    upd = F.col("event_type") == F.lit("order.updated")
    old_msgs = messages.where(F.col("timestamp") < F.lit(FEED_SNAPSHOT_BEFORE).cast("timestamp"))
    old = hist.build_history(cleaned_events(old_msgs, where=upd, columns=cols))
    new = hist.build_history(cleaned_events(messages, where=upd, columns=cols))
    return hist.change_feed(old, new)


def daily_status_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return st.daily_status_snapshot(status_history(spark, base))


def status_durations(spark: SparkSession, base: str) -> DataFrame:
    return st.status_durations(status_history(spark, base))


def status_dwell_stats(spark: SparkSession, base: str) -> DataFrame:
    history = materialize(status_history(spark, base), "status-history")
    return st.status_dwell_stats(history)


def status_at_payment(spark: SparkSession, base: str) -> DataFrame:
    """Which status each order was in when its payment was authorized."""
    events, history = _events_with_history(
        spark, base, ["payment_id", "payment_amount"], where=F.col("event_type").isin(PAYMENT_AUTHORIZED, "order.updated")
    )
    return st.status_at_payments(events.where(F.col("event_type") == F.lit(PAYMENT_AUTHORIZED)), history)


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    return st.status_transitions(status_history(spark, base))


def order_funnel(spark: SparkSession, base: str) -> DataFrame:
    return st.order_funnel(status_history(spark, base))


def stuck_orders(spark: SparkSession, base: str) -> DataFrame:
    return st.stuck_orders(status_history(spark, base))


def late_update_report(spark: SparkSession, base: str) -> DataFrame:
    """Status updates overtaken at the broker by a later-sequenced update of the same order."""
    from tidemark.operators.overtaking import overtaken_updates

    updates = _updates(spark, base, extra=("kafka_timestamp",))
    return overtaken_updates(updates)


def current_status_by_region(spark: SparkSession, base: str) -> DataFrame:
    columns = ["event_type", "order_id", "new_status", "region", "event_time", "topic", "partition", "offset"]
    events = _events(spark, base, where=F.col("event_type").isin(ORDER_CREATED, "order.updated"), columns=columns)
    events = materialize(events, "cleaned-events")
    return ords.current_status_by_region(hist.latest_status(hist.status_update_stream(events)), events)


# Orders and payments ------------------------------------------------------------

_ORDER_COLUMNS = [
    "event_type",
    "order_id",
    "customer_id",
    "region",
    "total_amount",
    "payment_id",
    "payment_amount",
    "event_time",
    "offset",
]


def order_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per order with its creation, current status and payments, written out as a table."""
    facts = ords.order_facts(_events(spark, base, columns=[*_ORDER_COLUMNS, "new_status", "topic", "partition"]))
    return materialize(facts, "order-facts")


def order_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ords.order_payment_reconciliation(_events(spark, base, columns=_ORDER_COLUMNS))


def duplicate_payments(spark: SparkSession, base: str) -> DataFrame:
    return ords.duplicate_payments(_events(spark, base, columns=_ORDER_COLUMNS))


def orphan_events(spark: SparkSession, base: str) -> DataFrame:
    return ords.orphan_events(_events(spark, base, columns=_ORDER_COLUMNS))


def orders_never_updated(spark: SparkSession, base: str) -> DataFrame:
    return ords.orders_never_updated(_events(spark, base, columns=_ORDER_COLUMNS))


def order_cycle_time(spark: SparkSession, base: str) -> DataFrame:
    events, history = _events_with_history(
        spark, base, ["order_id", "event_time", "offset"], where=F.col("event_type").isin(ORDER_CREATED, "order.updated")
    )
    return ords.order_cycle_time(events, history)


def payment_latency(spark: SparkSession, base: str) -> DataFrame:
    return ords.payment_latency(_events(spark, base, columns=_ORDER_COLUMNS))


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    created = _created(spark, base, ["customer_id", "order_id", "total_amount", "event_time", "region"])
    return ords.customer_order_summary(created, read_table(spark, base, "shoppers"))


def cohort_revenue(spark: SparkSession, base: str) -> DataFrame:
    return ords.cohort_revenue(_created(spark, base, ["customer_id", "order_id", "total_amount", "event_time"]))


def created_order_anomalies(spark: SparkSession, base: str) -> DataFrame:
    created = _created(
        spark, base, ["topic", "partition", "offset", "order_id", "total_amount", "items", "region", "customer_id"]
    )
    return ords.created_order_anomalies(created)


# Message health -------------------------------------------------------------------


def replayed_messages(spark: SparkSession, base: str) -> DataFrame:
    return msg.replayed_messages(_messages(spark, base))


def repeated_business_events(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_rows(_messages(spark, base), columns=["topic", "partition", "offset", "message_key", "message_value", "kafka_timestamp"])
    return msg.repeated_business_events(raw)


def offset_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return msg.offset_gaps(_messages(spark, base))


def partition_progress(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_rows(_messages(spark, base), columns=["topic", "partition", "offset", "kafka_timestamp", "message_key"])
    return msg.partition_progress(raw)


def hot_key_report(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_rows(_messages(spark, base), columns=["message_key"])
    return msg.hot_keys(raw)


def oversized_messages(spark: SparkSession, base: str) -> DataFrame:
    rows = parsed_rows(
        _messages(spark, base), columns=["topic", "partition", "offset", "message_value", "event_type"], keep_raw=True
    )
    return msg.oversized_messages(rows)


def key_payload_mismatch(spark: SparkSession, base: str) -> DataFrame:
    rows = parsed_rows(
        _messages(spark, base),
        columns=["topic", "partition", "offset", "message_key", "order_id", "event_type", "event_time"],
        keep_raw=True,
        where=passes_all(CLEANING_RULES),
    )
    return msg.key_payload_mismatch(rows)


def topic_type_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return msg.topic_type_mismatch(_events(spark, base, columns=["topic", "event_type", "offset"]))


def text_variant_report(spark: SparkSession, base: str) -> DataFrame:
    return msg.text_variants(_events(spark, base, columns=["event_type", "region", "new_status", "payment_method"]))


def event_lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return msg.lateness_quantiles(_events(spark, base, columns=["topic", "kafka_timestamp", "event_time"]))


# Producer side ----------------------------------------------------------------------


def _shop(spark: SparkSession, base: str):
    return tuple(
        read_table(spark, base, n)
        for n in ("shop_orders", "order_lines", "product_catalog", "status_changes", "payment_auths")
    )


def order_assemble(spark: SparkSession, base: str) -> DataFrame:
    shop_orders, order_lines, catalog, _, _ = _shop(spark, base)
    return prod.assemble_orders(shop_orders, order_lines, catalog)


def order_event_encode(spark: SparkSession, base: str) -> DataFrame:
    return prod.encode_events(*_shop(spark, base))


def producer_source_validation(spark: SparkSession, base: str) -> DataFrame:
    return prod.source_validation(*_shop(spark, base))


def shop_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    shop_orders, order_lines, catalog, _, payment_auths = _shop(spark, base)
    return prod.shop_payment_reconciliation(shop_orders, order_lines, catalog, payment_auths)


def publish_roundtrip_counts(spark: SparkSession, base: str) -> DataFrame:
    """Encoded shop events, landed as raw rows and cleaned: sent, kept and dropped per type."""
    encoded = prod.encode_events(*_shop(spark, base))
    envelope = prod.encoded_as_envelope(encoded)
    cleaned = cleaned_events(envelope, columns=["event_type"], dedupe=False)
    return prod.roundtrip_counts(encoded, cleaned)
