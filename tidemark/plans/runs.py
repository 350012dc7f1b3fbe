"""Streaming and table-upkeep jobs over a folder of shop tables.

Each function takes a SparkSession and the folder holding the tables, runs
real streaming queries (drain-and-stop unless stated otherwise) with their
datasets and checkpoints in a fresh folder under the session's shared work
root, and returns the resulting table as a DataFrame.  The message table is
the topic source: its file is read as the topic stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.schemas import extend_payload_schema
from tidemark.operators import metrics
from tidemark.operators import producer as prod
from tidemark.sources.tables import new_run_dir, read_table, table_path
from tidemark.sources.topics import TopicSource, publish
from tidemark.streaming import active, alerts, flows, stateful


def _source(base: str) -> TopicSource:
    return TopicSource(path=table_path(base, "order_messages"))


def _layout(spark: SparkSession, job: str) -> flows.Layout:
    return flows.Layout(spark, new_run_dir(spark, job))


def bronze_topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land every subscribed message in the raw table; a second run adds nothing."""
    layout = _layout(spark, "bronze_topic_ingest")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_raw_ingest(spark, _source(base), layout)
    return layout.read_raw()


def silver_event_refine(spark: SparkSession, base: str) -> DataFrame:
    """Raw landing, then the refine flow appending cleaned events."""
    layout = _layout(spark, "silver_event_refine")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    flows.start_quarantine(spark, layout)
    return layout.read_silver()


def rule_failures_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch of the quarantine flow: messages failing each cleaning rule, and messages checked."""
    layout = _layout(spark, "rule_failures_by_batch")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    flows.start_quarantine(spark, layout)
    return layout.read_rule_failures().select("batch_id", "rule_name", "failed", "checked")


def quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages that were repaired and added to the cleaned events after an update."""
    layout = _layout(spark, "quarantine_replay")
    flows.start_update(spark, _source(base), layout)
    flows.replay_quarantine(spark, layout)
    return layout.read_replayed().drop("ingested_at")


def unpaid_order_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Created orders not paid within a day of the stream's own time, with the payment if it came late."""
    layout = _layout(spark, "unpaid_order_alerts")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return alerts.run_alerts(spark, layout)


def active_customers_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers and orders per day, week and in all, by region and in total, from stored bitmaps."""
    layout = _layout(spark, "active_customers_by_period")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return active.run_active_customers(spark, layout)


def history_left_out(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch of the history fold: status updates left out for a null order id or sequence."""
    layout = _layout(spark, "history_left_out")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    flows.start_history_fold(spark, layout)
    return layout.read_left_out().select("batch_id", "left_out")


def order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """The history folded batch by batch from the cleaned-event stream."""
    layout = _layout(spark, "order_status_history")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    flows.start_history_fold(spark, layout)
    return layout.read_history()


def status_update_stream(spark: SparkSession, base: str) -> DataFrame:
    """The narrow stream of status updates, written out by a streaming query."""
    layout = _layout(spark, "status_update_stream")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return stateful.run_status_update_stream(spark, layout)


def orders_by_region_stream(spark: SparkSession, base: str) -> DataFrame:
    """Order count and revenue per region kept by a stateful streaming aggregate."""
    layout = _layout(spark, "orders_by_region_stream")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return stateful.run_orders_by_region(spark, layout)


def payment_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each payment id once, as first seen by broker time, from the cleaned stream."""
    layout = _layout(spark, "payment_stream_dedup")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return stateful.run_payment_dedup(spark, layout)


def windowed_order_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Created orders per region in 10-minute event-time windows with a one-hour watermark."""
    layout = _layout(spark, "windowed_order_counts_stream")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    # The cleaned table's files are not in broker-time order, so it is read in
    # one micro-batch: the watermark then drops nothing an ordered stream keeps.
    return stateful.run_windowed_counts(spark, layout).drop("is_final")


def continuous_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Always-on landing and cleaning, stopped and restarted once, then drained."""
    layout = _layout(spark, "continuous_ingest")
    return stateful.run_continuous(spark, _source(base), layout)


def update_run_all_datasets(spark: SparkSession, base: str) -> DataFrame:
    """One triggered update of every dataset; a second update with no new messages changes nothing."""
    layout = _layout(spark, "update_run_all_datasets")
    flows.run_update(spark, _source(base), layout)
    return flows.run_update(spark, _source(base), layout)


def always_on_update(spark: SparkSession, base: str) -> DataFrame:
    """All datasets after an always-on update: stopped at once, started again, and stopped when all messages are through."""
    layout, every = _layout(spark, "always_on_update"), {"processingTime": "1 second"}
    flows.start_update(spark, _source(base), layout, every).stop()
    update = flows.start_update(spark, _source(base), layout, every)
    try:
        update.drain()
    finally:
        update.stop()
    return flows.dataset_totals(spark, layout)


def metric_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every measure of the metric views in total, from the tables that the last update stored."""
    layout = _layout(spark, "metric_totals")
    flows.start_update(spark, _source(base), layout)
    return metrics.totals(flows.metric_views(layout))


def full_refresh_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Update, then rebuild every derived dataset from the raw table; a raw reset is refused."""
    layout = _layout(spark, "full_refresh_rebuild")
    flows.run_update(spark, _source(base), layout)
    try:
        flows.full_refresh(spark, layout, [flows.RAW])
    except flows.ProtectedTableError:
        pass
    return flows.full_refresh(spark, layout)


def payload_schema_extend(spark: SparkSession, base: str) -> DataFrame:
    """Silver rebuilt from the raw table with currency and channel added to the payload schema."""
    layout = _layout(spark, "payload_schema_extend")
    flows.run_update(spark, _source(base), layout)
    flows.full_refresh(spark, layout, [flows.SILVER], payload=extend_payload_schema())
    return layout.read_silver()


def bronze_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Land messages in many small batches, compact the raw table, land again (nothing new)."""
    layout = _layout(spark, "bronze_compaction")
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.compact_raw(spark, layout)
    flows.start_raw_ingest(spark, _source(base), layout)
    flows.start_silver_refine(spark, layout)
    return layout.read_raw()


def order_event_publish(spark: SparkSession, base: str) -> DataFrame:
    """Encode the shop's events and publish them, each to its topic; returns what was written."""
    shop = [read_table(spark, base, n) for n in ("shop_orders", "order_lines", "product_catalog", "status_changes", "payment_auths")]
    encoded = prod.encode_events(*shop)
    out = f"{new_run_dir(spark, 'order_event_publish')}/topics"
    sent = publish(encoded, path=out)
    if sent == 0:
        return spark.createDataFrame([], "topic string, key string, value string")
    return spark.read.parquet(out).select("topic", "key", "value")

