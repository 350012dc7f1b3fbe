"""Alerts on created orders that are not paid within a day, kept current by a stream.

Of each order only two times matter: when it was first created and when it was
first paid.  Each micro-batch stores these for its own events; the earliest
over all batches count, so neither the order of arrival nor the cut into
batches changes a result, and no event comes too late.  The clock is the
latest event time so far.

A batch then looks at the orders that it touches and at those whose time ran
out since the batch before, and logs what changed: alerts raised, changed
(paid after all, but late) or withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED
from tidemark.sources import storage
from tidemark.streaming import flows

ALERTS = "unpaid_order_alerts"
PAY_WITHIN = timedelta(hours=24)

TIMES_SCHEMA = "order_id string, created_at timestamp, paid_at timestamp, part int"
LOG_SCHEMA = "batch_id long, action string, order_id string, created_at timestamp, due_at timestamp, paid_late_at timestamp"


def first_times(events: DataFrame) -> DataFrame:
    """Per order with a creation or a payment in ``events``: the earliest of each."""
    first = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("event_time")))
    times = events.where("order_id is not null").groupBy("order_id")
    times = times.agg(first(ORDER_CREATED).alias("created_at"), first(PAYMENT_AUTHORIZED).alias("paid_at"))
    return times.where("created_at is not null or paid_at is not null")


def _time(clock: int | None) -> Column:
    return F.timestamp_micros(F.lit(clock).cast("long"))


def overdue(times: DataFrame, clock: int | None) -> DataFrame:
    """The orders that were due by ``clock`` and not paid by then, with the late payment if there is one.

    The clock counts microseconds since 1970; without one nothing is due.
    """
    due, paid = F.col("created_at") + F.lit(PAY_WITHIN), F.col("paid_at")
    late = times.where((due <= _time(clock)) & (paid.isNull() | (paid > due)))
    return late.select("order_id", "created_at", due.alias("due_at"), paid.alias("paid_late_at"))


def _times(layout: flows.Layout, before: int, parts: list[int] | None = None) -> DataFrame:
    """Stored times of batches below ``before``, several rows per order; a merged table stands for all batches up to its own."""
    spark, path = layout.spark, layout.view_path(ALERTS)
    merged = storage.latest_version(spark, f"{path}/merged", before)
    later = storage.complete_versions(spark, f"{path}/times", above=-1 if merged is None else merged)
    folders = [] if merged is None else [f"{path}/merged/{storage.version_name(merged)}"]
    folders += [f"{path}/times/{storage.version_name(v)}" for v in later if v < before]
    rows = spark.createDataFrame([], TIMES_SCHEMA)
    for folder in folders:
        rows = rows.unionByName(spark.read.schema(TIMES_SCHEMA).parquet(folder))
    return rows if parts is None else rows.where(F.col("part").isin(parts))


def _earliest(times: DataFrame) -> DataFrame:
    return times.groupBy("order_id").agg(F.min("created_at").alias("created_at"), F.min("paid_at").alias("paid_at"))


def _store(times: DataFrame, path: str) -> None:
    parted = times.select("order_id", "created_at", "paid_at", flows.history_part()).hint("rebalance", "part")
    parted.write.partitionBy("part").mode("overwrite").parquet(path)


def _clock(layout: flows.Layout, before: int) -> int | None:
    """The latest event time of all batches below ``before``."""
    path = f"{layout.view_path(ALERTS)}/clock"
    version = storage.latest_version(layout.spark, path, before)
    return None if version is None else layout.spark.read.parquet(f"{path}/{storage.version_name(version)}").first().clock


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the alerts ``old`` into ``new``."""
    row = F.struct("order_id", "created_at", "due_at", "paid_late_at")
    both = old.select("order_id", row.alias("old")).join(new.select("order_id", row.alias("new")), "order_id", "full")
    action = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(action.alias("action"), F.coalesce("new", "old").alias("row")).select("action", "row.*")


def alert_folder(spark: SparkSession, layout: flows.Layout, merge_after: int = flows.MERGE_AFTER) -> Callable[[DataFrame, int], None]:
    """The batch function of the alerts: stores a batch's times and logs the alerts that it changes."""
    base = layout.view_path(ALERTS)

    def fold(batch: DataFrame, batch_id: int) -> None:
        version, last = storage.version_name(batch_id), _clock(layout, batch_id)
        _store(first_times(batch), f"{base}/times/{version}")
        latest = batch.agg(F.max(F.unix_micros("event_time"))).first()[0]
        clock = max((t for t in (last, latest) if t is not None), default=None)
        spark.createDataFrame([(clock,)], "clock long").write.mode("overwrite").parquet(f"{base}/clock/{version}")

        touched = spark.read.schema(TIMES_SCHEMA).parquet(f"{base}/times/{version}").select("order_id", "part")
        due = F.col("created_at") + F.lit(PAY_WITHIN)
        run_out = _times(layout, batch_id).where((due > _time(last)) & (due <= _time(clock)))
        concerned = touched.union(run_out.select("order_id", "part")).distinct().persist()
        parts = [row.part for row in concerned.select("part").distinct().collect()]
        alerts = lambda before, now: overdue(
            _earliest(_times(layout, before, parts).join(concerned.select("order_id"), "order_id", "left_semi")), now
        )
        changes = _changes(alerts(batch_id, last), alerts(batch_id + 1, clock)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        changes.write.mode("overwrite").parquet(f"{base}/log/{version}")
        concerned.unpersist()

        merged = storage.latest_version(spark, f"{base}/merged")
        if len(storage.complete_versions(spark, f"{base}/times", above=-1 if merged is None else merged)) > merge_after:
            _store(_earliest(_times(layout, batch_id + 1)), f"{base}/merged/{version}")

    return flows.per_batch(fold, lambda batch_id: storage.exists(spark, f"{base}/log/{storage.version_name(batch_id)}/_SUCCESS"))


def read_log(layout: flows.Layout) -> DataFrame:
    """All alerts raised, changed and withdrawn, by batch."""
    return layout.read_batches(f"{layout.view_path(ALERTS)}/log", LOG_SCHEMA)


def read_alerts(layout: flows.Layout) -> DataFrame:
    """The alerts that stand: one row per order not paid in time."""
    newest = read_log(layout).groupBy("order_id").agg(
        F.max_by(F.struct("action", "created_at", "due_at", "paid_late_at"), "batch_id").alias("row")
    )
    return newest.where(F.col("row.action") != "withdrawn").select("order_id", "row.created_at", "row.due_at", "row.paid_late_at")


def run_alerts(
    spark: SparkSession, layout: flows.Layout, trigger: dict = flows.AVAILABLE_NOW, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow the cleaned events and return the alerts that stand; a stopped run goes on where it was."""
    events = flows.silver_stream(spark, layout, max_files_per_trigger).select("order_id", "event_type", "event_time")
    query = (
        events.writeStream.foreachBatch(alert_folder(spark, layout))
        .option("checkpointLocation", layout.checkpoint(ALERTS, flows.SILVER))
        .trigger(**trigger)
        .start()
    )
    flows._await(query, trigger)
    return read_alerts(layout)
