"""Reports over the status history: durations, flows, funnels and snapshots.

None of them windows over a whole order.  Consecutive versions are paired by
an equi-join on ``(order_id, __END_AT) = (order_id, __START_AT)``, a unique
key, so a hot order spreads like any other; per-status counts are
aggregates, and day-by-day states come from start and end deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import utc_date
from tidemark.operators.chunks import ROWS_PER_CHUNK, with_chunks
from tidemark.operators.history import current_versions
from tidemark.operators.joins import null_safe_join
from tidemark.operators.ranking import exact_lower_quantile
from tidemark.sources.tables import materialize as materialize_frame


def seconds_between(later: str, earlier: str):
    """``later - earlier`` in seconds as a double, to the microsecond."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def status_durations(history: DataFrame) -> DataFrame:
    """One row per version with its start, end and length in seconds (null if open)."""
    v = history.select(
        "order_id",
        F.col("__START_AT.offset").alias("start_offset"),
        "new_status",
        F.col("__START_AT.event_time").alias("started_at"),
        F.col("__END_AT.event_time").alias("ended_at"),
    )
    return v.withColumn("duration_seconds", seconds_between("ended_at", "started_at"))


def status_dwell_stats(history: DataFrame, materialize: bool = False) -> DataFrame:
    """Count, mean, exact median and extremes of closed version durations per status."""
    closed = status_durations(history).where(F.col("duration_seconds").isNotNull())
    stats = closed.groupBy("new_status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    median = exact_lower_quantile(
        closed, ["new_status"], "duration_seconds", 0.5, out="median_seconds", materialize=materialize
    )
    joined = null_safe_join(stats, median, ["new_status"], "left")
    return joined.select("new_status", "versions", "mean_seconds", "median_seconds", "min_seconds", "max_seconds")


def status_at_payments(payments: DataFrame, history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each payment with the status its order was in: the latest version begun by the time of payment.

    Payments and versions of an order form one timeline, in which a payment
    takes the last version before it.  Long timelines are cut into chunks; a
    payment without a version in its own chunk takes the end of an earlier one.
    """
    paid = payments.select(
        "order_id",
        F.col("event_time").alias("at"),
        F.struct("topic", "partition", "offset", "payment_id", "payment_amount").alias("payment"),
    )
    versions = history.select(
        "order_id", F.col("event_time").alias("at"), F.struct("__START_AT", "new_status", "event_time").alias("version")
    )
    timeline = materialize_frame(paid.unionByName(versions, allowMissingColumns=True), "payment-timeline")
    chunked = with_chunks(timeline, ["order_id"], F.unix_micros("at"), rows_per_chunk=rows_per_chunk)
    in_chunk = Window.partitionBy("order_id", "_chunk").orderBy("at", F.col("version.__START_AT").asc_nulls_last())
    local = chunked.withColumn("_last", F.last("version", ignorenulls=True).over(in_chunk)).where("payment is not null")
    before = Window.partitionBy("order_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = chunked.groupBy("order_id", "_chunk").agg(F.max("version").alias("_end"))
    earlier = ends.select("order_id", "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_earlier"))
    found = local.join(earlier, ["order_id", "_chunk"], "left").withColumn("_version", F.coalesce("_last", "_earlier"))
    return found.select(
        "payment.topic",
        "payment.partition",
        "payment.offset",
        "order_id",
        "payment.payment_id",
        "payment.payment_amount",
        F.col("at").alias("paid_at"),
        F.col("_version").isNotNull().alias("has_status"),
        "_version.new_status",
        F.col("_version.event_time").alias("status_since"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive versions of an order."""
    prev = history.where(F.col("__END_AT").isNotNull()).select(
        "order_id", F.col("__END_AT").alias("_at"), F.col("new_status").alias("from_status")
    )
    nxt = history.select("order_id", F.col("__START_AT").alias("_at"), F.col("new_status").alias("to_status"))
    pairs = prev.join(nxt, ["order_id", "_at"], "inner")
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def order_funnel(history: DataFrame) -> DataFrame:
    """Share of updated orders that ever reached each status."""
    total = current_versions(history).select(F.count(F.lit(1))).scalar()
    reached = history.groupBy("new_status").agg(F.count_distinct("order_id").alias("orders_reached"))
    return reached.select("new_status", "orders_reached", (F.col("orders_reached") / total).alias("share"))


def stuck_orders(history: DataFrame, statuses=("pending", "confirmed"), hours: float = 48.0) -> DataFrame:
    """Open versions in ``statuses`` unchanged for more than ``hours`` before the latest update."""
    as_of = history.select(F.max("event_time")).scalar()
    open_v = current_versions(history).where(F.col("new_status").isin(list(statuses)))
    aged = open_v.select(
        "order_id",
        "new_status",
        F.col("event_time").alias("status_since"),
        ((F.unix_micros(as_of) - F.unix_micros(F.col("event_time"))) / F.lit(3_600_000_000.0)).alias("hours_in_status"),
    )
    return aged.where(F.col("hours_in_status") > F.lit(hours))


def daily_status_snapshot(history: DataFrame) -> DataFrame:
    """Orders in each status at the end of every UTC day of the history's span.

    A version holds its order's day-end status from its start date up to the
    day before its successor's start date (the last day if open).  Each
    version adds +1 at its start date and -1 at its end date; running sums of
    the per-(status, day) deltas give the counts, and each run of equal
    counts is expanded to its days.  Work grows with versions plus
    statuses times days, not orders times days.
    """
    last_day = history.select(F.max(utc_date("event_time"))).scalar()
    v = history.select(
        "new_status",
        utc_date("event_time").alias("_from"),
        F.when(F.col("__END_AT").isNotNull(), F.to_date(F.to_utc_timestamp(F.col("__END_AT.event_time"), F.current_timezone()))).alias("_to"),
    ).where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
    deltas = v.select("new_status", F.col("_from").alias("day"), F.lit(1).alias("d")).unionByName(
        v.where(F.col("_to").isNotNull()).select("new_status", F.col("_to").alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("new_status", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("new_status").orderBy("day")
    runs = per_day.select(
        "new_status",
        "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("_until"),
    ).where((F.col("orders") > 0) & (F.col("day") <= F.col("_until")))
    days = runs.select(
        F.explode(F.sequence("day", "_until")).alias("snapshot_date"), "new_status", F.col("orders").cast("long")
    )
    return days

