"""Stateful streaming views over the cleaned-event stream.

* orders by region: a streaming aggregate whose state carries the counts
  and sums across batches (complete output, replaced per batch);
* payment de-duplication: per payment id, the first arrival by
  (broker time, partition, offset), kept as aggregate state and emitted in
  update mode, so only changed ids leave each batch;
* windowed order counts: 10-minute event-time windows with a one-hour
  watermark, so window state is dropped once the watermark passes it; final
  windows are written once, open ones are kept apart;
* continuous landing and cleaning on a processing-time trigger.

Other keyed results land in per-batch snapshots: each batch's changed rows
replace the previous snapshot's rows with the same key, and a retried batch
rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schemas import ORDER_CREATED, PAYMENT_AUTHORIZED
from tidemark.operators.aggregates import money_total
from tidemark.operators.history import status_update_stream
from tidemark.sources import storage
from tidemark.sources.topics import TopicSource
from tidemark.streaming import flows


def _snapshot_writer(spark: SparkSession, base: str, keys, schema: T.StructType, replace_all: bool = False):
    """foreachBatch function keeping one complete keyed snapshot per batch id."""

    def write(changes: DataFrame, batch_id: int) -> None:
        rows = changes.select(*schema.fieldNames())
        last = storage.latest_version(spark, base, before=batch_id)
        if last is not None and not replace_all:
            previous = spark.read.schema(schema).parquet(f"{base}/{storage.version_name(last)}")
            both = previous.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
            rest = F.struct(*[c for c in schema.fieldNames() if c not in keys])
            rows = both.groupBy(*keys).agg(F.max_by(rest, "_new").alias("_row")).select(*keys, "_row.*").select(*schema.fieldNames())
        rows.write.mode("overwrite").parquet(f"{base}/{storage.version_name(batch_id)}")

    return flows.per_batch(write, lambda batch_id: storage.exists(spark, f"{base}/{storage.version_name(batch_id)}/_SUCCESS"))


def _latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    version = storage.latest_version(spark, base)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{storage.version_name(version)}")


ORDERS_BY_REGION = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)


def run_orders_by_region(spark: SparkSession, layout: flows.Layout, trigger: dict = flows.AVAILABLE_NOW,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming order count and revenue per region; state survives restarts."""
    created = flows.silver_stream(spark, layout, max_files_per_trigger).where(F.col("event_type") == F.lit(ORDER_CREATED))
    agg = created.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"), money_total("total_amount").alias("total_revenue")
    )
    base = layout.view_path("orders_by_region_stream")
    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(spark, base, ["region"], ORDERS_BY_REGION, replace_all=True))
        .option("checkpointLocation", layout.checkpoint("orders_by_region_stream", flows.SILVER))
        .trigger(**trigger)
        .start()
    )
    flows._await(q, trigger)
    return _latest(spark, base, ORDERS_BY_REGION)


PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def run_payment_dedup(spark: SparkSession, layout: flows.Layout, trigger: dict = flows.AVAILABLE_NOW,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per payment id: the arrival with the lowest (broker time, partition, offset)."""
    pays = flows.silver_stream(spark, layout, max_files_per_trigger).where(
        (F.col("event_type") == F.lit(PAYMENT_AUTHORIZED)) & F.col("payment_id").isNotNull()
    )
    first = F.min(
        F.struct(
            "kafka_timestamp", "partition", "offset", "order_id", "payment_amount", "payment_method", "event_time", "topic"
        )
    ).alias("_first")
    kept = pays.groupBy("payment_id").agg(first).select("payment_id", "_first.*")
    base = layout.view_path("payment_stream_dedup")
    q = (
        kept.writeStream.outputMode("update")
        .foreachBatch(_snapshot_writer(spark, base, ["payment_id"], PAYMENTS))
        .option("checkpointLocation", layout.checkpoint("payment_stream_dedup", flows.SILVER))
        .trigger(**trigger)
        .start()
    )
    flows._await(q, trigger)
    return _latest(spark, base, PAYMENTS)


WINDOWS = "window_start timestamp, window_end timestamp, region string, order_count long, latest timestamp"


def _window_writer(spark: SparkSession, base: str, watermark: str):
    """foreachBatch function that writes windows once they are final, and keeps the open ones apart.

    Events of a window are dropped from the batch after next on once the
    watermark has passed its end, so windows are final that the last batch's
    latest event lies far enough behind.  The open ones are few: each batch
    writes them anew.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        version, last = storage.version_name(batch_id), storage.latest_version(spark, f"{base}/open", before=batch_id)
        rows, passed = changes, F.lit(False)
        if last is not None:
            before = spark.read.schema(WINDOWS).parquet(f"{base}/open/{storage.version_name(last)}")
            # The window with the latest event of all is always open.
            bound = before.agg(F.unix_micros(F.max("latest") - F.expr(f"interval {watermark}")).alias("bound")).first()["bound"]
            passed = F.lit(False) if bound is None else F.unix_micros("window_end") <= bound
            both = before.withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
            newest = F.max_by(F.struct("window_end", "order_count", "latest"), "_new").alias("_row")
            rows = both.groupBy("window_start", "region").agg(newest).select("window_start", "_row.window_end", "region", "_row.order_count", "_row.latest")
        rows = rows.persist()
        rows.where(passed).write.mode("overwrite").parquet(f"{base}/final/{version}")
        rows.where(~passed).write.mode("overwrite").parquet(f"{base}/open/{version}")
        rows.unpersist()

    return flows.per_batch(write, lambda batch_id: storage.exists(spark, f"{base}/open/{storage.version_name(batch_id)}/_SUCCESS"))


def read_windows(spark: SparkSession, layout: flows.Layout) -> DataFrame:
    """All windows so far; those that can still change have ``is_final`` false."""
    base = layout.view_path("windowed_order_counts")
    last = storage.latest_version(spark, f"{base}/open")
    if last is None:
        return spark.createDataFrame([], WINDOWS).drop("latest").withColumn("is_final", F.lit(True))
    # Batches that stopped half-way are left out: their open windows are not written yet.
    final = [f"{base}/final/{storage.version_name(v)}" for v in storage.complete_versions(spark, f"{base}/final") if v <= last]
    done = spark.read.schema(WINDOWS).parquet(*final).withColumn("is_final", F.lit(True))
    still_open = spark.read.schema(WINDOWS).parquet(f"{base}/open/{storage.version_name(last)}").withColumn("is_final", F.lit(False))
    return done.unionByName(still_open).drop("latest")


def run_windowed_counts(
    spark: SparkSession,
    layout: flows.Layout,
    trigger: dict = flows.AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    window: str = "10 minutes",
    watermark: str = "1 hour",
) -> DataFrame:
    """Created orders per region and event-time window, late events beyond the watermark dropped.

    A window is written as final once, when it can no longer change; open ones
    are shown with their count so far.
    """
    created = flows.silver_stream(spark, layout, max_files_per_trigger).where(F.col("event_type") == F.lit(ORDER_CREATED))
    counts = (
        created.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "region")
        .agg(F.count(F.lit(1)).alias("order_count"), F.max("event_time").alias("latest"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "region", "order_count", "latest")
    )
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_window_writer(spark, layout.view_path("windowed_order_counts"), watermark))
        .option("checkpointLocation", layout.checkpoint("windowed_order_counts", flows.SILVER))
        .trigger(**trigger)
        .start()
    )
    flows._await(q, trigger)
    return read_windows(spark, layout)


UPDATES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("_seq", flows.SEQUENCE_TYPE),
    ]
)


def run_status_update_stream(spark: SparkSession, layout: flows.Layout, trigger: dict = flows.AVAILABLE_NOW) -> DataFrame:
    """Write the status-update stream to a file sink and read it back."""
    updates = status_update_stream(flows.silver_stream(spark, layout))
    out = layout.view_path("status_update_stream")
    q = (
        updates.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("status_update_stream", flows.SILVER))
        .trigger(**trigger)
        .start(out)
    )
    flows._await(q, trigger)
    return storage.read_parquet_or_empty(spark, out, UPDATES)


def run_continuous(spark: SparkSession, source: TopicSource, layout: flows.Layout, interval: str = "1 second") -> DataFrame:
    """Landing and cleaning on a fixed-interval trigger, stopped in mid-stream once and started again.

    The first round stops both flows while messages may still be on their
    way.  The second resumes from the checkpoints and waits until every
    available message has gone through, so none is lost or repeated.
    """
    trigger = {"processingTime": interval}
    for drain in (False, True):
        raw = flows.start_raw_ingest(spark, source, layout, trigger)
        silver = flows.start_silver_refine(spark, layout, trigger)
        if drain:
            raw.processAllAvailable()
            silver.processAllAvailable()
        raw.stop()
        silver.stop()
    return layout.read_silver()
