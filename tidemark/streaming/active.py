"""How many different customers and orders a period had, exactly, from a stored table that updates extend.

Distinct counts do not add up, so the table holds sets instead: every customer
and order id has a number, and each day and region a bitmap of the numbers seen
there.  Any period and any choice of regions is the union of such bitmaps; no
event is read again.  Ids are numbered in the order they come, so that those of
one time lie close together and a day fills few bitmaps.

Each micro-batch adds the numbers of its new ids and the bitmaps of its own
events, late ones under the day they belong to.  Events that come again set
bits that are set already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.schemas import ORDER_CREATED
from tidemark.operators.aggregates import of_type
from tidemark.sources import storage
from tidemark.streaming import flows

#: Ids are numbered in this many ranges, each by a task of its own.
RANGES = 64
#: Numbers from one range to the next.
RANGE_SIZE = 1 << 40

IDS = "kind string, id string, number long"
BITMAPS = "day date, region string, kind string, bucket long, bits binary"


def numbered(ids: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` (kind, id, number) continued: the (kind, id) rows of ``ids`` that are not in it, with numbers of their own."""
    new = ids.select("kind", "id").distinct().join(known, ["kind", "id"], "left_anti")
    new = new.withColumn("range", F.pmod(F.xxhash64("id"), F.lit(RANGES)))
    used = known.groupBy("kind", F.expr(f"number div {RANGE_SIZE}").alias("range")).agg(F.max("number").alias("last"))
    place = F.row_number().over(Window.partitionBy("kind", "range").orderBy("id"))
    # One row per kind and range.
    placed = new.withColumn("place", place).join(F.broadcast(used), ["kind", "range"], "left")
    return placed.select("kind", "id", (F.coalesce("last", F.col("range") * RANGE_SIZE) + F.col("place")).alias("number"))


def _writer(spark: SparkSession, layout: flows.Layout, base: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        version = storage.version_name(batch_id)
        kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("customer", "order")])
        seen = batch.select(F.to_date("event_time").alias("day"), "region", F.inline(kinds)).where("id is not null").distinct().persist()
        earlier = [f"{base}/ids/{storage.version_name(v)}" for v in storage.complete_versions(spark, f"{base}/ids") if v < batch_id]
        known = spark.read.schema(IDS).parquet(*earlier) if earlier else spark.createDataFrame([], IDS)
        numbered(seen, known).write.mode("overwrite").parquet(f"{base}/ids/{version}")
        ids = spark.read.schema(IDS).parquet(*earlier, f"{base}/ids/{version}")
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
        bitmaps = seen.join(ids, ["kind", "id"]).groupBy("day", "region", "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(bits)
        bitmaps.write.mode("overwrite").parquet(f"{base}/bitmaps/{version}")
        seen.unpersist()

    return flows.per_batch(add, lambda batch_id: storage.exists(spark, f"{base}/bitmaps/{storage.version_name(batch_id)}/_SUCCESS"))


def active_by_period(layout: flows.Layout) -> DataFrame:
    """Distinct customers and orders per day, week (from Monday) and in all, by region and over all regions.

    ``all_regions`` tells the row over all regions from that of events without one.
    """
    period = lambda grain, start: F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
    periods = F.array(period("day", F.col("day")), period("week", F.date_trunc("week", "day")), period("all", F.lit(None)))
    scope = lambda whole, region: F.struct(F.lit(whole).alias("all_regions"), region.cast("string").alias("of_region"))
    scopes = F.array(scope(False, F.col("region")), scope(True, F.lit(None)))
    stored = layout.read_batches(f"{layout.view_path('active_customers')}/bitmaps", BITMAPS)
    rows = stored.select("*", F.inline(periods)).select("*", F.inline(scopes))
    key = ["grain", "period_start", "all_regions", "of_region"]
    sets = rows.groupBy(*key, "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    counts = sets.groupBy(*key).agg(of_kind("customer").alias("customers"), of_kind("order").alias("orders"))
    return counts.withColumnRenamed("of_region", "region")


def run_active_customers(
    spark: SparkSession, layout: flows.Layout, trigger: dict = flows.AVAILABLE_NOW, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add the created orders that are new in the cleaned events; returns the counts for all periods."""
    created = of_type(flows.silver_stream(spark, layout, max_files_per_trigger), ORDER_CREATED).where("customer_id is not null")
    query = (
        created.select("event_time", "region", "customer_id", "order_id")
        .writeStream.foreachBatch(_writer(spark, layout, layout.view_path("active_customers")))
        .option("checkpointLocation", layout.checkpoint("active_customers", flows.SILVER))
        .trigger(**trigger)
        .start()
    )
    flows._await(query, trigger)
    return active_by_period(layout)
