"""The streaming flows of the order pipeline and the tables they keep.

``Layout`` names every stored dataset and checkpoint under one root folder.
The flows:

* raw ingest: topic stream -> ``raw_kafka_orders`` (append, file sink);
* silver refine: raw table as a stream -> parse and check -> ``silver_order_events``,
  where rejected messages are kept too, marked as such and hidden from readers;
* quarantine: the messages the rules reject, with the rules they fail ->
  ``silver_quarantine``, and per batch how many failed which rule; nothing is parsed again;
* quarantine replay, on request: repairs what can be repaired there and adds
  it to the cleaned events, beside what the refine flow writes;
* gold refresh: silver as a stream -> counts and sums of the new rows, added
  to those so far; the three aggregates are read from the newest ones;
* history fold: silver as a stream -> ``order.updated`` rows -> the versions
  they add or change in ``gold_order_status_history``, which is stored by a
  hash of the order, so that a batch reads only the parts its orders are in.

Every streaming flow has its own checkpoint, so a rerun reads only new
input.  File sinks commit exactly once; other flows write one folder per
batch id, so a retried batch replaces its own rows.  Tables that are rebuilt
are written beside the old ones, and readers switch to all of them at once
when they are complete.  The raw table's folder and checkpoint never change: a full refresh
rebuilds every derived dataset from it, and compaction only adds copies for
readers.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import decode_envelope
from tidemark.functions.schemas import (
    HISTORY_COLUMNS,
    ITEM_SCHEMA,
    MESSAGE_KEY,
    ORDER_CREATED,
    PAYLOAD_SCHEMA,
    PAYMENT_AUTHORIZED,
    SEQUENCE_TYPE,
)
from tidemark.operators import aggregates as agg
from tidemark.operators import metrics
from tidemark.operators.history import (
    batch_summary,
    changed_versions,
    current_order_status,
    history_input,
    hot_order_cuts,
    status_update_stream,
)
from tidemark.operators.messages import quarantine
from tidemark.operators.orders import order_facts
from tidemark.operators.quality import ALL_RULES, CLEANING_RULES, failure_metrics
from tidemark.operators.refine import REJECTED_COLUMNS, refine_all, repaired, silver_columns
from tidemark.sources import storage
from tidemark.sources.topics import TopicSource, read_topic_stream

RAW = "raw_kafka_orders"
SILVER = "silver_order_events"
GOLD_ORDERS = "gold_orders_by_region"
GOLD_PAYMENTS = "gold_payments_by_method"
GOLD_EVENTS = "gold_event_counts_by_type"
GOLD_TOTALS = "gold_totals"
HISTORY = "gold_order_status_history"
QUARANTINE = "silver_quarantine"
ORDER_FACTS = "order_facts"
STATUS_COPY = "current_status_copy"

# Datasets a full refresh may never reset.
PROTECTED = frozenset({RAW})
DERIVED = (SILVER, QUARANTINE, GOLD_ORDERS, GOLD_PAYMENTS, GOLD_EVENTS, HISTORY)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("message_key", T.StringType()),
        T.StructField("message_value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("__START_AT", SEQUENCE_TYPE),
        T.StructField("__END_AT", SEQUENCE_TYPE),
    ]
)

#: The history as stored: with what a changed version was before (null if new); readers pick folders by the last column.
HISTORY_STORED = T.StructType(
    [
        *HISTORY_SCHEMA,
        T.StructField("was", T.StructType([f for f in HISTORY_SCHEMA if f.name not in ("order_id", "__START_AT")])),
        T.StructField("part", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("message_value", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("missing_type", T.BooleanType()),
        T.StructField("missing_time", T.BooleanType()),
        T.StructField("unparsable", T.BooleanType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
    ]
)

TOTALS_SCHEMA = "event_type string, group_value string, events long, total double"
FAILURES_SCHEMA = "rule_name string, failed long, checked long, batch_id long"
STATUS_COPY_SCHEMA = (
    "action string, order_id string, previous_status string, new_status string, "
    "status_effective_time timestamp, partition int, offset long, sync long"
)
LEFT_OUT_SCHEMA = "left_out long, batch_id long"

AVAILABLE_NOW = {"availableNow": True}
#: Batches of history changes that readers merge before they are written out as one.
MERGE_AFTER = 20
#: Parts that the stored history is divided into, by a hash of the order.
HISTORY_PARTS = 64
#: A batch of at most so many updates picks its orders' versions from the stored history before anything is sorted.
FEW_UPDATES = 100_000


def history_part() -> Column:
    """The part of the stored history that an order's versions are in."""
    return F.pmod(F.xxhash64("order_id"), F.lit(HISTORY_PARTS)).cast("int").alias("part")


class ProtectedTableError(RuntimeError):
    """Raised when a reset of a protected dataset is requested."""


def silver_schema(payload: T.StructType = PAYLOAD_SCHEMA) -> T.StructType:
    """Schema of the cleaned table for a payload schema."""
    types = {
        "event_time": T.TimestampType(),
        "items": T.ArrayType(ITEM_SCHEMA),
        "total_amount": T.DoubleType(),
        "payment_amount": T.DoubleType(),
        "kafka_timestamp": T.TimestampType(),
        "partition": T.IntegerType(),
        "offset": T.LongType(),
        "ingested_at": T.TimestampType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in silver_columns(payload)])


def refined_schema(payload: T.StructType = PAYLOAD_SCHEMA) -> T.StructType:
    """Schema of what the refine flow writes: cleaned events, and rejected messages, for which ``unparsable`` is set."""
    kept = [T.StructField("message_key", T.StringType()), T.StructField("message_value", T.StringType()), T.StructField("unparsable", T.BooleanType())]
    return T.StructType([*silver_schema(payload), *kept])


def replayed_schema(payload: T.StructType = PAYLOAD_SCHEMA) -> T.StructType:
    """Schema of replayed messages: cleaned events and what was repaired in them."""
    flags = [T.StructField(name, T.BooleanType()) for name in ("type_repaired", "time_repaired")]
    return T.StructType([*silver_schema(payload), *flags])


@dataclass
class Layout:
    """Where every dataset and checkpoint of one pipeline lives.

    A derived dataset has generations.  The newest file under ``_current``
    names the one that readers use of each (0 if it names none); ``building`` names
    generations under construction that this layout writes and reads instead.
    """

    spark: SparkSession
    root: str
    building: dict[str, int] = field(default_factory=dict)

    def base(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self) -> dict[str, int]:
        """The generation that readers use of each dataset rebuilt so far."""
        files = storage.children(self.spark, f"{self.root}/_current", "v=")
        return json.loads(storage.read_marker(self.spark, f"{self.root}/_current/{files[-1]}")) if files else {}

    def generation(self, name: str) -> int:
        return self.building[name] if name in self.building else self.current().get(name, 0)

    def gen_path(self, name: str) -> str:
        return f"{self.base(name)}/{storage.generation_name(self.generation(name))}"

    def stream_path(self, name: str) -> str:
        return f"{self.gen_path(name)}/stream"

    def checkpoint(self, flow: str, name: str) -> str:
        """Checkpoint of ``flow``, one per generation of dataset ``name``, which it writes or reads."""
        return f"{self.root}/_checkpoints/{flow}/{storage.generation_name(self.generation(name))}"

    def view_path(self, view: str) -> str:
        """Folder of a view over the silver stream, one per silver generation."""
        return f"{self.base(view)}/{storage.generation_name(self.generation(SILVER))}"

    @property
    def payload(self) -> T.StructType:
        """The payload schema that the current silver table was built with."""
        text = storage.read_marker(self.spark, f"{self.gen_path(SILVER)}/_PAYLOAD")
        return T.StructType.fromJson(json.loads(text)) if text else PAYLOAD_SCHEMA

    def rebuilt(self, names) -> Layout:
        """This layout with a new, still empty generation of each dataset in ``names``."""
        last = {n: max([0, *storage.generations(self.spark, self.base(n))]) for n in names}
        new = replace(self, building=self.building | {n: g + 1 for n, g in last.items()})
        for name in names:
            storage.ensure_dir(self.spark, new.gen_path(name))
        return new

    def switch(self) -> None:
        """Lets all readers use the generations that were under construction, all from the same moment on."""
        files = storage.children(self.spark, f"{self.root}/_current", "v=")
        following = int(files[-1].split("=")[1]) + 1 if files else 1
        named = json.dumps(self.current() | self.building)
        storage.write_marker(self.spark, f"{self.root}/_current/{storage.version_name(following)}", named)

    def raw_files(self) -> tuple[list[str], list[str]]:
        """Folders of compacted copies, and the landed files that no copy covers yet."""
        stream = self.stream_path(RAW)
        landed = storage.read_parquet_or_empty(self.spark, stream, RAW_SCHEMA).inputFiles()
        copies, covered = [], set()
        for name in storage.children(self.spark, self.base(RAW), "copy="):
            marker = storage.read_marker(self.spark, f"{self.base(RAW)}/{name}/_COVERS")
            if marker is not None:
                copies.append(f"{self.base(RAW)}/{name}/rows")
                covered.update(marker.split("\n"))
        return copies, [f for f in landed if f.rpartition("/")[2] not in covered]

    def read_raw(self) -> DataFrame:
        """The raw table: compacted copies, and the landed files since."""
        copies, files = self.raw_files()
        if not copies + files:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        reader = self.spark.read.schema(RAW_SCHEMA)
        parts = [reader.parquet(*paths) for paths in (copies, files) if paths]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read_silver(self) -> DataFrame:
        """The cleaned events, replayed ones included."""
        schema = silver_schema(self.payload)
        written = storage.read_parquet_or_empty(self.spark, self.stream_path(SILVER), refined_schema(self.payload))
        refined = written.where("unparsable is null").select(*schema.fieldNames())
        return refined.unionByName(self.read_replayed().select(*schema.fieldNames())) if self.replays() else refined

    @property
    def replay_path(self) -> str:
        return f"{self.gen_path(SILVER)}/replayed"

    def replays(self) -> list[str]:
        """The replays so far, one folder each."""
        return storage.children(self.spark, self.replay_path, "run-")

    def read_replayed(self) -> DataFrame:
        """The repaired messages that were added to the cleaned events."""
        schema = replayed_schema(self.payload)
        paths = [f"{self.replay_path}/{run}" for run in self.replays()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_batches(self, path: str, schema) -> DataFrame:
        """All finished batch folders under ``path``."""
        paths = [f"{path}/{storage.version_name(v)}" for v in storage.complete_versions(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_quarantine(self) -> DataFrame:
        """The rejected messages, without those that were replayed since."""
        rejected = self.read_batches(f"{self.gen_path(QUARANTINE)}/rows", QUARANTINE_SCHEMA)
        return rejected.join(self.read_replayed(), list(MESSAGE_KEY), "left_anti") if self.replays() else rejected

    def read_rule_failures(self) -> DataFrame:
        """Per batch and rule: rows checked and rows failing."""
        return self.read_batches(f"{self.gen_path(QUARANTINE)}/failures", FAILURES_SCHEMA)

    def read_left_out(self) -> DataFrame:
        """Per batch of the history fold: updates without an order id or a sequence."""
        return self.read_batches(f"{self.gen_path(HISTORY)}/left_out", LEFT_OUT_SCHEMA)

    def store_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes a recomputed table as a new version and returns it; readers keep the old one until it is complete."""
        versions = [int(c.split("=")[1]) for c in storage.children(self.spark, self.base(name), "v=")]
        path = f"{self.base(name)}/{storage.version_name(max(versions, default=0) + 1)}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_table(self, name: str, schema: T.StructType) -> DataFrame:
        """The newest complete version of a recomputed table."""
        version = storage.latest_version(self.spark, self.base(name))
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base(name)}/{storage.version_name(version)}")

    def read_totals(self, before: int | None = None) -> DataFrame:
        """Counts and sums over all cleaned events that the gold refresh has taken in, of batches below ``before`` only if given."""
        path = self.gen_path(GOLD_TOTALS)
        version = storage.latest_version(self.spark, path, before)
        if version is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/{storage.version_name(version)}")

    def read_gold(self) -> dict[str, DataFrame]:
        """The three aggregates as of the last refresh."""
        totals = self.read_totals()
        return {
            GOLD_ORDERS: agg.group_totals(totals, ORDER_CREATED, "region", "order_count", "total_revenue"),
            GOLD_PAYMENTS: agg.group_totals(totals, PAYMENT_AUTHORIZED, "payment_method", "payment_count", "total_amount"),
            GOLD_EVENTS: totals.groupBy("event_type").agg(F.sum("events").alias("event_count")),
        }

    def stored_history(self, before: int | None = None, parts: list[int] | None = None, after: int | None = None) -> list[DataFrame]:
        """What the batches of the history fold stored, one table each, with the batch in column ``_batch``.

        A merged table stands for all batches up to its own.  With ``after``, only later batches are returned.
        """
        path = self.gen_path(HISTORY)
        merged = storage.latest_version(self.spark, f"{path}/merged", before) if after is None else None
        above = after if after is not None else -1 if merged is None else merged
        batches = storage.complete_versions(self.spark, f"{path}/changes", above=above)
        stored = [] if merged is None else [(merged, "merged")]
        stored += [(v, "changes") for v in batches if before is None or v < before]
        tables = []
        for version, folder in stored:
            one = self.spark.read.schema(HISTORY_STORED).parquet(f"{path}/{folder}/{storage.version_name(version)}")
            tables.append((one if parts is None else one.where(F.col("part").isin(parts))).withColumn("_batch", F.lit(version)))
        return tables

    def read_history(self, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The status history, of batches below ``before`` and of some ``parts`` only if given.

        Batches hold the versions they added or changed; of each version the
        newest counts, so those that a later batch changed are left out.
        """
        tables = self.stored_history(before, parts)
        if not tables:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        rows = reduce(DataFrame.unionByName, tables)
        if len(tables) > 1:
            changed = reduce(DataFrame.unionByName, tables[1:]).where("was is not null")
            changed = changed.select(F.col("order_id").alias("_order"), F.col("event_time").alias("_time"), F.col("offset").alias("_offset"), F.col("_batch").alias("_later"))
            same = (F.col("order_id") == F.col("_order")) & (F.col("event_time") == F.col("_time")) & (F.col("offset") == F.col("_offset"))
            rows = rows.join(changed.hint("shuffle_hash"), same & (F.col("_batch") < F.col("_later")), "left_anti")
        return rows.select(*HISTORY_COLUMNS)

    def count_history(self) -> int:
        """Versions in the status history: all that were stored, without those that took the place of another."""
        tables = self.stored_history()
        return reduce(DataFrame.unionByName, tables).where("was is null").count() if tables else 0


def _await(query, trigger: dict):
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def start_raw_ingest(spark: SparkSession, source: TopicSource, layout: Layout, trigger: dict = AVAILABLE_NOW):
    """Append every new message of the subscribed topics to the raw table.

    Nothing is parsed or filtered.  A source that can hand over an offset
    twice is de-duplicated on (topic, partition, offset) with streaming
    state, so exact copies land once.
    """
    rows = decode_envelope(read_topic_stream(spark, source))
    if source.repeats_offsets:
        rows = rows.dropDuplicates(list(MESSAGE_KEY))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("raw_ingest", RAW))
        .outputMode("append")
        .trigger(**trigger)
        .start(layout.stream_path(RAW))
    )
    return _await(query, trigger)


def _stream_of(spark: SparkSession, layout: Layout, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(storage.ensure_dir(spark, layout.stream_path(name)))


def silver_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned events as a stream: what the refine flow appends, and what is replayed from quarantine."""
    schema = silver_schema(layout.payload)
    replayed = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        replayed = replayed.option("maxFilesPerTrigger", str(max_files_per_trigger))
    written = _stream_of(spark, layout, SILVER, refined_schema(layout.payload), max_files_per_trigger)
    refined = written.where("unparsable is null").select(*schema.fieldNames())
    return refined.unionByName(replayed.parquet(storage.ensure_dir(spark, layout.replay_path)))


def start_silver_refine(
    spark: SparkSession, layout: Layout, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None
):
    """Parse new raw rows and append them to silver; those failing the cleaning rules are marked, for the quarantine."""
    raw = _stream_of(spark, layout, RAW, RAW_SCHEMA, max_files_per_trigger)
    query = (
        refine_all(raw, layout.payload, CLEANING_RULES).writeStream.format("parquet")
        .option("checkpointLocation", layout.checkpoint("silver_refine", SILVER))
        .outputMode("append")
        .trigger(**trigger)
        .start(layout.stream_path(SILVER))
    )
    return _await(query, trigger)


def per_batch(
    write: Callable[[DataFrame, int], None], done: Callable[[int], bool]
) -> Callable[[DataFrame, int], None]:
    """A batch function that writes once per batch id.

    A batch that comes again after its rows were written is still read to
    its end, because a stateful query commits its state only then.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if done(batch_id):
            batch.write.format("noop").mode("overwrite").save()
        else:
            write(batch, batch_id)

    return handle


def start_quarantine(
    spark: SparkSession, layout: Layout, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None
):
    """Keep the messages the cleaning rules reject, and count per batch those failing each rule.

    A flow of its own over what the refine flow has parsed.  The counts are taken while the
    rejected rows are written; both belong to the batch id, so a retried
    batch counts once.
    """
    base = layout.gen_path(QUARANTINE)
    columns = [*MESSAGE_KEY, "kafka_timestamp", "event_type", "event_time", *REJECTED_COLUMNS]

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        version = storage.version_name(batch_id)
        quarantine(batch.observe(seen, *failure_metrics(CLEANING_RULES))).write.mode("overwrite").parquet(f"{base}/rows/{version}")
        counts = seen.get
        names = [*(r.name for r in CLEANING_RULES), ALL_RULES]
        rows = [(n, int(counts.get(n) or 0), int(counts.get("checked") or 0), batch_id) for n in names]
        spark.createDataFrame(rows, FAILURES_SCHEMA).write.mode("overwrite").parquet(f"{base}/failures/{version}")

    done = lambda batch_id: storage.exists(spark, f"{base}/failures/{storage.version_name(batch_id)}/_SUCCESS")
    query = (
        _stream_of(spark, layout, SILVER, refined_schema(layout.payload), max_files_per_trigger)
        .select(*columns)
        .writeStream.foreachBatch(per_batch(write, done))
        .option("checkpointLocation", layout.checkpoint("quarantine", QUARANTINE))
        .trigger(**trigger)
        .start()
    )
    return _await(query, trigger)


def add_repaired(spark: SparkSession, layout: Layout, only: DataFrame | None = None) -> int:
    """Repair quarantined messages, all or ``only`` those of some positions, and add them to the cleaned events.

    They appear there, and leave the quarantine, in the moment their finished
    folder gets its name; a run stopped before that changes nothing.  Returns
    the number of messages added.
    """
    waiting = layout.read_quarantine()
    if only is not None:
        waiting = waiting.join(only, list(MESSAGE_KEY), "left_semi")
    written = f"{layout.gen_path(SILVER)}/replaying/{uuid.uuid4().hex}"
    following = f"{layout.replay_path}/run-{len(layout.replays()) + 1:06d}"
    repaired(waiting, layout.payload).write.parquet(written)
    added = spark.read.schema(replayed_schema(layout.payload)).parquet(written).count()
    if added:
        storage.publish_folder(spark, written, following)
    return added


def replay_quarantine(spark: SparkSession, layout: Layout) -> int:
    """Add repairable quarantined messages to the cleaned events, and bring aggregates and history up to date.

    Replaying again adds only what was rejected since.  A run stopped half-way
    is completed by the next one, or by the next update.
    """
    added = add_repaired(spark, layout)
    start_history_fold(spark, layout)
    start_gold_refresh(spark, layout)
    return added


def gold_folder(spark: SparkSession, layout: Layout) -> Callable[[DataFrame, int], None]:
    """The batch function of the gold refresh: adds a batch of cleaned events to the totals of the batches before it."""
    base = layout.gen_path(GOLD_TOTALS)

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = agg.merged_totals(layout.read_totals(before=batch_id), agg.event_totals(batch))
        totals.write.mode("overwrite").parquet(f"{base}/{storage.version_name(batch_id)}")

    return per_batch(add, lambda batch_id: storage.exists(spark, f"{base}/{storage.version_name(batch_id)}/_SUCCESS"))


def start_gold_refresh(spark: SparkSession, layout: Layout, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None):
    """Bring the three aggregates up to date with silver; only rows that no earlier refresh took in are read."""
    # A batch is handed over with all its columns, so those not needed are left out before.
    query = (
        silver_stream(spark, layout, max_files_per_trigger)
        .select("event_type", "region", "payment_method", "total_amount", "payment_amount")
        .writeStream.foreachBatch(gold_folder(spark, layout))
        .option("checkpointLocation", layout.checkpoint("gold_refresh", GOLD_TOTALS))
        .trigger(**trigger)
        .start()
    )
    return _await(query, trigger)


def refresh_order_facts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Recompute the order fact table from silver; replace the stored table."""
    return layout.store_table(ORDER_FACTS, order_facts(layout.read_silver()))


def metric_views(layout: Layout) -> dict[str, metrics.MetricView]:
    """The metric definitions over the stored tables."""
    gold, history = layout.read_gold(), layout.read_history()
    return {
        "orders_by_region": metrics.orders_metric(gold[GOLD_ORDERS]),
        "payments_by_method": metrics.payments_metric(gold[GOLD_PAYMENTS]),
        "event_counts_by_type": metrics.event_counts_metric(gold[GOLD_EVENTS]),
        "order_status_current": metrics.status_current_metric(history),
        "order_status_history": metrics.status_history_metric(history),
    }


def history_folder(spark: SparkSession, layout: Layout) -> Callable[[DataFrame, int], None]:
    """The batch function of the history fold: writes the versions that a batch of updates adds or changes."""
    base = layout.gen_path(HISTORY)

    def fold(batch: DataFrame, batch_id: int) -> None:
        version = storage.version_name(batch_id)
        left_out, parts, seen = batch_summary(batch, history_part())
        spark.createDataFrame([(left_out, batch_id)], LEFT_OUT_SCHEMA).write.mode("overwrite").parquet(f"{base}/left_out/{version}")
        updates = history_input(batch)
        stored, history = layout.stored_history(before=batch_id, parts=list(parts)), None
        cuts, looked_at = hot_order_cuts(stored, seen=seen)
        if stored:
            history = layout.read_history(before=batch_id, parts=list(parts))
            if sum(parts.values()) <= FEW_UPDATES:
                history = history.join(F.broadcast(updates.select("order_id").distinct()), "order_id", "left_semi")
        # About a million rows a task at most.
        changes = changed_versions(history, updates, near=history_part(), cuts=cuts, pieces=1 + looked_at // (40 * HISTORY_PARTS))
        changes.write.partitionBy("part").mode("overwrite").parquet(f"{base}/changes/{version}")
        merge_history(spark, layout)

    done = lambda batch_id: storage.exists(spark, f"{base}/changes/{storage.version_name(batch_id)}/_SUCCESS")
    return per_batch(fold, done)


def start_history_fold(
    spark: SparkSession, layout: Layout, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None
):
    """Fold each micro-batch of status updates from silver into the stored history."""
    query = (
        status_update_stream(silver_stream(spark, layout, max_files_per_trigger))
        .writeStream.foreachBatch(history_folder(spark, layout))
        .option("checkpointLocation", layout.checkpoint("history_fold", HISTORY))
        .trigger(**trigger)
        .start()
    )
    return _await(query, trigger)


def merge_history(spark: SparkSession, layout: Layout, after: int = MERGE_AFTER) -> None:
    """Write the history as one table once more than ``after`` batches of changes wait to be merged."""
    base = layout.gen_path(HISTORY)
    merged = storage.latest_version(spark, f"{base}/merged")
    waiting = storage.complete_versions(spark, f"{base}/changes", above=-1 if merged is None else merged)
    if len(waiting) > after:
        # A part with much in it is written by several tasks.
        parted = layout.read_history().select("*", history_part()).hint("rebalance", "part")
        parted.write.partitionBy("part").mode("overwrite").parquet(f"{base}/merged/{storage.version_name(max(waiting))}")


def dataset_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per dataset after a run."""
    counts = [
        (RAW, layout.read_raw().count()),
        (SILVER, layout.read_silver().count()),
        *[(name, rows.count()) for name, rows in layout.read_gold().items()],
        (HISTORY, layout.count_history()),
    ]
    return spark.createDataFrame(counts, "dataset string, row_count long")


def dataset_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per dataset, and the events they stand for (aggregates count several per row)."""
    counted = {GOLD_ORDERS: "order_count", GOLD_PAYMENTS: "payment_count", GOLD_EVENTS: "event_count"}
    gold = layout.read_gold()
    sums = {name: gold[name].agg(F.sum(column)).first()[0] or 0 for name, column in counted.items()}
    rows = [(r["dataset"], r["row_count"], sums.get(r["dataset"], r["row_count"])) for r in dataset_counts(spark, layout).collect()]
    return spark.createDataFrame(rows, "dataset string, row_count long, events long")


def run_update(spark: SparkSession, source: TopicSource, layout: Layout) -> DataFrame:
    """One triggered update: land, clean, refresh aggregates, fold history, then stop.

    Each streaming step drains what is available and stops; steps run in
    dependency order.  Returns the row count of each dataset.
    """
    start_update(spark, source, layout)
    return dataset_counts(spark, layout)


@dataclass
class Update:
    """The flows of an update, in dependency order."""

    flows: list

    def drain(self) -> None:
        """Wait until all messages there are have reached every dataset; a failed flow raises."""
        for flow in self.flows:
            flow.processAllAvailable()

    def wait(self, seconds: float = 5.0) -> None:
        """Wait until the flows are stopped; when one fails, stop the others and raise its error."""
        while all(flow.isActive for flow in self.flows):
            time.sleep(seconds)
        failed = [flow.exception() for flow in self.flows if flow.exception() is not None]
        self.stop()
        if failed:
            raise failed[0]

    def stop(self) -> None:
        """Stop all flows; each goes on from its checkpoint when started again."""
        for flow in self.flows:
            flow.stop()


def start_update(spark: SparkSession, source: TopicSource, layout: Layout, trigger: dict = AVAILABLE_NOW) -> Update:
    """Bring every dataset up to date with the topics.

    ``trigger`` decides how long: by default each flow takes what is there
    and stops before the next one starts.  With an interval, such as
    ``{"processingTime": "1 minute"}``, all flows stay on and follow new
    messages until they are stopped.
    """
    landing = start_raw_ingest(spark, source, layout, trigger)
    return Update([landing, *(start(spark, layout, trigger) for start in FILLED_BY.values())])


#: The flows behind the raw table by the dataset each fills, in dependency order.
FILLED_BY = {SILVER: start_silver_refine, QUARANTINE: start_quarantine, HISTORY: start_history_fold, GOLD_TOTALS: start_gold_refresh}


def full_refresh(spark: SparkSession, layout: Layout, datasets=DERIVED, payload: T.StructType | None = None) -> DataFrame:
    """Rebuild derived datasets from the raw table with fresh checkpoints.

    New generations are filled beside the old ones, and readers switch when
    all are complete; a refresh that stops before leaves everything as it
    was.  What reads silver as a stream starts anew with it: the quarantine, the aggregates and the
    history are rebuilt too, and views over the stream fill again on their next run.
    Messages replayed from quarantine are repaired and added again.  A
    ``payload`` schema given here stays in use for later updates.  Asking to
    reset a protected dataset raises and changes nothing.  Returns the row
    count of each dataset asked for.
    """
    asked = set(datasets)
    refused = asked & PROTECTED
    if refused:
        raise ProtectedTableError(f"protected from full refresh: {sorted(refused)}")
    rebuilt = asked & {SILVER, QUARANTINE, HISTORY}
    if asked & {SILVER, GOLD_ORDERS, GOLD_PAYMENTS, GOLD_EVENTS}:
        rebuilt.add(GOLD_TOTALS)
    if SILVER in asked:
        rebuilt |= {QUARANTINE, HISTORY}
    new = layout.rebuilt(rebuilt)
    if SILVER in asked:
        schema = payload or layout.payload
        storage.write_marker(spark, f"{new.gen_path(SILVER)}/_PAYLOAD", json.dumps(schema.jsonValue()))
    for dataset, start in FILLED_BY.items():
        if dataset == HISTORY and SILVER in asked and layout.replays():
            add_repaired(spark, new, only=layout.read_replayed())
        if dataset in rebuilt:
            start(spark, new)
    new.switch()
    counts = dataset_counts(spark, layout)
    return counts.where(F.col("dataset").isin(sorted(asked)))


def upkeep(spark: SparkSession, layout: Layout) -> None:
    """Nightly upkeep: fewer raw files for readers, then every derived dataset rebuilt. Can be stopped and run again."""
    compact_raw(spark, layout)
    full_refresh(spark, layout, [SILVER])
    full_refresh(spark, layout, [d for d in DERIVED if d != SILVER])


def sync_current_status(spark: SparkSession, layout: Layout) -> DataFrame:
    """Bring a downstream copy of every order's current status up to date; returns the rows written.

    Each sync adds only the orders whose row is new or differs from the copy,
    as one batch; of each order the newest row is the copy's.  A sync that
    stops before its batch is complete leaves the copy as it was.
    """
    path = layout.base(STATUS_COPY)
    last = max([int(c.split("=")[1]) for c in storage.children(spark, path, "v=")], default=0)
    columns = ["new_status", "status_effective_time", "partition", "offset"]
    row = F.struct(*columns)
    copy = layout.read_batches(path, STATUS_COPY_SCHEMA).groupBy(F.col("order_id").alias("_id")).agg(F.max_by(row, "sync").alias("_old"))
    current = current_order_status(layout.read_history())
    compared = current.join(copy, current["order_id"] == copy["_id"], "left")
    changed = compared.where(F.col("_id").isNull() | ~row.eqNullSafe(F.col("_old")))
    written = changed.select(
        F.when(F.col("_id").isNull(), "insert").otherwise("update").alias("action"),
        "order_id",
        F.col("_old.new_status").alias("previous_status"),
        *columns,
        F.lit(last + 1).cast("long").alias("sync"),
    )
    target = f"{path}/{storage.version_name(last + 1)}"
    written.write.parquet(target)
    return spark.read.schema(STATUS_COPY_SCHEMA).parquet(target).drop("sync")


def compact_raw(spark: SparkSession, layout: Layout, target_file_bytes: int = 128 * 1024 * 1024) -> int:
    """Copy the landed files that no copy covers yet into fewer, larger files for readers.

    The landing folder and all checkpoints stay as they are, so every flow
    goes on as before.  Readers use the copy once it names the files it
    covers, which is written last.  Rows, ``ingested_at`` included, are
    copied unchanged.  Returns the number of files written.
    """
    _, files = layout.raw_files()
    if not files:
        return 0
    last = max([int(c.split("=")[1]) for c in storage.children(spark, layout.base(RAW), "copy=")], default=0)
    copy = f"{layout.base(RAW)}/copy={last + 1:04d}"
    size = sum(storage.folder_bytes(spark, f) for f in files)
    rows = spark.read.schema(RAW_SCHEMA).parquet(*files)
    rows.repartition(max(1, -(-size // target_file_bytes))).write.parquet(f"{copy}/rows")
    storage.write_marker(spark, f"{copy}/_COVERS", "\n".join(f.rpartition("/")[2] for f in files))
    return len(storage.data_files(spark, f"{copy}/rows"))
