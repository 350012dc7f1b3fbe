"""Topic sources and sinks: a Kafka connection, or folders of envelope files.

``read_topic_stream`` subscribes to a list of topics and returns the topic
envelope (key, value, topic, partition, offset, timestamp) as a streaming
DataFrame.  With Kafka settings it uses Spark's Kafka source, starting from
the earliest offsets and tolerating expired ones; otherwise it reads Parquet
files in the same envelope schema as they arrive in a folder, which is how
the jobs run without a broker.  ``publish`` writes (topic, key, value) rows
to the topic each row names.

Credentials come from the caller, are escaped into the login module's
configuration and are never logged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.schemas import ENVELOPE_SCHEMA, ORDER_TOPICS
from tidemark.sources import storage

PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


@dataclass
class KafkaSettings:
    """How to reach the brokers; ``password`` is never shown in ``repr``."""

    bootstrap_servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    extra: dict = field(default_factory=dict)

    def options(self) -> dict:
        """Options shared by the Kafka source and sink."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            opts["kafka.security.protocol"] = self.security_protocol
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
            opts["kafka.sasl.jaas.config"] = (
                f'{PLAIN_LOGIN} required username="{_quote(self.username)}" password="{_quote(self.password or "")}";'
            )
        opts.update(self.extra)
        return opts


def source_options(settings: KafkaSettings, topics=ORDER_TOPICS, max_offsets: int | None = None) -> dict:
    """Kafka source options: subscribe to ``topics`` from the earliest offset, ``max_offsets`` messages a batch at most."""
    opts = {"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {}
    return opts | settings.options() | {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


@dataclass
class TopicSource:
    """Where topic messages come from: Kafka, or a folder (or file) of envelope Parquet."""

    kafka: KafkaSettings | None = None
    path: str | None = None
    max_files_per_trigger: int | None = None
    #: Messages per micro-batch, so that a first run does not read a whole backlog at once.
    #: A file is never split, so files should be well below this.
    max_offsets_per_trigger: int | None = 10_000_000
    topics: tuple = ORDER_TOPICS

    @property
    def repeats_offsets(self) -> bool:
        """Whether the same (topic, partition, offset) can be read twice (file copies can)."""
        return self.kafka is None


def _files_per_batch(spark: SparkSession, source: TopicSource) -> int | None:
    """How many of the files there are may be read together, so that no choice of them exceeds the limit of messages."""
    if not source.max_offsets_per_trigger or len(storage.data_files(spark, source.path)) < 2:
        return source.max_files_per_trigger
    sizes = spark.read.schema(ENVELOPE_SCHEMA).parquet(source.path).groupBy("_metadata.file_path").count()
    files = max(1, source.max_offsets_per_trigger // (sizes.agg(F.max("count")).first()[0] or 1))
    return min(files, source.max_files_per_trigger or files)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The subscribed topics as one streaming envelope DataFrame."""
    if source.kafka is not None:
        raw = spark.readStream.format("kafka").options(**source_options(source.kafka, source.topics, source.max_offsets_per_trigger)).load()
        return raw.select(*ENVELOPE_SCHEMA.fieldNames())
    path = source.path
    if storage.is_file(spark, path):
        path = storage.one_file_glob(path)
    reader, files = spark.readStream.schema(ENVELOPE_SCHEMA).option("ignoreMissingFiles", "true"), _files_per_batch(spark, source)
    if files:
        reader = reader.option("maxFilesPerTrigger", str(files))
    return reader.parquet(path).where(F.col("topic").isin(list(source.topics)))


def publish(messages: DataFrame, kafka: KafkaSettings | None = None, path: str | None = None) -> int:
    """Write (topic, key, value) rows, each to its own topic; returns the count.

    Empty input writes nothing.  The count is observed during the write
    itself.  Without Kafka settings the rows go to Parquet under ``path``,
    partitioned by topic.
    """
    rows = messages.select("topic", "key", "value")
    if rows.isEmpty():
        return 0
    seen = Observation()
    counted = rows.observe(seen, F.count(F.lit(1)).alias("messages"))
    if kafka is not None:
        counted.write.format("kafka").options(**kafka.options()).save()
    else:
        counted.write.mode("append").partitionBy("topic").parquet(path)
    return int(seen.get["messages"])
