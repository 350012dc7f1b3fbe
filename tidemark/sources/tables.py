"""Reading the shop's tables and resolving where jobs keep their own state.

Input tables are Parquet, one folder or file per table under a base path.
Streaming checkpoints and the tables a job writes go under a work root: the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the
SparkContext's checkpoint directory), never a machine-local temporary path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.schemas import ENVELOPE_SCHEMA, MESSAGE_KEY


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one Parquet table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str, name: str = "order_messages") -> DataFrame:
    """Batch read of a message table with the topic envelope schema.

    Parsing messages is the expensive step, so a table stored in fewer
    splits than the cluster has cores (one large row group, say) is spread
    over the cores first, hashed on the message position: that shuffle then
    also serves the later de-duplication of re-read offsets.  A table read
    in enough splits is left alone.
    """
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(base, name)), MESSAGE_KEY)


def spread(df: DataFrame, keys=()) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` (round-robin without) when it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Taken from ``spark.checkpoint.dir`` or, failing that, the SparkContext's
    checkpoint directory.  Raises when neither is set: a job must not fall
    back to a folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call sparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the work root and read it back.

    Cuts the lineage: later branches of a plan read the written files
    instead of recomputing the input, and the optimizer sees real file sizes.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
