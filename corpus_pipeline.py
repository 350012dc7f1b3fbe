"""Prepares a document table for training: five stages, each a table of its own.

Toxic documents go, copies and near copies are reduced to one document each,
sources are mixed to their weights and the result is encoded as tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.sources.tables import materialize, read_table

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", jobs.without_toxic),
    ("exact dedup", jobs.without_copies),
    ("near dedup", jobs.without_near_copies),
    ("source mix", jobs.mixed_sources),
    ("encoding", jobs.encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage reads what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
