"""Finding secrets in files and all their earlier versions, each text scanned once.

Texts are addressed by their content.  A ledger in a shared folder records which
text has been scanned by which version of which rule, and what was found.  A
scan reads only texts that a rule has not seen, then joins the findings back
to every file that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.storage import read_parquet_or_empty
from tidemark.sources.tables import materialize

#: Copies of each finding's row, so that the files that share one text are joined in several tasks.
_COPIES = 16

LEDGER = "blob binary, rules array<string>, found array<struct<rule: string, start: int, stop: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters.

    A changed pattern needs a new ``version``: texts are then scanned again.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Code point positions of all findings, from left to right without overlaps."""
        found = re.finditer(self.pattern, text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.shortest]


#: Assignments to names that stand for secrets, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Base rules, private keys in text form, and passwords inside addresses.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)


def address(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class Ledger:
    """What has been scanned so far, in Parquet files under ``path``; each scan appends once, when it is complete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def rows(self) -> DataFrame:
        """(blob, rules, found): per scan and text, the rules applied and their findings."""
        return read_parquet_or_empty(self.spark, self.path, self.spark.createDataFrame([], LEDGER).schema)

    def _due(self, addressed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """One file per text that some of ``rules`` have not seen, with the names of those rules."""
        seen = self.rows().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        files = addressed.groupBy("blob").agg(F.min("file").alias("file"))
        wanted = F.array(*[F.lit(r.name) for r in rules])
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        return files.join(seen, "blob", "left").select("blob", "file", missing.alias("missing")).where(F.size("missing") > 0)

    def scan(self, files: DataFrame, rules: Sequence[Rule] = RULES, key: str = "path") -> DataFrame:
        """Scans what is new in ``files`` (``key``, text) and returns the findings of every row.

        Returns ``key`` and ``found``, an array of (start, place, stop, kind) in
        the order of the text, then of ``rules``; it is empty where nothing
        was found.  A file may occur in many versions, a row each, and
        repeated rows stay.
        """
        files = files.select(F.col(key).alias("file"), "text")
        addressed = materialize(files.select("file", address(F.col("text")).alias("blob")), "addressed")
        due = materialize(self._due(addressed, rules), "due")
        texts = files.withColumn("blob", address(F.col("text")))
        same = F.col("d.file").eqNullSafe(F.col("t.file")) & (F.col("d.blob") == F.col("t.blob"))
        unseen = texts.alias("t").join(due.alias("d"), same).select("d.blob", "d.missing", F.coalesce("text", F.lit("")).alias("text"))
        named = {r.name: r for r in rules}

        def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    [{"rule": name, "start": a, "stop": b} for name in missing for a, b in named[name].spans(text)]
                    for missing, text in zip(batch["missing"], batch["text"])
                ]
                yield pd.DataFrame({"blob": batch["blob"], "rules": batch["missing"], "found": found})

        unseen.mapInPandas(scanned, LEDGER).dropDuplicates(["blob"]).write.mode("append").parquet(self.path)
        return self._joined(addressed, rules).withColumnRenamed("file", key)

    def _joined(self, addressed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """The findings of ``rules`` for every row of ``addressed``."""
        names = F.array(*[F.lit(r.name) for r in rules])
        one = self.rows().where(F.size("found") > 0).select("blob", F.explode("found").alias("one")).where(F.array_contains(names, F.col("one.rule")))
        place = F.array_position(names, F.col("one.rule")).cast("int").alias("place")
        span = F.struct("one.start", place, "one.stop", F.substring_index("one.rule", "/", 1).alias("kind"))
        texts = one.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("found"))
        texts = texts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1))))
        spread = addressed.withColumn("copy", F.pmod(F.xxhash64("file"), F.lit(_COPIES)).cast("int"))
        none = F.array().cast(texts.schema["found"].dataType)
        return spread.join(texts, ["blob", "copy"], "left").select("file", F.coalesce("found", none).alias("found"))
