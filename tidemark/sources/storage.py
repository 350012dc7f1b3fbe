"""Folders of stored datasets: generations, versions and readiness.

A dataset lives under ``<root>/<name>/gen=NNNN``; a full refresh starts a new
generation.  Inside a generation, ``stream/`` is written by a streaming file
sink (readers follow its commit log).  What is written per micro-batch lies
under ``v=NNNNNNNNNNNN``, complete once its success marker is there.

File-system access goes through Hadoop's FileSystem API, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the entries directly under ``path`` starting with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 if it does not exist)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files directly under ``path``."""
    return [c for c in children(spark, path) if c.endswith(".parquet")]


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) if missing; streaming sources need an existing folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)
    return path


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file in one step: it is there with all of its text, or not at all."""
    fs, p = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)


def publish_folder(spark: SparkSession, written: str, path: str) -> None:
    """Give a completely written folder its final name, under which readers find it whole or not at all."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs(spark, written)[1], p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def one_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; streaming file sources need a folder or a glob."""
    return f"{path[:-1]}[{path[-1]}]"


def generation_name(n: int) -> str:
    return f"gen={n:04d}"


def generations(spark: SparkSession, base: str) -> list[int]:
    return [int(c.split("=")[1]) for c in children(spark, base, "gen=")]


def version_name(n: int) -> str:
    return f"v={n:012d}"


def complete_versions(spark: SparkSession, base: str, above: int = -1) -> list[int]:
    """Versions under ``base`` beyond ``above`` whose write finished."""
    versions = [v for v in (int(c.split("=")[1]) for c in children(spark, base, "v=")) if v > above]
    return [v for v in versions if exists(spark, f"{base}/{version_name(v)}/_SUCCESS")]


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The newest version under ``base`` (below ``before``, if given) whose write finished."""
    versions = (int(c.split("=")[1]) for c in reversed(children(spark, base, "v=")))
    finished = (v for v in versions if (before is None or v < before) and exists(spark, f"{base}/{version_name(v)}/_SUCCESS"))
    return next(finished, None)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame of ``schema`` when nothing is there."""
    if exists(spark, path) and (children(spark, path, "part-") or exists(spark, f"{path}/_spark_metadata")):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
