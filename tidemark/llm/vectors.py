"""Near-duplicate embeddings by learned binary codes and multi-index Hamming tables.

Iterative quantisation learns rotations under which the signs of a vector's
coordinates make a balanced binary code that keeps angles.  Codes are cut
into substrings, each the key of one hash table; vectors that meet in a table
and whose codes differ in few bits are compared by the cosine of the original
vectors.  How long the keys are and how many tables there are follow from the
number of vectors and the odds of missing a pair at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import pieces, runs, together
from tidemark.llm.words import mixed
from tidemark.sources.tables import materialize

#: Rotations are learned from at most this many vectors; all vectors are indexed.
SAMPLE = 10_000
#: The odds at most of missing a pair at the threshold.
MISSED = 1e-3
#: A piece of work compares at most about twice this many vectors.
BLOCK_ROWS = 1024


def quantised(vectors: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """A rotation under which the signs of ``vectors`` (rows of length 1) lie closest to the vectors themselves."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))
    for _ in range(rounds if len(vectors) else 0):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def units(raw: list[bytes]) -> np.ndarray:
    """Packed vectors of one dimension as rows of length 1."""
    rows = np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class HammingTables:
    """The tables for about ``rows`` vectors and pairs with a cosine of at least ``cosine``."""

    cosine: float
    rows: int
    samples: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.learned = {size: [quantised(v, i) for i in range(self.codes(size))] for size, v in self.samples.items()}
        self.samples = {}

    @cached_property
    def same_bit(self) -> float:
        """The odds that a code bit is the same for both vectors of a pair at the threshold."""
        return 1 - acos(self.cosine) / pi

    def key_bits(self, size: int) -> int:
        return min(size, 48, max(8, ceil(log2(max(self.rows, 2))) - 2))

    def tables(self, size: int) -> int:
        return ceil(log(MISSED) / log(1 - self.same_bit ** self.key_bits(size)))

    def codes(self, size: int) -> int:
        return ceil(self.tables(size) / (size // self.key_bits(size)))

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table keys of each vector, one column per table, and up to 64 bits of its first code."""
        size = vectors.shape[1]
        bits, count = self.key_bits(size), self.tables(size)
        rotations = self.learned.get(size) or [quantised(vectors[:0], i) for i in range(self.codes(size))]
        signs = [vectors @ r >= 0 for r in rotations]
        per_code = size // bits
        place = np.uint64(1) << np.arange(64, dtype=np.uint64)
        keys = np.empty((len(vectors), count), dtype=np.uint64)
        for t in range(count):
            part = signs[t // per_code][:, t % per_code * bits :][:, :bits]
            keys[:, t] = mixed((part * place[:bits]).sum(axis=1, dtype=np.uint64) + mixed(np.full(1, size * 4096 + t, np.uint64)))
        first = signs[0][:, :64]
        return keys.view(np.int64), (first * place[: first.shape[1]]).sum(axis=1, dtype=np.uint64)

    def most_different(self, size: int) -> int:
        """Bits in which the first codes of a pair at the threshold differ at most, four standard deviations allowed."""
        bits, differ = min(size, 64), 1 - self.same_bit
        return ceil(bits * differ + 4 * sqrt(bits * differ * (1 - differ)))


def _packed(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector as packed doubles, null where it can link with nothing."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for v in batch.pop("embedding"):
                v = np.array([] if v is None else v, dtype=np.float64)
                norm = np.linalg.norm(v) if len(v) and np.isfinite(v).all() else 0.0
                packed.append(v.tobytes() if 0 < norm < np.inf else None)
            yield batch.assign(vector=pd.Series(packed, index=batch.index, dtype="object"))

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    return rows.mapInPandas(pack, "vec_id long, label string, vector binary")


def _parts(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    part = np.full(len(near), -1)
    for start in range(len(near)):
        if part[start] < 0:
            reached = np.zeros(len(near), dtype=bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
            part[reached] = start
    return part


def near_vectors(embeddings: DataFrame, cosine: float) -> DataFrame:
    """Links vectors of equal label with a cosine of at least ``cosine``, computed in doubles.

    Returns a row per row of ``embeddings`` (vec_id, label, embedding):
    vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable over links) and kept (whether that is its own).  Rows
    with a null id or label, or a vector that is null, empty, zero or holds
    null or non-finite values, link with nothing, and vectors of different
    length neither.  Equal vectors take part once but all count as links.
    Other columns are ignored.
    """
    rows = materialize(_packed(embeddings), "vectors")
    usable = rows.where("vec_id is not null and label is not null and vector is not null")
    nodes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = materialize(nodes, "distinct-vectors")
    sample: dict[int, list[bytes]] = {}
    for (vector,) in nodes.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).collect():
        sample.setdefault(len(vector) // 8, []).append(bytes(vector))
    tables = HammingTables(cosine, nodes.count(), {size: units(v) for size, v in sample.items()})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].str.len()):
                keys, code = tables.keys(units(rows["vector"].tolist()))
                yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "keys": list(keys), "code": code.view(np.int64)})

    indexed = nodes.select("id", "label", "vector").mapInPandas(index, "id long, label string, keys array<long>, code long")
    met = indexed.select("id", "code", "label", F.explode("keys").alias("key"))
    met = met.select(F.xxhash64("key", "label").alias("group"), "key", "id", "code", F.lit(1).alias("one"))
    place = ["group", "left", "right"]

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        most = tables.most_different(64)
        for run in runs(batches, place):
            code = run["code"].view(np.uint64)
            near = np.bitwise_count(code[:, None] ^ code[None, :]) <= most
            hit = near.sum(axis=1) > 1
            if hit.any():
                found.append(pd.DataFrame({c: run[c][hit] for c in [*place, "key", "block", "id"]}))
            if len(found) > 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    kinds = "group long, left int, right int, key long, block int, id long"
    suspects = together(pieces(met, "one", BLOCK_ROWS, BLOCK_ROWS), place).select(*place, "key", "block", "id", "code")
    suspects = suspects.mapInPandas(suspect, kinds)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for run in runs(batches, place):
            vectors = run["vector"]
            for size in {len(v) for v in vectors}:
                at = np.flatnonzero([len(v) == size for v in vectors])
                unit, label, block = units([vectors[i] for i in at]), run["label"][at], run["block"][at]
                near = (unit @ unit.T >= cosine) & (label[:, None] == label[None, :])
                np.fill_diagonal(near, False)
                if run["left"][0] != run["right"][0]:
                    near &= block[:, None] != block[None, :]
                if not near.any():
                    continue
                keys, _ = tables.keys(unit)
                a, b = np.nonzero(near)
                links = np.zeros(len(at), dtype=np.int64)
                for c in range(0, len(a), 50_000):
                    x, y = a[c : c + 50_000], b[c : c + 50_000]
                    first = keys[x, (keys[x] == keys[y]).argmax(axis=1)] == run["key"][0]
                    links += np.bincount(x[first], run["copies"][at][y[first]], len(at)).astype(np.int64)
                ids = run["id"][at]
                found.append(pd.DataFrame({"id": ids, "links": links, "with": ids[_parts(near)]}))
            if len(found) > 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    members = together(suspects.join(nodes, "id"), place)
    members = members.select(*place, "key", "block", "id", "label", "vector", "copies")
    linked = materialize(members.mapInPandas(compare, "id long, links long, with long"), "vector-links")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(linked.select(F.col("id").alias("a"), F.col("with").alias("b")))
    named = nodes.join(counts, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    result = rows.join(named, ["label", "vector"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    links = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    result = result.select("vec_id", F.coalesce(links, F.lit(0)).alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
