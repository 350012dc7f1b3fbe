"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  MinHash bands bring documents
together that are probably alike.  An odd sketch then tells how alike a pair
is: it folds a document's one-permutation MinHash samples into a bitmap of
parities, so the bits in which two bitmaps differ estimate how many samples
differ, most precisely for high similarities.  Pairs that the sketches do not
rule out are compared on their full sets.  Documents with equal sets take
part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import pieces, runs, together
from tidemark.llm.words import byte_groups, hashed_words, mixed
from tidemark.sources.tables import materialize

#: MinHash values per band, and the odds at most of missing a pair at the threshold.
BAND_VALUES, MISSED = 6, 1e-4
#: One-permutation MinHash bins and sketch bits, both as powers of 2.
BIN_BITS, SKETCH_BITS = 9, 10
#: A piece of work compares at most about twice this many documents or shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 2_000_000


def _filled(n: np.ndarray) -> np.ndarray:
    """Expected number of MinHash bins that ``n`` shingles fill."""
    bins = 2.0**BIN_BITS
    return bins * (1 - (1 - 1 / bins) ** n)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


@dataclass(frozen=True)
class NearCopies:
    """Documents are alike when their sets of ``words``-word shingles have a Jaccard similarity of ``percent``/100 or more."""

    words: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        return ceil(log(MISSED) / log(1 - (self.percent / 100) ** BAND_VALUES))

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Sorted hashes of each text's distinct shingles; fewer words than a shingle count as one shingle."""
        hashes, starts = hashed_words(texts)
        last = max(len(hashes) - self.words + 1, 0)
        running = hashes[:last]
        for i in range(1, self.words):
            running = mixed(running) + hashes[i : last + i]
        sets = []
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= self.words:
                sets.append(np.unique(running[a : b - self.words + 1]))
            else:
                short = np.full(min(b - a, 1), b - a, dtype=np.uint64)
                for i in range(a, b):
                    short = mixed(short) + hashes[i : i + 1]
                sets.append(short)
        return sets

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Odd sketch of each set, one row of 64-bit words per set."""
        bits = 1 << SKETCH_BITS
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        bin_ = (flat >> np.uint64(64 - BIN_BITS)).astype(np.int64) + (row << BIN_BITS)
        sample = np.r_[True, bin_[1:] != bin_[:-1]][: len(flat)]
        bit = (mixed(flat[sample]) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        odd = np.bincount((row[sample] << SKETCH_BITS) + bit, minlength=len(sets) * bits) & 1
        return np.packbits(odd.astype(np.uint8).reshape(len(sets), bits), axis=1).view(np.uint64)

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Band keys of each non-empty set, one row per set."""
        flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
        draws = np.random.default_rng(11).integers(1, 2**63, size=(self.bands, BAND_VALUES, 2), dtype=np.uint64)
        keys = np.empty((len(sets), self.bands), dtype=np.uint64)
        for band in range(self.bands):
            key = np.full(len(sets), band, dtype=np.uint64)
            for shift, factor in draws[band]:
                key = mixed(key + np.minimum.reduceat((flat ^ shift) * (factor | np.uint64(1)), starts))
            keys[:, band] = key
        return keys.view(np.int64)

    def may_be_alike(self, n: np.ndarray, sketch: np.ndarray, m: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs of sets (sizes ``n`` x ``m``, with sketches) sizes and sketches do not rule out, as a matrix.

        The estimate gets a margin of five standard deviations.
        """
        n, m = n[:, None].astype(float), m[None, :].astype(float)
        alike = self.percent / 100
        union = _filled((n + m) / (1 + alike))
        differ = _filled(n) + _filled(m) - 2 * alike * union + 10 * np.sqrt(union * alike * (1 - alike)) + 4
        bits = 1 << SKETCH_BITS
        most = bits / 2 * (1 - np.exp(-2 * differ / bits)) + 8
        fits = 100 * np.minimum(n, m) >= self.percent * np.maximum(n, m)
        if sketch.size:
            for i in range(len(sketch)):
                fits[i] &= np.bitwise_count(sketch[i] ^ other).sum(axis=1) <= most[i]
        return fits

    def signatures(self, docs: DataFrame) -> DataFrame:
        """Per document: number of shingles, a 128-bit hash of the set, band keys and odd sketch."""

        def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, texts in byte_groups(batch["text"].tolist()):
                    sets = self.shingle_sets(texts)
                    known = [s for s in sets if len(s)]
                    size = np.array([len(s) for s in sets])
                    rows = pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(), "n_shingles": size})
                    rows["set_a"], rows["set_b"], rows["bands"], rows["sketch"] = 0, 0, None, None
                    if known:
                        at = np.flatnonzero(size)
                        flat, starts = np.concatenate(known), np.cumsum([0] + [len(s) for s in known[:-1]])
                        for column, shift in (("set_a", 1), ("set_b", 2)):
                            sums = np.zeros(len(sets), dtype=np.uint64)
                            sums[at] = np.add.reduceat(mixed(flat ^ np.uint64(shift)), starts)
                            rows[column] = sums.view(np.int64)
                        for column, values in (
                            ("bands", list(self.band_keys(known))),
                            ("sketch", [s.tobytes() for s in self.sketches(known)]),
                        ):
                            held = np.full(len(sets), None, dtype=object)
                            held[at] = pd.Series(values, dtype=object).to_numpy()
                            rows[column] = held
                    yield rows

        kind = "n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
        return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sign, f"doc_id long, {kind}")

    def _suspects(self, nodes: DataFrame) -> DataFrame:
        """Pieces (group, left, right) and the ``id`` of documents in them that sketches find similar to another one there.

        A pair that shares several bands is looked at in the first only.
        """
        buckets = nodes.select("id", "n_shingles", F.explode("bands").alias("group"))
        members = together(
            pieces(buckets, "n_shingles", BLOCK_ROWS, BLOCK_SHINGLES).join(nodes.select("id", "bands", "sketch"), "id"),
            ["group", "left", "right"],
        )

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = []
            for run in runs(batches, ["group", "left", "right"]):
                same = run["left"][0] == run["right"][0]
                side = np.zeros(len(run["id"]), dtype=bool) if same else run["block"] == run["right"][0]
                a, b = np.flatnonzero(~side), np.flatnonzero(~side if same else side)
                if not len(a) or not len(b) or same and len(a) < 2:
                    continue
                sketch = np.frombuffer(b"".join(run["sketch"]), dtype=np.uint64).reshape(len(side), -1)
                n, keys = run["n_shingles"], np.stack(run["bands"])
                alike = self.may_be_alike(n[a], sketch[a], n[b], sketch[b])
                if same:
                    alike = np.triu(alike, 1)
                x, y = np.nonzero(alike)
                first = np.zeros(len(x), dtype=bool)
                for c in range(0, len(x), 50_000):
                    shared = keys[a[x[c : c + 50_000]]] == keys[b[y[c : c + 50_000]]]
                    own = keys[a[x[c : c + 50_000]], shared.argmax(axis=1)] == run["group"][0]
                    first[c : c + 50_000] = own
                hit = np.unique(np.r_[a[x[first]], b[y[first]]])
                if len(hit):
                    found.append(pd.DataFrame({c: run[c][hit] for c in ("group", "left", "right", "block", "id")}))
                if len(found) > 1000:
                    yield pd.concat(found)
                    found = []
            if found:
                yield pd.concat(found)

        columns = members.select("group", "left", "right", "block", "id", "n_shingles", "bands", "sketch")
        return columns.mapInPandas(find, "group long, left int, right int, block int, id long")

    def _confirmed(self, suspects: DataFrame, texts: DataFrame) -> DataFrame:
        """Links (a, b) that join all documents of a piece whose full sets are alike, directly or through others."""
        needed = texts.join(suspects.select("id").distinct(), "id", "left_semi")

        def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, group in byte_groups(batch["text"].tolist()):
                    ids = batch["id"].iloc[first : first + len(group)].to_numpy()
                    yield pd.DataFrame({"id": ids, "shingles": [s.tobytes() for s in self.shingle_sets(group)]})

        sets = needed.mapInPandas(full, "id long, shingles binary")
        members = together(suspects.join(sets, "id"), ["group", "left", "right"])

        def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            links: list[tuple[int, int]] = []
            for run in runs(batches, ["group", "left", "right"]):
                links += self.links(run["id"], [np.frombuffer(s, dtype=np.uint64) for s in run["shingles"]])
                if len(links) > 10_000:
                    yield pd.DataFrame(links, columns=["a", "b"])
                    links = []
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

        return members.select("group", "left", "right", "id", "shingles").mapInPandas(confirm, "a long, b long")

    def links(self, ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
        """Links that connect all alike sets; pairs already connected are not compared again."""
        size, sketch = np.array([len(s) for s in sets]), self.sketches(sets)
        part, links = np.arange(len(sets)), []
        for i in range(1, len(sets)):
            near = np.flatnonzero(self.may_be_alike(size[i : i + 1], sketch[i : i + 1], size[:i], sketch[:i])[0])
            near = near[np.argsort(np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1), kind="stable")]
            while len(near):
                j, near = near[0], near[1:]
                shared = overlap(sets[i], sets[j])
                if 100 * shared >= self.percent * (size[i] + size[j] - shared):
                    links.append((int(ids[i]), int(ids[j])))
                    part[part == part[j]] = part[i]
                    near = near[part[near] != part[i]]
        return links

    def classes(self, docs: DataFrame) -> DataFrame:
        """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

        component_id is the smallest doc_id reachable over alike documents,
        kept says that it is the document's own.  Texts without words (null or
        empty too) are alike with nothing, and so are rows without a doc_id,
        which are all kept.  A row repeated with its doc_id and text changes
        nothing; of different texts under one doc_id, the links of any may
        count for all.  Other columns are ignored.
        """
        signed = materialize(self.signatures(docs), "signatures")
        known = signed.where("n_shingles > 0 and doc_id is not null")
        equal = materialize(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), "equal-sets")
        nodes = known.withColumnRenamed("doc_id", "id").join(equal, ["set_a", "set_b", "id"], "left_semi")
        nodes = nodes.dropDuplicates(["set_a", "set_b"])
        suspects = materialize(self._suspects(nodes), "suspects")
        links = self._confirmed(suspects, docs.select(F.col("doc_id").cast("long").alias("id"), "text"))
        reached = components(links)
        named = equal.join(reached, equal["id"] == reached["node"], "left")
        named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
        rows = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def without_near_copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` with one document of each class, the one with the smallest doc_id, all columns unchanged."""
        dropped = self.classes(docs).where("not kept").select(F.col("doc_id").alias("_id"))
        return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
