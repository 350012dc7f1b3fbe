"""Aligning the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE, the other a sentence-piece model.  Where
tokens of both end at the same byte, the text is cut into groups that hold the
same bytes in both.  Neither tokenizer merges across the start of white space,
so a text is aligned chunk by chunk; chunks recur, and each worker remembers
those it has seen.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.encoding import byte_letters

#: White space and the text behind it. Only a space or a line feed begins a chunk: pieces may hold other white space.
_CHUNK = re.compile(r"\s+\S*(?:[^\S \n]\s*\S*)*")
#: New chunks after which a worker forgets those that it has not met since it last forgot some.
_REMEMBERED = 120_000
#: How byte-level tokenizers split a text before they merge.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of result that a worker gathers before it hands them over.
_GATHERED = 4_000_000


def common_ends(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Indices of the values that two rising lists share.

    The shorter list drives: each of its values is sought in the other one from
    the last position on, in steps that double and then by bisection.
    """
    if len(left) > len(right):
        return [(i, j) for j, i in common_ends(right, left)]
    shared, low, size = [], 0, len(right)
    for i, end in enumerate(left):
        step = 1
        while low + step < size and right[low + step] < end:
            step *= 2
        low = bisect_left(right, end, low + step // 2, min(low + step, size))
        if low == size:
            break
        if right[low] == end:
            shared.append((i, low))
    return shared


class Aligner:
    """Tokenizes texts by both tokenizers, given as the contents of their files, and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ids = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if set(token) <= byte.keys()}
        self.left = tiktoken.Encoding("left", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.right = SentencePieceProcessor(model_proto=pieces)
        by_id = {i: token for token, i in ranks.items()}
        self.left_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.right_bytes = [self._piece_bytes(i) for i in range(self.right.vocab_size())]
        self.names = [str(i) for i in range(max(len(self.left_bytes), len(self.right_bytes)))]
        self.space = self.right.piece_to_id("▁")
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}
        self.before = self.known

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()

    def _learn(self, chunks: list[str]) -> None:
        """Remembers what ``chunks`` add to a text: ids by either tokenizer, groups, and the linked pairs; nothing if bytes differ.

        The sentence-piece model puts a space before every text.  It stands for
        the chunk's own first space, or is dropped.
        """
        spaced = [c[0] == " " for c in chunks]
        rights = self.right.encode([c[1:] if own else c for c, own in zip(chunks, spaced)], num_threads=1)
        names = self.names
        for chunk, own, right in zip(chunks, spaced, rights):
            left, right = self.left.encode_ordinary(chunk), (right or [self.space]) if own else right[1:]
            left_parts, right_parts = [self.left_bytes[i] for i in left], [self.right_bytes[i] for i in right]
            if not b"".join(left_parts) == b"".join(right_parts) == chunk.encode():
                self.known[chunk] = None
                continue
            groups, pairs, i, j = [], [], 0, 0
            for a, b in common_ends(list(accumulate(map(len, left_parts))), list(accumulate(map(len, right_parts)))):
                groups.append(f"{','.join([names[t] for t in left[i : a + 1]])}|{','.join([names[t] for t in right[j : b + 1]])}")
                pairs.append(left[a] << 32 | right[b])
                i, j = a + 1, b + 1
            self.known[chunk] = len(left), len(right), len(pairs), ";".join(groups), array("q", pairs).tobytes()

    def aligned(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """Number of left ids, right ids and groups, the groups, and for each group the pair of ids that ends it."""
        if len(self.known) > _REMEMBERED:
            self.before, self.known = self.known, {}
        chunks = _CHUNK.findall(f" {text}") if text else []
        missing = set(chunks).difference(self.known)
        new = missing.difference(self.before)
        self.known.update({c: self.before[c] for c in missing - new})
        if new:
            self._learn(list(new))
        parts = [self.known[c] for c in chunks]
        if not parts or None in parts:
            return 0, 0, 0, "", b""
        left, right, groups, listed, pairs = zip(*parts)
        return sum(left), sum(right), sum(groups), ";".join(listed), b"".join(pairs)


class TokenAlignment:
    """Alignment of the byte-level BPE in the tokenizer file ``left`` with the sentence-piece model ``right``.

    Both encode a space and the text, without special tokens, whose names in a
    text are plain text.  A null or empty text, or one whose bytes a tokenizer
    does not give back, has no tokens.  The files are read where the job
    starts and shipped to the executors.
    """

    def __init__(self, left: str, right: str) -> None:
        with open(left, encoding="utf-8") as file:
            self.left = file.read()
        with open(right, "rb") as file:
            self.right = file.read()

    def aligned(self, docs: DataFrame) -> DataFrame:
        """One row per document (doc_id, text): doc_id, n_left, n_right, n_groups, groups and links.

        ``groups`` lists the ids of each group by both tokenizers, as in
        ``12,7|5;9|8,31``.  The last two ids of each group end together;
        ``links`` holds these pairs, eight bytes each.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.left, self.right))

        def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            aligner, rows, held = Aligner(*shared.value), [], 0
            columns = ["doc_id", "n_left", "n_right", "n_groups", "groups", "links"]
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    rows.append((doc_id, *aligner.aligned(text)))
                    held += len(rows[-1][-2])
                    if held > _GATHERED:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

        return docs.select("doc_id", "text").mapInPandas(
            align, "doc_id long, n_left long, n_right long, n_groups long, groups string, links binary"
        )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how often two ids end together in all documents, and whether the right id has no more frequent partner."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["links"]), dtype=np.int64), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})

    pairs = aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.expr("pair & 4294967295")))
    return pairs.select("pair", "n", (F.col("n") == most).alias("best"))


def with_counts(aligned: DataFrame) -> DataFrame:
    """Stored rows of ``TokenAlignment.aligned`` with ``n_best`` and ``count_sum`` in place of their links.

    ``n_best`` is the number of links whose left id is the right id's most
    frequent partner in all documents, ``count_sum`` adds up how often
    each link's pair is linked there.  Of two linked ids one is always the end
    of the other's bytes, so the vocabularies bound the number of pairs, however
    many texts there are; every worker holds the counts of all.
    """
    counted = pair_counts(aligned).orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast({c: counted[c].to_numpy() for c in counted})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for batch in batches:
            links = batch.pop("links")
            place = np.searchsorted(table["pair"], np.frombuffer(b"".join(links), dtype=np.int64))
            borders = np.cumsum([0, *(len(pairs) // 8 for pairs in links)])
            for name, values in (("n_best", table["best"]), ("count_sum", table["n"])):
                sums = np.cumsum(np.r_[0, values[place].astype(np.int64)])
                batch[name] = sums[borders[1:]] - sums[borders[:-1]]
            yield batch

    kept = aligned.drop("links")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.select(*kept.columns, "links").mapInPandas(add, schema)
