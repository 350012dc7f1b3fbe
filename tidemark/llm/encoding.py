"""Byte-pair encoding and decoding with a public tokenizer file.

Reads the JSON file of a lower-casing byte-level BPE with word ends and gives
the ids that its own library gives.  A word is held as a list of part ids
with the merge rank of each adjacent pair beside it; the pair of lowest rank
is merged by deleting a boundary and refreshing the two ranks next to it,
until no pair has a rank.  Words recur, so each worker remembers those it has seen.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_RANK = 2**31 - 1
#: Longer words keep their ranks in a numpy array, where scans for the minimum are fast.
_SHORT = 200
#: Words a worker remembers before it starts afresh.
_REMEMBERED = 600_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


@lru_cache(maxsize=1)
def unassigned_letters() -> str:
    """Regex ranges of letters and digits newer than Python's own Unicode tables; tokenizers treat them as symbols."""
    points = (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, points)))
    ranges: list[list[int]] = []
    for point in (ord(c) for c in found if unicodedata.category(c) == "Cn"):
        if ranges and ranges[-1][1] == point - 1:
            ranges[-1][1] = point
        else:
            ranges.append([point, point])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges) or r"\U0010ffff"


class BytePairs:
    """Encoder and decoder for one tokenizer file, given as the text of its JSON."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        merges = [tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: token for token, i in [*ids.items(), *self.special.items()]}
        self.tokens = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self.marks = regex.compile("|".join(regex.escape(t) for t in self.special)) if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern, newer = split["pattern"]["Regex"], unassigned_letters()
        self.words = regex.compile(pattern)
        self.newer = regex.compile(f"[{newer}]")
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, f"[{kind}--[{newer}]]")
        self.strict = regex.compile(pattern, regex.V1)
        self.known: dict[str, bytes] = {}

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word."""
        raw = word.encode("utf-8", "replace")
        parts, rank = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]], self.ranks.get
        ranks = [rank(pair, _NO_RANK) for pair in zip(parts, parts[1:])]
        long = len(ranks) > _SHORT
        if long:
            ranks = np.array(ranks, dtype=np.int32)
        while len(ranks):
            low = int(ranks.min()) if long else min(ranks)
            if low == _NO_RANK:
                break
            at = int(ranks.argmin()) if long else ranks.index(low)
            parts[at : at + 2] = [self.merged[low]]
            if long:
                ranks[at:-1] = ranks[at + 1 :]
                ranks = ranks[:-1]
            else:
                del ranks[at]
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NO_RANK)
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NO_RANK)
        return parts

    def _stretch(self, text: str) -> bytes:
        """Ids of text without special tokens; words never cross a space, so what stands between spaces is looked up whole."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        between, known = text.replace("\n", " ").split(" "), self.known
        for chunk in set(between).difference(known):
            if chunk.isalpha():
                words = [chunk]
            elif chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
                words = [chunk[:-1], chunk[-1]]
            else:
                words = (self.strict if self.newer.search(chunk) else self.words).findall(chunk)
            for word in words:
                if word not in known:
                    known[word] = array("I", self.word_ids(word)).tobytes()
            known[chunk] = b"".join([known[w] for w in words])
        found = b"".join([known[c] for c in between])
        if len(known) > _REMEMBERED:
            known.clear()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; special tokens in it keep their own ids."""
        text, out, at = text or "", [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            out += [self._stretch(text[at : mark.start()]), array("I", [self.special[mark[0]]]).tobytes()]
            at = mark.end()
        return b"".join([*out, self._stretch(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones too, joined by spaces (the file names no decoder of its own)."""
        return " ".join([self.tokens[i] for i in array("I", ids)])


@lru_cache(maxsize=2)
def _pairs(source: str) -> BytePairs:
    return BytePairs(source)


def token_count(ids: Column) -> Column:
    """Number of ids in a binary column of encoded text."""
    return (F.octet_length(ids) / 4).cast("long")


class Encoding:
    """Spark columns for encoding and decoding with the tokenizer file at ``path``.

    The driver reads the file and ships its text, so executors need no copy.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.source = file.read()

    def encoded(self, text: Column) -> Column:
        """Binary column with the ids of ``text``, four little-endian bytes each; null counts as empty."""
        source = self.source

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series([_pairs(source).encode(t) for t in texts], dtype="object")

        return encode(text)

    def decoded(self, ids: Column) -> Column:
        """Text column with the decoded ids."""
        source = self.source

        @F.pandas_udf("string")
        def decode(rows: pd.Series) -> pd.Series:
            return pd.Series([_pairs(source).decode(r) for r in rows], dtype="object")

        return decode(ids)
