"""Hashed words of whole text batches, as numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; the letters A-Z count as a-z.
All texts of a batch are handled in one pass over their UTF-8 bytes, so no
Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are handled in groups of about this many UTF-8 bytes, which bounds a task's memory.
GROUP_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.random.default_rng(7).integers(1, 2**63, size=256, dtype=np.uint64)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def byte_groups(texts: list[str | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """``(first index, UTF-8 texts)`` of consecutive groups of about ``limit`` bytes; null counts as empty."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if group and held + len(raw) > limit:
            yield first, group
            first, group, held = i, [], 0
        group.append(raw)
        held += len(raw)
    if group:
        yield first, group


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more entry than texts)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_starts)
