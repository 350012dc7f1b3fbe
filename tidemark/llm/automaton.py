"""A sorted vocabulary as a minimal acyclic transducer.

Words share their beginnings and their endings, so the transducer stays far
smaller than the word list.  Every arc carries the number of words that come
before the words behind it; the sum along a word's path is the word's place in
the sorted vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_TARGET = (1 << 32) - 1


@dataclass
class Automaton:
    """Arcs sorted by ``state << 8 | byte``, with the state each leads to and the words it passes over."""

    arcs: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    ends: np.ndarray
    start: int

    def places(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Place in the vocabulary of each word ``data[start:stop]``, -1 for words that are not in it.

        All words advance together, one byte a step.
        """
        found = np.full(len(starts), -1, dtype=np.int64)
        word, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), self.start, dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        last = len(self.arcs) - 1
        while len(word) and last >= 0:
            arc = state << 8 | data[at]
            index = np.minimum(np.searchsorted(self.arcs, arc), last)
            on = np.flatnonzero(self.arcs[index] == arc)
            word, at, index = word[on], at[on] + 1, index[on]
            state, place = self.targets[index], place[on] + self.skipped[index]
            done = at == stops[word]
            over = done & self.ends[state]
            found[word[over]] = place[over]
            on = np.flatnonzero(~done)
            word, at, state, place = word[on], at[on], state[on], place[on]
        return found


def build(words: Iterable[bytes]) -> Automaton:
    """The transducer of distinct, non-empty words in byte order.

    The states of the last word's path stay open; once the next word leaves
    the path, the states behind the fork are final and equal ones are merged.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[tuple[bool, list[int]]] = [(False, [])]
    last = b""

    def closed(ends: bool, arcs: list[int]) -> int:
        key = (ends, *arcs)
        state = known.setdefault(key, len(known))
        if state == len(sizes):
            sizes.append(ends + sum(sizes[arc & _TARGET] for arc in arcs))
        return state

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            state = closed(*path.pop())
            path[-1][1].append(last[len(path) - 1] << 32 | state)

    for word in words:
        shared = 0
        while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
            shared += 1
        fold(shared)
        path += [(False, []) for _ in word[shared:]]
        path[-1] = (True, path[-1][1])
        last = word
    fold(0)
    start = closed(*path[0])
    arcs, targets, skipped = [], [], []
    for state, (ends, *out) in enumerate(known):
        before = int(ends)
        for arc in out:
            arcs.append(state << 8 | arc >> 32)
            targets.append(arc & _TARGET)
            skipped.append(before)
            before += sizes[arc & _TARGET]
    ends = np.array([key[0] for key in known], dtype=bool)
    return Automaton(*(np.array(a, dtype=np.int64) for a in (arcs, targets, skipped)), ends, start)
