"""Splitting whole texts into a tokenizer's pretokens, and looking their token ids up, by array operations.

Byte-pair encoding never merges across pretokens, so a text's ids are its pretokens' ids in a row.
Pretokens repeat heavily: a task keeps the ids of those it has met in a fixed-size table and has
only new ones encoded. Its memory doesn't grow with the data.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from wattscope.llm.texts import run_hashes, seeded

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
_APOSTROPHE = ord("'")
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x32400):
        kind = unicodedata.category(chr(code))[0]
        table[code] = LETTER if kind == "L" else NUMBER if kind == "N" else OTHER
    table[_WHITE] = SPACE
    return table


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in a row, and where each text begins and the last ends."""
    edges = np.r_[0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))]
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), edges


def _contractions(points: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Lengths of 's 't 'm 'd 're 've 'll at the positions where a pretoken may begin with an apostrophe."""
    at = np.flatnonzero(free & (points == _APOSTROPHE))
    size = np.zeros(len(at), np.int64)
    padded = np.r_[points, 0, 0]
    one, two = padded[at + 1], padded[at + 2]
    size[np.isin(one, [ord(c) for c in "stmd"])] = 2
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b))] = 3
    return np.stack([at[size > 0], size[size > 0]])


def spaced_pretokens(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of pretokens if a word keeps the space before it and white space is kept.

    The rule of byte-level tokenizers: contractions; an optional space with letters, numbers or
    other characters; white space without the last character if something follows; white space.
    ``edges`` are the positions where a new text begins.
    """
    kind = character_classes()[points]
    n = len(points)
    fresh = np.zeros(n, bool)
    fresh[edges[edges < n]] = True
    changed = np.ones(n, bool)
    changed[1:] = kind[1:] != kind[:-1]
    start = changed | fresh
    after_white = np.zeros(n, bool)
    after_white[1:] = (kind[:-1] == SPACE) & (kind[1:] != SPACE)
    after_white &= ~fresh
    words = np.flatnonzero(after_white)
    start[words - 1] = True  # the last white character before a word stands alone or joins it
    start[words[points[words - 1] == 0x20]] = False
    cuts = _cut_contractions(points, start, fresh)
    return cuts, np.r_[cuts[1:], n] if n else cuts


def _cut_contractions(points: np.ndarray, start: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    at, size = _contractions(points, start)
    n = len(points)
    for a, k in zip(at.tolist(), size.tolist(), strict=True):
        if fresh[a + 1 : a + k].any():
            continue
        start[a + 1 : a + k] = False
        if a + k < n:
            follows = points[a + k]
            if character_classes()[follows] != SPACE or start[a + k]:
                start[a + k] = True
    return np.flatnonzero(start)


def bare_pretokens(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of pretokens if white space only separates and every number character stands alone."""
    kind = character_classes()[points]
    n = len(points)
    fresh = np.zeros(n, bool)
    fresh[edges[edges < n]] = True
    start = np.ones(n, bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    cuts = _cut_contractions(points, start | fresh, fresh)
    ends = np.r_[cuts[1:], n]
    words = kind[cuts] != SPACE if n else np.zeros(0, bool)
    return cuts[words], ends[words]


class TokenCache:
    """Token ids by pretoken, for arrays of pretokens, in a fixed number of slots.

    A slot keeps its first pretoken, so that rare ones, which come later, don't push out the
    frequent ones; without a slot, a pretoken is encoded again each time. When the space for ids
    is used up, the table starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], slots: int = 1 << 20, arena: int = 1 << 22):
        self.encode = encode
        self.slots, self.arena = slots, arena
        self.values = seeded(0x10000, 29)
        self.clear()

    def clear(self) -> None:
        self.key = np.zeros(self.slots, np.uint64)
        self.at = np.zeros(self.slots, np.int64)
        self.size = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(self.arena, np.uint32)
        self.used = 0

    def lookup(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pretokens' ids in a row, and the number of ids of each pretoken."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        values = self.values[points & np.uint32(0xFFFF)]
        if (points >> np.uint32(16)).any():
            values = values + (points >> np.uint32(16)).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        if len(gaps) or starts[0] > 0 or ends[-1] < len(points):
            inside = np.zeros(len(points) + 1, np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            values = np.where(np.cumsum(inside[:-1], dtype=np.int8) > 0, values, np.uint64(0))
        keys = run_hashes(values, starts) | np.uint64(1)
        slot = (keys >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        missing = np.flatnonzero(self.key[slot] != keys)
        at, size = self.at[slot], self.size[slot].astype(np.int64)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            rows = missing[first]
            texts = [points[a:b].tobytes().decode("utf-32-le", "surrogatepass") for a, b in zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)]
            flat, sizes = self.encode(texts)
            if self.used + len(flat) > len(self.ids):
                keep_ids = np.concatenate([self._gather(at, np.where(self.key[slot] == keys, size, 0)), flat])
                return self._restart(keys, keep_ids, size, missing, back, sizes)
            place = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used : self.used + len(flat)] = flat
            self.used += len(flat)
            at[missing], size[missing] = place[back], sizes[back]
            free = self.key[slot[rows]] == 0
            target = slot[rows[free]]
            self.key[target], self.at[target], self.size[target] = new[free], place[free], sizes[free]
        return self._gather(at, size), size

    def _gather(self, at: np.ndarray, size: np.ndarray, source: np.ndarray | None = None) -> np.ndarray:
        total = int(size.sum())
        shift = at - (np.cumsum(size) - size)
        return (self.ids if source is None else source)[np.repeat(shift, size) + np.arange(total)]

    def _restart(self, keys, pool, size, missing, back, sizes) -> tuple[np.ndarray, np.ndarray]:
        """The arena is full: answer from what is at hand, then begin with an empty table."""
        known = size.copy()
        known[missing] = 0
        at = np.cumsum(known) - known
        place = int(known.sum()) + np.cumsum(sizes) - sizes
        size = size.copy()
        at[missing], size[missing] = place[back], sizes[back]
        out = self._gather(at, size, pool)
        self.clear()
        return out, size
