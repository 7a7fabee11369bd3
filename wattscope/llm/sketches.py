"""Word-shingle sets and fast similarity sketches of many texts at once.

A sketch has a fixed number of coordinates; two sets agree in any one of them with a probability
equal to their Jaccard similarity. Elements are thrown into the coordinates in rounds, each round
with new hashes: a coordinate keeps the smallest value of the first round that reaches it. After
``ROUNDS`` rounds, a coordinate that is still empty takes the smallest hash of the whole set, so
that every coordinate is filled. Large sets fill all coordinates in the first rounds and so cost a
few hashes per element, whatever the number of coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattscope.llm.texts import SPACED, Slice, WordRule, mix, seeded, word_grams, words_of

ROUNDS = 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROW_SHIFT = np.uint64(52)
#: A slice may hold this many rows, as a row's number shares 64 bits with an element's hash.
MAX_ROWS = 1 << 12


@dataclass
class Sets:
    """Sets of 52-bit hashes; row i has the ascending elements rows[i] to rows[i + 1].

    ``counts`` says how often each element occurs in its text, where that is known.
    """

    elements: np.ndarray
    rows: np.ndarray
    counts: np.ndarray | None = None

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.rows)


def shingle_sets(part: Slice, size: int, rule: WordRule = SPACED) -> Sets:
    """Distinct runs of ``size`` words of each text; a shorter text is one run, one without words none."""
    words = words_of(part, rule)
    counts = words.counts
    n_rows = len(counts)
    row = np.repeat(np.arange(n_rows, dtype=np.uint64), counts)
    left = np.repeat(words.rows[1:], counts) - np.arange(len(row))
    full = np.flatnonzero(left >= size)
    found = [(row[full], word_grams(words.hashes, size)[full])]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append((short.astype(np.uint64), word_grams(words.hashes, n)[words.rows[short]]))
    keys = np.concatenate([(r << _ROW_SHIFT) | (h >> np.uint64(12)) for r, h in found])
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    rows = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.uint64) << _ROW_SHIFT)
    if n_rows == MAX_ROWS:
        rows[-1] = len(keys)
    return Sets(keys & np.uint64((1 << 52) - 1), rows, counts)


def set_keys(sets: Sets, seed: int) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(sets.elements + seeded(1, seed)[0]), dtype=np.uint64)]
    return mix(sums[sets.rows[1:]] - sums[sets.rows[:-1]] + sets.sizes.astype(np.uint64))


def similarity_sketches(sets: Sets, width: int) -> np.ndarray:
    """One row of ``width`` coordinates per set; those of an empty set stay at the largest value."""
    sizes = sets.sizes
    out = np.full((len(sizes), width), _EMPTY)
    flat = out.reshape(-1)
    seeds = seeded(ROUNDS + width, 3)
    row = np.repeat(np.arange(len(sizes)), sizes)
    elements = sets.elements
    for i in range(ROUNDS):
        if i:
            open_rows = (out == _EMPTY).any(axis=1)
            keep = open_rows[row]
            row, elements = row[keep], elements[keep]
        if not len(row):
            return out
        hashes = mix(elements ^ seeds[i])
        place = ((hashes >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
        values = (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(5)) | (np.uint64(i) << np.uint64(59))
        np.minimum.at(flat, row * width + place, values)
    doc, place = np.nonzero((out == _EMPTY) & (sizes > 0)[:, None])
    if len(doc):
        cost = np.cumsum(sizes[doc])
        for a, b in _chunks(cost, 1 << 20):
            size = sizes[doc[a:b]]
            starts = np.cumsum(size) - size
            at = np.arange(int(size.sum())) + np.repeat(sets.rows[doc[a:b]] - starts, size)
            hashes = mix(sets.elements[at] ^ np.repeat(seeds[ROUNDS + place[a:b]], size))
            out[doc[a:b], place[a:b]] = np.minimum.reduceat(hashes, starts) | (np.uint64(ROUNDS) << np.uint64(59))
    return out


def _chunks(cost: np.ndarray, most: int):
    """Cut a list with running costs into pieces of about ``most``, one item at least."""
    a = 0
    while a < len(cost):
        before = cost[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(cost, before + most, "right")))
        yield a, b
        a = b


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of neighbouring coordinates."""
    n, width = sketches.shape
    depth = width // bands
    keys = np.zeros((n, bands), np.uint64)
    for j, step in enumerate(seeded(depth, 5) | np.uint64(1)):
        keys += mix(sketches[:, j::depth]) * step
    return mix(keys + seeded(bands, 6))
