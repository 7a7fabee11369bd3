"""Whole texts as flat NumPy arrays: words, word hashes and word n-grams of many rows at once.

Tasks see Arrow batches. A batch's text column is walked in slices of about 256 KB (one row
at least, so a longer text is a slice of its own), and every step below is one array operation
per slice, whatever the number of rows in it. NULL counts as an empty text throughout.

Hashes are 64-bit and the same in every process, so they can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeded(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


class _Powers:
    """Powers of an odd base modulo 2**64, extended to the longest array seen."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            out = np.full(max(n, 2 * len(self.values)), self.base, np.uint64)
            out[0] = 1
            self.values = np.multiply.accumulate(out)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of values; a run lasts to the next start, zeros in it don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(values * _UP.upto(len(values)), starts)
    return mix(sums * _DOWN.upto(len(values))[starts])


@dataclass(frozen=True)
class WordRule:
    """Which UTF-8 bytes make up words. A-Z are folded to a-z before hashing."""

    inside: np.ndarray
    values: np.ndarray

    @staticmethod
    def without(separators: bytes) -> WordRule:
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        folded = np.arange(256)
        folded[65:91] += 32
        return WordRule(inside, np.where(inside, seeded(256, 11)[folded], np.uint64(0)))


#: Words between white space: space and the control characters tab to carriage return.
SPACED = WordRule.without(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of ASCII letters and digits and any character beyond ASCII.
ALPHANUMERIC = WordRule.without(
    bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha()))
)


@dataclass
class Slice:
    """Rows lo to hi of a batch: their UTF-8 bytes, and where each row's text begins."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes and ``most_rows`` rows at most, whole rows each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1
        hi = min(len(column), max(hi, lo + 1), lo + most_rows)
        yield Slice(lo, hi, buffer[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    pa.default_memory_pool().release_unused()  # workers live on, and would keep each batch's space


@dataclass
class Words:
    """Words of a slice: byte range and hash of each; row i has words rows[i] to rows[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def words_of(part: Slice, rule: WordRule) -> Words:
    """Find and hash all words of a slice."""
    inside = rule.inside[part.data]
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(part.offsets), np.int64))
    edges = part.offsets[(part.offsets > 0) & (part.offsets < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    hashes = run_hashes(rule.values[part.data], starts)
    rows = np.searchsorted(starts, part.offsets)
    return Words(starts, np.flatnonzero(last) + 1, hashes, rows)


def left_in_row(rows: np.ndarray) -> np.ndarray:
    """For each word, how many words its row has from it on, itself included."""
    return np.repeat(rows[1:], np.diff(rows)) - np.arange(rows[-1])


_STEPS = seeded(64, 7) | np.uint64(1)


def word_grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; positions too near the end are left out."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    steps = _STEPS if k <= len(_STEPS) else seeded(k, 7) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total += hashes[j : j + n] * steps[j]
    return mix(total + np.uint64(k))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
