"""Byte-pair encoding and decoding of whole texts as streaming transducers.

Whether a merge happens at some place can depend on what follows, but only on a bounded stretch of
it: the merge list's *lookahead*. So an encoder reads a word piece by piece, merges what it has, and
emits every token with at least that much text behind it; the rest waits for more. Memory stays
constant however long a word is. The decoder turns ids into bytes and bytes into text one step at a
time, holding back an unfinished character.

Merges never cross the borders of a pretoken (roughly, a word), so each task encodes a pretoken once
and keeps its ids in a table of fixed size.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from wattscope.llm.pretokens import TokenCache, bare_pretokens, code_points, spaced_pretokens

_SHORT = 48
_NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


def merge_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols behind a place can decide whether two tokens merge there.

    A merge of (left, right) fails if the end of ``right`` has merged with what follows before.
    That earlier merge depends on what follows in the same way, so the stretches add up along
    chains of ever earlier merges; the longest chain is the bound.
    """
    last_part: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        behind, end = 0, right
        while end is not None:
            behind = max(behind, reach.get(end, 0))
            end = last_part.get(end)
        size = len(right.removesuffix(suffix)) + behind
        last_part.setdefault(left + right, right)
        reach[left] = max(reach.get(left, 0), size)
        longest = max(longest, size)
    return longest


class _MergeTable:
    """The merge list as arrays, to look up many pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([a << 20 | b for a, b in merges], np.int64)
        bits = max(10, int(len(keys)).bit_length() + 4)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.key = np.full(1 << bits, -1)
        self.rank = np.full(1 << bits, _NEVER)
        self.token = np.zeros(1 << bits, np.int64)
        self.steps = 1
        left, place = np.arange(len(keys)), self._place(keys)
        values = np.array(list(merges.values()), np.int64).reshape(-1, 2)
        while len(left):  # every key moves on until it finds a free place
            free = self.key[place] < 0
            _, first = np.unique(np.where(free, place, -1 - np.arange(len(place))), return_index=True)
            taken = first[free[first]]
            self.key[place[taken]] = keys[left[taken]]
            self.rank[place[taken]], self.token[place[taken]] = values[left[taken]].T
            rest = np.ones(len(left), bool)
            rest[taken] = False
            left, place = left[rest], (place[rest] + 1) & self.mask
            self.steps += len(left) > 0

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and token of each pair; a pair that never merges has the rank _NEVER."""
        keys = left << 20 | right
        place = self._place(keys)
        for _ in range(self.steps - 1):
            off = np.flatnonzero((self.key[place] != keys) & (self.key[place] >= 0))
            if not len(off):
                break
            place[off] = (place[off] + 1) & self.mask
        return np.where(self.key[place] == keys, self.rank[place], _NEVER), self.token[place]


class BytePairs:
    """A vocabulary with its merge list, as the tokenizers library stores them (the text of the file)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.table = _MergeTable(self.merges)
        self.lookahead = merge_lookahead(pairs, self.suffix)
        letters = byte_letters()
        self.byte_ids = [self.vocab[c] for c in letters]
        self.end_ids = [self.vocab[c + self.suffix] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.spelled = not spec.get("decoder")
        self.folded = spec.get("normalizer") is not None

    def symbols(self, word: str) -> list[int]:
        """A word's bytes as single-symbol tokens."""
        data = word.encode("utf-8", "surrogatepass")
        return [self.byte_ids[b] for b in data[:-1]] + [self.end_ids[data[-1]]] if data else []

    def merged(self, ids: list[int]) -> list[int]:
        """Apply the merge list: always the earliest merge, leftmost first."""
        if len(ids) > _SHORT:
            return self._merged_long(ids)
        merges = self.merges
        while len(ids) > 1:
            best = min((m for m in map(merges.get, zip(ids, ids[1:], strict=False)) if m), default=None)
            if best is None:
                break
            token, out, i, n = best[1], [], 0, len(ids)
            while i < n:
                if i + 1 < n and merges.get((ids[i], ids[i + 1])) == best:
                    out.append(token)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges and linked neighbours."""
        ids = list(ids)
        n = len(ids)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        queue = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            _, i, token, left, right = heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (m := self.merges.get((ids[a], ids[b]))):
                    heappush(queue, (m[0], a, m[1], ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def stream(self, symbols: Iterator[int]) -> Iterator[int]:
        """Encode one pretoken of any length, emitting each token as soon as nothing can change it."""
        held: list[int] = []
        room = 4 * self.lookahead + _SHORT
        for symbol in symbols:
            held.append(symbol)
            if len(held) == room:
                tokens, left = self.merged(held), len(held)
                for token in tokens:
                    left -= self.width(token)
                    if left < self.lookahead:
                        left += self.width(token)
                        break
                    yield token
                held = held[len(held) - left :]
        yield from self.merged(held)

    def width(self, token: int) -> int:
        """Number of symbols in a token."""
        return len(self.tokens[token].removesuffix(self.suffix)) if self.suffix else len(self.tokens[token])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pretokens in a row, and how many each has."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        long = np.flatnonzero(sizes > _SHORT)
        if len(long):
            for i in long.tolist():
                data[i] = b""
            ids, counts = self._merged_together(data)
            lists = [list(self.stream(iter(self.symbols(words[i])))) for i in long.tolist()]
            at = (np.cumsum(counts) - counts)[long]
            ids = np.insert(ids, np.repeat(at, [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64))
            counts[long] = [len(x) for x in lists]
            return ids, counts
        return self._merged_together(data)

    def _merged_together(self, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short words at once: in each turn, every word makes its earliest merge."""
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        octets = np.frombuffer(b"".join(data), np.uint8)
        tokens = np.array(self.byte_ids, np.int64)[octets]
        word = np.repeat(np.arange(len(data)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        tokens[ends] = np.array(self.end_ids, np.int64)[octets[ends]]
        done = []
        while len(tokens):
            rank, merged = self.table.find(tokens[:-1], tokens[1:])
            rank = np.r_[np.where(word[:-1] == word[1:], rank, _NEVER), _NEVER]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            least = np.minimum.reduceat(rank, starts)
            going = np.repeat(least < _NEVER, lengths)
            done.append((word[~going], tokens[~going]))
            hit = (rank == np.repeat(least, lengths)) & going
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else at
            offset = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            at = at[offset % 2 == 0]  # in a row of equal tokens, the leftmost pair merges first
            tokens[at] = merged[at]
            going[at + 1] = False
            tokens, word = tokens[going], word[going]
        word = np.concatenate([np.zeros(0, np.int64), *(d[0] for d in done)])
        order = np.argsort(word, kind="stable")
        return np.concatenate([np.zeros(0, np.int64), *(d[1] for d in done)])[order], np.bincount(word, minlength=len(data))


class TextEncoder:
    """Ids of whole texts: special tokens, pretokens, then each pretoken's merges.

    ``encode_words`` may be replaced by any other encoder of single pretokens.
    """

    def __init__(self, pairs: BytePairs, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None):
        self.pairs = pairs
        self.cache = TokenCache(encode_words or pairs.encode_words)
        self.special = re.compile("(" + "|".join(map(re.escape, pairs.special)) + ")") if pairs.special else None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin and the last end."""
        first = np.arange(len(texts) + 1)
        marks: list[tuple[int, int]] = []
        if self.special and any(s in t for s in self.pairs.special for t in texts):
            pieces: list[str] = []
            for row, text in enumerate(texts):
                first[row] = len(pieces)
                for k, piece in enumerate(self.special.split(text)):
                    if k % 2:
                        marks.append((len(pieces), self.pairs.special[piece]))
                    pieces.append("" if k % 2 else piece)
            first[-1] = len(pieces)
            texts = pieces
        if self.pairs.folded:
            texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        points, edges = code_points(texts)
        starts, ends = (bare_pretokens if self.pairs.folded else spaced_pretokens)(points, edges)
        ids, sizes = self.cache.lookup(points, starts, ends)
        ends_of = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, edges)]
        if marks:
            at = np.array([m[0] for m in marks])
            ids = np.insert(ids, ends_of[at], [m[1] for m in marks])
            ends_of = ends_of + np.searchsorted(at, np.arange(len(ends_of)))
        return ids, ends_of[first]


class TextDecoder:
    """Turns ids back into text, any number at a time."""

    def __init__(self, pairs: BytePairs):
        self.spelled = pairs.spelled
        if self.spelled:  # tokens as they are spelled, with spaces between
            self.parts = [t.encode() for t in pairs.tokens]
        else:
            values = {c: b for b, c in enumerate(byte_letters())}
            self.parts = [bytes(values[c] for c in t) if t not in pairs.special else t.encode() for t in pairs.tokens]
        self.reset()

    def reset(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: list[int]) -> str:
        """Text that is certain after these ids; bytes of an unfinished character wait."""
        if not ids:
            return ""
        data = (b" " if self.spelled else b"").join(map(self.parts.__getitem__, ids))
        if self.spelled and self.begun:
            data = b" " + data
        self.begun = True
        return self.state.decode(data)

    def finish(self) -> str:
        """What is left of a text; the decoder is then ready for the next one."""
        rest = self.state.decode(b"", True)
        self.reset()
        return rest
