"""How two tokenizers' tokens correspond, over a whole corpus.

Both tokenize the same text, byte for byte. Where tokens of both end at the same byte, the text is cut;
all tokens of the one between two cuts are *linked* with all of the other. A pair of ids counts in every
document that has it linked, and each link can then be judged by how common its pair is in the corpus.

How pairs are counted: tasks gather links of many documents into a *run*, in which every distinct pair
stands once with its number of documents. Runs are sorted, cut into partitions by the first tokenizer's
id and compressed. Each partition merges its runs with a heap in order of that id, so that all pairs of
an id are at hand together: their counts, and which is highest, go straight back to the runs they came
from. A pair in every document costs one entry per run, not one per document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattscope.llm.bpe import BytePairs, TextDecoder, TextEncoder
from wattscope.llm.encoding import strings
from wattscope.llm.pretokens import TokenCache, code_points
from wattscope.llm.tables import stored
from wattscope.llm.texts import text_slices

#: Vocabulary of word pieces with byte fallback.
PIECE_MODEL = "piece_bpe_32k.model"
#: Distinct pairs per document that a run gathers before it is sent on.
RUN_PAIRS = 1 << 21
#: Partitions of the first tokenizer's ids, at least.
LEAST_PARTITIONS = 256
_BITS = 20
_LOW = np.uint64((1 << _BITS) - 1)
_ZSTD = pa.Codec("zstd", compression_level=3)


def piece_model(folder: str | None = None, name: str = PIECE_MODEL) -> bytes:
    """A sentencepiece model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _squeezed(a: np.ndarray) -> bytes:
    """An array of integers, compressed; its size comes first."""
    data = np.ascontiguousarray(a)
    return len(data).to_bytes(8, "little") + data.dtype.str.encode() + _ZSTD.compress(data.tobytes(), asbytes=True)


def _opened(data: bytes) -> np.ndarray:
    size, kind = int.from_bytes(data[:8], "little"), np.dtype(data[8:11].decode())
    return np.frombuffer(_ZSTD.decompress(data[11:], size * kind.itemsize, asbytes=True), kind)


class Side:
    """One tokenizer: ids of texts, and every token's bytes and spelling."""

    def __init__(self, parts: list[bytes]):
        self.widths = np.array([len(p) for p in parts], np.int64)
        self.parts = pa.array(parts, pa.large_binary())
        numbers = [str(i) for i in range(len(parts))]
        self.spelled = [f"{n}," for n in numbers], numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin and the last end. Every text begins with a space."""
        raise NotImplementedError

    def joined(self, ids: np.ndarray) -> memoryview:
        """All tokens' bytes in a row."""
        return memoryview(self.parts.take(pa.array(ids.astype(np.int64))).buffers()[2] or b"").cast("B")


class ByteSide(Side):
    """Byte-level pairs; special tokens that a text spells out are plain text."""

    def __init__(self, definition: str):
        pairs = BytePairs(definition)
        super().__init__(TextDecoder(pairs).parts)
        self.encoder = TextEncoder(pairs)
        self.encoder.special = None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.encoder.encode(texts)


class PieceSide(Side):
    """Word pieces. They never reach from a word into the space after it, so words are looked up one by one."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        super().__init__([bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.vocab_size())])
        self.space = [p.piece_to_id("▁")]
        self.cache = TokenCache(self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.processor.encode([w[1:] for w in words], num_threads=1)  # the model puts a space before a text,
        found = [ids if w != " " else self.space for ids, w in zip(found, words, strict=True)]  # but not before an empty one
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points, edges = code_points(texts)
        first = points == 0x20
        first[1:] &= points[:-1] != 0x20
        first[edges[:-1]] = True
        starts = np.flatnonzero(first)
        ids, sizes = self.cache.lookup(points, starts, np.r_[starts[1:], len(points)] if len(starts) else starts)
        return ids, np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, edges)]


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[Side, Side]:
    """A worker keeps its tokenizers, and with them the words it has met."""
    return ByteSide(definition), PieceSide(model)


@dataclass
class Links:
    """Aligned tokens of several texts: per text counts and digests, and all distinct linked pairs with their text and number."""

    sums: np.ndarray
    digests: list[str]
    row: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _spellings(a: Side, b: Side) -> pa.Array:
    """Texts of ids with what follows them: another of the group, the other side, or the next group."""
    (a_more, a_last), (b_more, b_last) = a.spelled, b.spelled
    return pa.array([*a_more, *(f"{n}|" for n in a_last), *b_more, *(f"{n};" for n in b_last)], pa.large_string())


def _products(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair and number of every two tokens of one group. Large groups are counted by distinct ids first."""
    times_a = times_b = None
    if n and (np.bincount(group_a, minlength=n) * np.bincount(group_b, minlength=n)).max() > 1 << 12:
        folded = []
        for group, ids in ((group_a, ids_a), (group_b, ids_b)):
            keys, times = np.unique(group.astype(np.uint64) << np.uint64(_BITS) | ids.astype(np.uint64), return_counts=True)
            folded.append(((keys >> np.uint64(_BITS)).astype(np.int64), (keys & _LOW).astype(np.int64), times))
        (group_a, ids_a, times_a), (group_b, ids_b, times_b) = folded
    size = np.bincount(group_b, minlength=n)
    first = np.cumsum(size) - size
    repeat = size[group_a]
    left = np.repeat(np.arange(len(ids_a)), repeat)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first[group_a][left]
    pairs = ids_a[left].astype(np.uint64) << np.uint64(_BITS) | ids_b[right].astype(np.uint64)
    return group_a[left], pairs, np.ones(len(left), np.int64) if times_a is None else times_a[left] * times_b[right]


def link_tokens(texts: list[str], a: Side, b: Side, spellings: pa.Array) -> Links:
    """Align both sides' tokens of each text; one that either side doesn't reproduce exactly has no tokens."""
    spaced = [f" {t}" for t in texts]
    wanted = [t.encode() for t in spaced]
    n = len(texts)
    good = np.array([bool(t) for t in texts], bool)
    found = []
    for side in (a, b):
        ids, cuts = side.encode(spaced)
        ends = np.r_[0, np.cumsum(side.widths[ids])]
        data, edges = side.joined(ids), ends[cuts].tolist()
        good &= [data[edges[i] : edges[i + 1]] == wanted[i] for i in range(n)]
        found.append((ids, np.diff(cuts)))
    kept = []
    for side, (ids, counts) in zip((a, b), found, strict=True):
        ids = ids[np.repeat(good, counts)].astype(np.int64)
        kept.append((ids, np.cumsum(side.widths[ids]), np.where(good, counts, 0)))
    (ids_a, ends_a, n_a), (ids_b, ends_b, n_b) = kept
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    row_of = np.zeros(len(cuts), np.int64)
    row_of[group_a] = np.repeat(np.arange(n), n_a)
    n_groups = np.bincount(row_of, minlength=n)

    # Ids in groups: those of a group's first side, then those of its second.
    last_a, last_b = (np.r_[g[1:] != g[:-1], True][: len(g)] for g in (group_a, group_b))
    before_b, before_a = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + before_b] = ids_a + last_a * len(a.widths)
    order[np.arange(len(ids_b)) + before_a] = ids_b + last_b * len(b.widths) + 2 * len(a.widths)
    spelled = spellings.take(pa.array(order))
    _, where, data = spelled.buffers()
    text_ends = np.frombuffer(where, np.int64)[np.r_[0, np.cumsum(n_a + n_b)]].tolist() if len(order) else [0] * (n + 1)
    view = memoryview(data or b"")
    digests = [hashlib.sha256(view[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(text_ends[:-1], text_ends[1:], strict=True)]

    group, pairs, times = _products(group_a, ids_a, group_b, ids_b, len(cuts))
    row = row_of[group]
    n_links = np.zeros(n, np.int64)
    np.add.at(n_links, row, times) if times.max(initial=1) > 1 else np.copyto(n_links, np.bincount(row, minlength=n))
    keys = row.astype(np.uint64) << np.uint64(2 * _BITS) | pairs
    if times.max(initial=1) > 1:
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
    else:
        keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    totals = np.add.reduceat(times, first) if len(first) else times
    keys = keys[first]
    return Links(
        np.stack([n_a, n_b, n_groups, n_links]), digests, (keys >> np.uint64(2 * _BITS)).astype(np.int64), keys & np.uint64((1 << 2 * _BITS) - 1), totals
    )


def _runs_of(docs: DataFrame, definition: str, model: bytes, partitions: int) -> DataFrame:
    """Runs with their documents, and each run's distinct pairs by partition.

    A run has NULL as its ``part``, and its documents' ids, sums, digests and pairs; pairs are given by
    their place among all of the run's, which are in order of partition.
    """
    key_type = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = pa.schema(
        [("run", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary()), ("ids", pa.list_(key_type)), ("digests", pa.list_(pa.string())), ("sums", pa.binary())]
    )

    def packed(name: str, held: list[Links], ids: list) -> pa.RecordBatch:
        pairs, place, counts = np.unique(np.concatenate([h.pairs for h in held]), return_inverse=True, return_counts=True)
        part = (pairs >> np.uint64(_BITS)).astype(np.int64) % partitions
        order = np.argsort(part, kind="stable")
        moved = np.empty(len(order), np.uint32)
        moved[order] = np.arange(len(order), dtype=np.uint32)
        per_row = np.concatenate([np.bincount(h.row, minlength=h.sums.shape[1]) for h in held])
        sums = np.r_[np.concatenate([h.sums for h in held], axis=1), [per_row]]
        rows = [
            {
                "run": name, "part": None, "pairs": _squeezed(moved[place]), "counts": _squeezed(np.concatenate([h.times for h in held]).astype(np.uint32)),
                "ids": ids, "digests": [d for h in held for d in h.digests], "sums": _squeezed(sums.reshape(-1)),
            }
        ]
        cuts = np.searchsorted(part[order], np.arange(partitions + 1)).tolist()
        pairs, counts = pairs[order], counts[order].astype(np.uint32)
        rows += [{"run": name, "part": p, "pairs": _squeezed(pairs[x:y]), "counts": _squeezed(counts[x:y])} for p, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if y > x]
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(definition, model)
        spellings = _spellings(a, b)
        number, held, ids, size = 0, [], [], 0
        for batch in batches:
            for part in text_slices(batch.column(1)):
                held.append(link_tokens(strings(batch.column(1).slice(part.lo, part.hi - part.lo)), a, b, spellings))
                ids += batch.column(0).slice(part.lo, part.hi - part.lo).to_pylist()
                size += len(held[-1].pairs) + part.hi - part.lo
                if size >= RUN_PAIRS:
                    yield packed(f"{TaskContext.get().partitionId()}-{number}", held, ids)
                    number, held, ids, size = number + 1, [], [], 0
        if held:
            yield packed(f"{TaskContext.get().partitionId()}-{number}", held, ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"run string, part int, pairs binary, counts binary, ids array<{kind}>, digests array<string>, sums binary"
    return stored(docs.mapInArrow(run, columns), "token-links")


def _merged(rows: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[tuple[int, int, int, np.ndarray]]]]:
    """Merge a partition's runs: for each first id in order, its second ids, their counts, and each run's share of them."""
    runs = [(_opened(r["pairs"]), _opened(r["counts"])) for r in rows]

    def spans(k: int) -> Iterator[tuple[int, int, int, int]]:
        first = (runs[k][0] >> np.uint64(_BITS)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(first[1:] != first[:-1]) + 1, len(first)].tolist()
        yield from ((int(first[x]), k, x, y) for x, y in zip(cuts[:-1], cuts[1:], strict=True))

    for a, group in groupby(merge(*map(spans, range(len(runs)))), key=lambda span: span[0]):
        span = list(group)
        seconds, place = np.unique(np.concatenate([runs[k][0][x:y] for _, k, x, y in span]) & _LOW, return_inverse=True)
        totals = np.bincount(place, np.concatenate([runs[k][1][x:y] for _, k, x, y in span])).astype(np.int64)
        at = np.cumsum([0, *(y - x for _, _, x, y in span)]).tolist()
        yield a, seconds, totals, [(k, x, y, place[at[i] : at[i + 1]]) for i, (_, k, x, y) in enumerate(span)]


def _partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one partition at a time, of batches sorted by ``part``."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    return (list(group) for _, group in groupby(rows, key=lambda r: r["part"]))


def _by_partition(runs: DataFrame) -> DataFrame:
    return runs.filter("part is not null").select("part", "run", "pairs", "counts").repartition("part").sortWithinPartitions("part", "run")


@dataclass
class Alignment:
    """Both tokenizers' links over a corpus, stored in runs."""

    runs: DataFrame

    def pairs(self) -> DataFrame:
        """Every pair of ids that some document has linked: a_id, b_id, n_docs, best (no pair of a_id has more documents)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _partitions(batches):
                for a, seconds, totals, _ in _merged(rows):
                    columns = [np.full(len(seconds), a, np.int32), seconds.astype(np.int32), totals, totals == totals.max()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a_id", "b_id", "n_docs", "best"])

        return _by_partition(self.runs).mapInArrow(run, "a_id int, b_id int, n_docs long, best boolean")

    def documents(self) -> DataFrame:
        """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
        kind = self.runs.schema["ids"].dataType.elementType
        key_type = to_arrow_type(kind)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _partitions(batches):
                counts = [np.zeros(int.from_bytes(r["pairs"][:8], "little"), np.int64) for r in rows]
                for _, _, totals, shares in _merged(rows):
                    marked = np.where(totals == totals.max(), -totals, totals)  # a minus marks the highest
                    for k, x, y, place in shares:
                        counts[k][x:y] = marked[place]
                out = [[r["run"] for r in rows], [r["part"] for r in rows], [_squeezed(c) for c in counts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int32(), pa.binary()), strict=True)], ["run", "part", "counts"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.slice(k, 1).to_pylist() for batch in batches for k in range(batch.num_rows))
            for _, group in groupby(rows, key=lambda r: r["run"]):
                head = next(group)  # the run itself; answers follow in order of partition
                answers = np.concatenate([np.zeros(0, np.int64), *(_opened(r["counts"]) for r in group)])
                place, times = _opened(head["pairs"]), _opened(head["counts"]).astype(np.int64)
                n_a, n_b, n_groups, n_links, per_row = _opened(head["sums"]).reshape(5, -1)
                ends = np.r_[0, np.cumsum(per_row)]
                found = answers[place]
                best, total = (np.diff(np.r_[0, np.cumsum(v)][ends]) for v in (times * (found < 0), times * np.abs(found)))
                columns = [pa.array(head["ids"], key_type), *map(pa.array, (n_a, n_b, n_groups, n_links, best, total)), pa.array(head["digests"], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

        answers = _by_partition(self.runs).mapInArrow(answer, "run string, part int, counts binary")
        runs = self.runs.filter("part is null")
        return (
            runs.unionByName(answers, allowMissingColumns=True).repartition("run").sortWithinPartitions("run", F.col("part").asc_nulls_first())
            .mapInArrow(add_up, f"doc_id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
        )


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> Alignment:
    """Tokenize every whole text with both vocabularies, behind one added space, and link their tokens.

    A text that is NULL, empty or not reproduced byte for byte by either side has no tokens, and so
    zeros and an empty digest. Every row is a document of its own, also if an id or a text repeats.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    partitions = max(LEAST_PARTITIONS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return Alignment(_runs_of(docs, definition, model, partitions))
