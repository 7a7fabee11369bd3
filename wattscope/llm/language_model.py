"""Scoring texts with a hierarchical Pitman-Yor language model.

A token is a word or the end of a text. Its context is the word before it, or the start of the text.
Every context is a restaurant whose customers are the tokens seen in it and whose dishes are words;
each table it opens sends one customer to the restaurant of all words, which all contexts share as
their parent and which rests on a uniform base over the known words and one unknown. Seats are drawn
by Gibbs sweeps, and predictions are averaged over the last ones.

The number of restaurants grows with the root of the corpus, as its vocabulary does: previous words
are dealt into that many classes by hash, so that rare ones may share a restaurant.

How the work is spread: words are dealt into buckets by hash, so all counts and seats of a word lie
in one bucket and sweeps need no exchange but a few sums per context. Draws depend on the word, its
context and the sweep alone, so scores are the same for any number of buckets. To score, tasks read
the texts once and look frequent pairs of context and word up in a table of bounded size; all others
travel to their bucket in packed arrays, are scored there, and return as sums per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattscope.llm.tables import stored
from wattscope.llm.texts import SPACED, Slice, mix, seeded, text_slices, words_of

#: A pair of context and word with at least this share of all tokens is frequent: 100,000 pairs at most.
FREQUENT = 1 / 100_000
#: Bytes of training text whose words one bucket holds at most.
BUCKET_BYTES = 1 << 24
#: Tokens counted, and tokens to be scored, that a task gathers before it sends them on.
COUNT_TOKENS, SCORE_TOKENS = 1 << 21, 1 << 20
#: Strength of the context restaurants and of their parent.
CONTEXT_STRENGTH, PARENT_STRENGTH = 8.0, 10.0
#: Sweeps over all words to settle the sums they share, and sweeps averaged for predictions.
SETTLING, AVERAGED = 5, 4

_END = seeded(1, 41)[0]


def context_classes(text_bytes: int) -> int:
    """How many restaurants a corpus gets: a power of two near the root of its number of words."""
    return 1 << max(6, round(math.log2(max(1, text_bytes / 6)) / 2))


def context_tokens(part: Slice, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Every token of a slice of texts: word hash with its context in the lowest bits, and row."""
    words = words_of(part, SPACED)
    n, rows = len(words.hashes), len(words.counts)
    classes = np.r_[mix(words.hashes) % np.uint64(contexts - 1) + np.uint64(1), np.uint64(0)]
    row = np.r_[np.repeat(np.arange(rows), words.counts), np.arange(rows)]
    before = np.r_[np.arange(n), words.rows[1:]] - 1
    context = np.where(before >= words.rows[row], classes[before], np.uint64(0))
    return (np.r_[words.hashes, np.full(rows, _END)] & ~np.uint64(contexts - 1)) | context, row


def _bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in ascending keys, and where the last ends."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)]) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def _binary(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def count_tokens(docs: DataFrame, buckets: int, contexts: int) -> DataFrame:
    """Counts of all (word, context) pairs, one row per bucket: bucket, keys, counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            keys, counts = _tally(np.concatenate(held))
            cuts = _bucket_cuts(keys, buckets)
            spans = [(b, cuts[b], cuts[b + 1]) for b in range(buckets) if cuts[b + 1] > cuts[b]]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _, _ in spans], pa.int32()),
                    pa.array([_binary(keys[a:z]) for _, a, z in spans], pa.binary()),
                    pa.array([_binary(counts[a:z].astype(np.uint32)) for _, a, z in spans], pa.binary()),
                ],
                ["bucket", "keys", "counts"],
            )

        for batch in batches:
            for part in text_slices(batch.column(0)):
                held.append(context_tokens(part, contexts)[0])
                size += len(held[-1])
                if size >= COUNT_TOKENS:
                    yield sent()
                    held, size = [], 0
        if size:
            yield sent()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _runs(batches):
            keys, counts = _tally(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows]), np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([_binary(keys)]), pa.array([_binary(counts)])], ["bucket", "keys", "counts"])

    schema = "bucket int, keys binary, counts binary"
    parts = docs.select("text").mapInArrow(count, schema)
    return stored(parts.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, schema), "token-counts")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows sorted by their first column, one group at a time."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            first = next(iter(row.values()))
            if rows and first != key:
                yield key, rows
                rows = []
            key = first
            rows.append(row)
    if rows:
        yield key, rows


@dataclass
class Restaurants:
    """What all buckets share: customers and tables per context, and the parent's sums."""

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    words: int
    discount: float
    parent_discount: float

    @property
    def contexts(self) -> np.uint64:
        """The bits of a key that hold its context."""
        return np.uint64(len(self.customers) - 1)

    @property
    def base(self) -> float:
        """Probability of an unknown word in the parent restaurant."""
        opened = PARENT_STRENGTH + self.parent_discount * self.parent_tables
        return opened / (self.words + 1) / (PARENT_STRENGTH + self.tables.sum())


def _seat(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray, turn: int) -> np.ndarray:
    """Tables opened by customers who come one after another; ``pull`` is the weight of a new table.

    Far down the queue, customers are seated in groups of about an eighth of those before them: a group
    opens its expected number of tables, rounded up or down at random.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = 1
    at = np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(max(1, seated // 8), customers[at] - seated)
        chance = pull[at] / (pull[at] + seated - discount * tables[at])
        draw = (mix(keys[at] ^ seeded(1, turn << 32 | seated)) >> np.uint64(11)) * 2.0**-53
        tables[at] += np.floor(group * chance + draw)
        seated += max(1, seated // 8)
        at = at[customers[at] > seated]
    return tables


class BucketModel:
    """Seats of one bucket's words."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shared: Restaurants, turn: int = 0):
        self.keys, self.counts, self.shared, self.turn = keys, counts, shared, turn
        self.context = (keys & shared.contexts).astype(np.int64)
        names = keys & ~shared.contexts
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        self.names, self.first = names[first], first
        self.word = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(keys)]))
        self.totals = np.add.reduceat(counts, first)
        self.parent = self.totals / max(1, shared.customers.sum())

    def sweep(self) -> tuple[np.ndarray, np.ndarray]:
        """Draw new tables for every dish in every context and in the parent; renew the parent's predictions."""
        s = self.shared
        self.turn += 1
        pull = (CONTEXT_STRENGTH + s.discount * s.tables[self.context]) * self.parent[self.word]
        tables = _seat(self.counts, pull, s.discount, self.keys, self.turn)
        guests = np.add.reduceat(tables, self.first)
        opened = (PARENT_STRENGTH + s.parent_discount * s.parent_tables) / (s.words + 1)
        above = _seat(guests.astype(np.int64), np.full(len(guests), opened), s.parent_discount, ~self.names, self.turn)
        self.parent = (guests - s.parent_discount * above + opened) / (PARENT_STRENGTH + s.tables.sum())
        return tables, above

    def average(self) -> None:
        """Average predictions over several sweeps."""
        self.sweep()
        own, parent = np.zeros(len(self.keys)), np.zeros(len(self.names))
        for _ in range(AVERAGED):
            tables, _ = self.sweep()
            own += (self.counts - self.shared.discount * tables) / AVERAGED
            parent += self.parent / AVERAGED
        self.own, self.parent = own, parent

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and probability of each token."""
        s = self.shared
        names, context = keys & ~s.contexts, (keys & s.contexts).astype(np.int64)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        known = self.names[at] == names
        pair = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        own = np.where(self.keys[pair] == keys, self.own[pair], 0)
        parent = np.where(known, self.parent[at], s.base)
        chance = (own + (CONTEXT_STRENGTH + s.discount * s.tables[context]) * parent) / (CONTEXT_STRENGTH + s.customers[context])
        return np.where(known, self.totals[at], 0), chance


def _discount(singles: float, doubles: float) -> float:
    return float(np.clip(singles / max(1.0, singles + 2 * doubles), 0.05, 0.95))


def settle(counts: DataFrame, contexts: int) -> Restaurants:
    """Sweep over all buckets until the sums that they share have settled."""
    names = ["above", "words", "one", "two", "one_above", "two_above"]

    def run_with(shared: Restaurants | None, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys, own = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
                    context = (keys & np.uint64(contexts - 1)).astype(np.int64)
                    ones = [(own == 1).sum(), (own == 2).sum()]
                    if shared is None:
                        words = len(np.unique(keys & ~np.uint64(contexts - 1)))
                        tables, sums = np.ones(len(keys)), [words, words, *ones, 0, 0]
                    else:
                        model = BucketModel(keys, own, shared, 10 * turn)
                        model.sweep()
                        tables, above = model.sweep()
                        guests = np.add.reduceat(tables, model.first)
                        sums = [above.sum(), len(above), *ones, (guests == 1).sum(), (guests == 2).sum()]
                    customers, tables = (np.r_[np.bincount(context, v, contexts), x] for v, x in ((own, np.zeros(len(names))), (tables, sums)))
                    some = np.flatnonzero(tables)
                    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(customers[some]), pa.array(tables[some])], ["place", "customers", "tables"])

        return run

    shared = None
    for turn in range(SETTLING + 1):
        rows = counts.mapInArrow(run_with(shared, turn), "place int, customers double, tables double")
        got = rows.groupBy("place").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toArrow()  # one row per context
        sums = np.zeros((2, contexts + len(names)))
        sums[:, got["place"].to_numpy().astype(np.int64)] = [got["customers"].to_numpy(), got["tables"].to_numpy()]
        total = dict(zip(names, sums[1, contexts:], strict=True))
        discount = _discount(total["one"], total["two"])
        above = _discount(total["one_above"], total["two_above"]) if turn else discount
        shared = Restaurants(sums[0, :contexts], sums[1, :contexts], total["above"], int(total["words"]), discount, above)
    return shared


def _frequent(counts: DataFrame, shared: Restaurants) -> pa.Table:
    """Predictions of all frequent pairs of context and word; 1 / FREQUENT pairs at most."""
    least = FREQUENT * shared.customers.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, own = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
                often = keys[own >= least]
                if len(often):
                    of_words = np.isin(keys & ~shared.contexts, often & ~shared.contexts)  # words don't depend on each other
                    model = BucketModel(keys[of_words], own[of_words], shared)
                    model.average()
                    total, chance = model.lookup(often)
                    yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(total), pa.array(np.log10(chance))], ["key", "total", "score"])

    return counts.mapInArrow(run, "key long, total long, score double").toArrow()


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the ``training`` texts.

    Returns doc_id, n_tokens, n_known (tokens whose word was seen in training), train_tokens,
    base_score (single words with half a count added, as a yardstick) and score. Words lie between
    white space, A-Z count as a-z, and a NULL or empty text is its end alone. Rows with the same id
    are scored one by one. Without training texts, every token is unknown.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    training = training.select(F.col(text).alias("text"))
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    contexts = context_classes(size)
    counts = count_tokens(training, buckets, contexts)
    shared = settle(counts, contexts)
    table = _frequent(counts, shared)
    usual = table["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(usual)
    usual, totals, scores = usual[order], table["total"].to_numpy()[order], table["score"].to_numpy()[order]
    seen = int(shared.customers.sum())
    whole = seen + 0.5 * (shared.words + 1)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def base(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / whole)

    def packed_sums(run: str, row: np.ndarray, count: np.ndarray, score: np.ndarray, size: int) -> dict:
        rows, at = np.unique(row, return_inverse=True) if size > 4 * len(row) else (np.arange(size), row)
        sums = [np.bincount(at, v, len(rows)) for v in (count > 0, base(count), score)]
        return {"run": run, "rows": _binary(rows.astype(np.int32)), "sums": _binary(np.array(sums))}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score frequent pairs and send the others to their buckets; each run of texts has a name."""
        number, held, size, tokens = 0, [], 0, 0
        for batch in batches:
            for part in text_slices(batch.column(1)):
                keys, row = context_tokens(part, contexts)
                held.append((keys, row + size, batch.column(0).slice(part.lo, part.hi - part.lo)))
                size, tokens = size + part.hi - part.lo, tokens + len(keys)
                if tokens >= SCORE_TOKENS:
                    yield questions(f"{TaskContext.get().partitionId()}-{number}", held, size)
                    number, held, size, tokens = number + 1, [], 0, 0
        if held:
            yield questions(f"{TaskContext.get().partitionId()}-{number}", held, size)

    def questions(run: str, held: list[tuple], size: int) -> pa.RecordBatch:
        keys, row = (np.concatenate([h[k] for h in held]) for k in (0, 1))
        lengths = _binary(np.bincount(row, minlength=size))
        order = np.argsort(keys)
        keys, row = keys[order], row[order]
        place = np.minimum(np.searchsorted(usual, keys), max(0, len(usual) - 1))
        often = usual[place] == keys if len(usual) else np.zeros(len(keys), bool)
        place = place[often]
        known = packed_sums(run, row[often], totals[place], scores[place], size)
        ids = [i for h in held for i in h[2].to_pylist()]
        out = [{"bucket": size % buckets, "kind": 1, "keys": lengths, "ids": ids} | known]
        keys, row = keys[~often], row[~often].astype(np.uint16 if size <= 1 << 16 else np.uint32)
        cuts = _bucket_cuts(keys, buckets)
        spans = [(b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b + 1] > cuts[b]]
        out += [{"bucket": b, "kind": 2, "run": run, "keys": _binary(keys[s]), "rows": _binary(row[s])} for b, s in spans]
        return pa.RecordBatch.from_pylist(out, asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the words of a bucket, whose counts come first."""
        model, bucket = None, None
        for batch in batches:
            for r in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                if r["kind"] == 0:
                    model, bucket = BucketModel(np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["rows"], np.int64), shared), r["bucket"]
                    model.average()
                elif r["kind"] == 1:
                    yield pa.RecordBatch.from_pylist([{"run": r["run"], "rows": r["rows"], "sums": r["sums"], "tokens": r["keys"], "ids": r["ids"]}], answered)
                else:
                    keys = np.frombuffer(r["keys"], np.uint64)
                    row = np.frombuffer(r["rows"], np.uint16 if len(r["rows"]) == 2 * len(keys) else np.uint32).astype(np.int64)
                    if model and bucket == r["bucket"]:
                        count, chance = model.lookup(keys)
                    else:
                        count, chance = np.zeros(len(keys)), _unseen(shared, keys)
                    sums = packed_sums(r["run"], row, count, np.log10(chance), int(row.max()) + 1)
                    yield pa.RecordBatch.from_pylist([sums | {"tokens": None, "ids": None}], answered)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _runs(batches):
            head = next(r for r in rows if r["tokens"] is not None)
            tokens = np.frombuffer(head["tokens"], np.int64)
            sums = np.zeros((3, len(tokens)))
            for r in rows:
                at = np.frombuffer(r["rows"], np.int32)
                sums[:, at] += np.frombuffer(r["sums"]).reshape(3, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(head["ids"], key_type), pa.array(tokens), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(tokens), seen)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    key_type = to_arrow_type(docs.schema["doc_id"].dataType)
    packed_fields = [("rows", pa.binary()), ("sums", pa.binary())]
    asked = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("run", pa.string()), ("keys", pa.binary()), *packed_fields, ("ids", pa.list_(key_type))])
    answered = pa.schema([("run", pa.string()), *packed_fields, ("tokens", pa.binary()), ("ids", pa.list_(key_type))])
    columns = f"bucket int, kind int, run string, keys binary, rows binary, sums binary, ids array<{kind}>"
    model = counts.select("bucket", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("run"), "keys", F.col("counts").alias("rows"), F.lit(None).cast("binary").alias("sums"), F.lit(None).cast(f"array<{kind}>").alias("ids"))
    asking = model.union(docs.mapInArrow(ask, columns)).repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
    answers = asking.mapInArrow(answer, f"run string, rows binary, sums binary, tokens binary, ids array<{kind}>")
    return answers.repartition(buckets, "run").sortWithinPartitions("run").mapInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _unseen(shared: Restaurants, keys: np.ndarray) -> np.ndarray:
    """Probability of unknown words."""
    context = (keys & shared.contexts).astype(np.int64)
    return (CONTEXT_STRENGTH + shared.discount * shared.tables[context]) * shared.base / (CONTEXT_STRENGTH + shared.customers[context])
