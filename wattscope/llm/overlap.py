"""Benchmark passages inside documents, found by winnowing.

A *window* is ``WINDOW`` consecutive words of a benchmark item; an item with fewer words is one
shorter window. Winnowing hashes every run of ``GRAM`` words and keeps, of each window, only the
smallest hash: its fingerprint. Equal windows have equal fingerprints, so every shared passage of
``WINDOW`` words or more shares a kept one, wherever it stands.

Documents are read once. A task winnows each whole text, looks its fingerprints up in a bitmap of
the benchmark's, extends those found to all windows they stand for, and hands on these few
candidates; an ordinary join with the benchmark's windows then settles each exactly. The bitmap has
a fixed size (``membership.FILTER_BITS``), so a larger benchmark costs more candidates, never a larger
broadcast, and no hit is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wattscope.llm.membership import key_bits, listed
from wattscope.llm.tables import stored
from wattscope.llm.texts import ALPHANUMERIC, left_in_row, signed, text_slices, word_grams, words_of

WINDOW, GRAM = 13, 5


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:]) if len(x) > span else x[:0]
        span *= 2
    rest = width - span
    if rest:
        x = np.minimum(x[:-rest], x[rest:]) if len(x) > rest else x[:0]
    return x


def _winnowed(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint of the full window that begins at each word."""
    return _sliding_min(word_grams(hashes, GRAM), WINDOW - GRAM + 1)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for part in text_slices(batch.column(1)):
            words = words_of(part, ALPHANUMERIC)
            counts = words.counts
            out = []
            left = left_in_row(words.rows)
            row = np.repeat(np.arange(len(counts)), counts)
            full = np.flatnonzero(left >= WINDOW)
            if len(full):
                out.append((row[full], np.full(len(full), WINDOW), word_grams(words.hashes, WINDOW)[full], _winnowed(words.hashes)[full]))
            for size in np.unique(counts[(counts > 0) & (counts < WINDOW)]):
                short = np.flatnonzero(counts == size)
                whole = word_grams(words.hashes, int(size))[words.rows[short]]
                out.append((short, np.full(len(short), size), whole, whole))
            for rows, sizes, windows, prints in out:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows + part.lo)), pa.array(sizes, pa.int32()), pa.array(signed(windows)), pa.array(signed(prints))],
                    ["item_id", "size", "window", "print"],
                )


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """All windows of all items with their fingerprints: item_id, size, window, print."""
    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(_item_windows, f"item_id {kind}, size int, window long, print long")


def _candidates(bits: np.ndarray, short_sizes: list[int]):
    """A task: per document its number of words and the windows that may be the benchmark's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = words_of(part, ALPHANUMERIC)
                left = left_in_row(words.rows)
                found: list[tuple[np.ndarray, np.ndarray, int]] = []
                prints = _winnowed(words.hashes)
                if len(prints):
                    kept = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
                    runs = np.diff(np.r_[kept, len(prints)])
                    at = np.flatnonzero(np.repeat(listed(bits, prints[kept]), runs))
                    at = at[left[at] >= WINDOW]
                    found.append((at, word_grams(words.hashes, WINDOW)[at], WINDOW))
                for size in short_sizes:
                    grams = word_grams(words.hashes, size)
                    at = np.flatnonzero(listed(bits, grams))
                    at = at[left[at] >= size]
                    found.append((at, grams[at], size))
                at = np.concatenate([np.zeros(0, np.int64), *(x[0] for x in found)])
                window = np.concatenate([np.zeros(0, np.uint64), *(x[1] for x in found)])
                size = np.concatenate([np.zeros(0, np.int64), *(np.full(len(x[0]), x[2]) for x in found)])
                order = np.argsort(at, kind="stable")
                at, window, size = at[order], window[order], size[order]
                ends = np.searchsorted(at, words.rows)
                first = np.repeat(words.rows[:-1], np.diff(ends))
                spans = pa.StructArray.from_arrays(
                    [pa.array(at - first, pa.int32()), pa.array(size, pa.int32()), pa.array(signed(window))],
                    ["at", "size", "window"],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.lo, part.hi - part.lo), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                    ["doc_id", "n_words", "spans"],
                )

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words of each document that lie inside an occurrence of a benchmark window.

    Returns doc_id, n_words, n_hit and item_ids, the sorted distinct items found (each once,
    however often it occurs). Words are runs of ASCII letters, digits and any character beyond
    ASCII, with A-Z folded to a-z. A NULL or wordless text has no words and no hits; a benchmark
    without words, or without rows, hits nothing. Items with a NULL id hit words but are not
    listed. Repeated ``doc_id`` values are taken as one document.
    """
    windows = stored(benchmark_windows(items), "benchmark-windows")
    sizes = [r["size"] for r in windows.filter(F.col("size") < WINDOW).select("size").distinct().collect()]
    kind = docs.schema[doc_id].dataType.simpleString()
    seen = stored(
        docs.select(doc_id, text).mapInArrow(
            _candidates(key_bits(windows, F.col("print")), sorted(sizes)),
            f"doc_id {kind}, n_words long, spans array<struct<at:int,size:int,window:long>>",
        ),
        "overlap-candidates",
    )
    spans = seen.filter(F.size("spans") > 0).select("doc_id", F.inline("spans"))
    hits = stored(spans.join(windows.select("window", "size").distinct(), ["window", "size"], "left_semi"), "overlap-hits")

    reached = F.max(F.col("at") + F.col("size")).over(W.partitionBy("doc_id").orderBy("at", "size").rowsBetween(W.unboundedPreceding, -1))
    new_words = F.greatest(F.lit(0), F.col("at") + F.col("size") - F.greatest("at", F.coalesce(reached, F.lit(0))))
    covered = hits.select("doc_id", new_words.alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    found = (
        hits.select("doc_id", "window", "size").distinct()
        .join(windows.select("window", "size", "item_id").distinct(), ["window", "size"])
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    per_doc = covered.join(found, "doc_id", "left")
    return (
        seen.groupBy("doc_id").agg(F.max("n_words").alias("n_words")).join(per_doc, "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")).alias("item_ids"),
        )
    )


def contaminated(overlap: DataFrame) -> DataFrame:
    """Mark documents of which at least a twentieth of the words are hit."""
    return overlap.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
