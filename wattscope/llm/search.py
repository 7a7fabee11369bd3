"""Ranked lexical search: the best documents for every item of a query set, exactly.

Documents are reduced to their *restricted vectors*, which hold only terms that some item asks for, and
stored that way. Each task arranges its vectors in prefix trees: terms stand in order of how many
documents have them, the most frequent first, so that documents share paths. Every subtree knows the
largest term frequency of each term and the smallest length measure m below it, and with them the most
that any of its documents can score. An item's search goes down the best branch first and leaves out
branches that can't reach its results so far. Tasks return their best documents per item, and the
best of those remain.

A term's weight w is floor(1000 ln((2N + 2) / (2df + 1))). A document's m is 50 + 50 n N div L, and it
scores the sum of w (10^9 tf div (1000 tf + 20 m)) over an item's terms, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscope.llm.tables import stored
from wattscope.llm.texts import ALPHANUMERIC, signed, text_slices, words_of

#: (item, term) pairs searched for in one pass over the documents; a larger item has a pass of its own.
BLOCK_TERMS = 1 << 15
#: Documents in a leaf of a tree, at most.
LEAF = 64
_NO_ID = np.iinfo(np.int64).max


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: first row, distinct terms of all its rows, their counts, their rows, and terms per row."""
    for part in text_slices(texts):
        words = words_of(part, ALPHANUMERIC)
        row = np.repeat(np.arange(len(words.counts)), words.counts)
        order = np.lexsort((words.hashes, row))
        terms, row = words.hashes[order], row[order]
        first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])]) if len(terms) else np.zeros(0, np.int64)
        yield part.lo, terms[first], np.diff(np.r_[first, len(terms)]), row[first], words.counts


def _item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Distinct (item_id, term) pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, terms, _, row, _ in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lo + row)), pa.array(signed(terms))], ["item_id", "term"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(run, f"item_id {kind}, term long").distinct()


def _restricted(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id, n (all terms), terms (places in ``wanted``) and tfs of every document with a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, terms, counts, row, n in term_counts(batch.column(1)):
                place = np.minimum(np.searchsorted(wanted, terms), max(0, len(wanted) - 1))
                hit = wanted[place] == terms if len(wanted) else np.zeros(len(terms), bool)
                cuts = np.searchsorted(row[hit], np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v[hit].astype(np.int32))) for v in (place, counts)]
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(n)), pa.array(n.astype(np.int64)), *lists], ["doc_id", "n", "terms", "tfs"])
                yield rows.filter(pa.array(n > 0))

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tfs array<int>")


@dataclass
class Node:
    """Documents ``lo`` to ``hi`` of a tree; a leaf has no children."""

    lo: int
    hi: int
    children: list[int] = field(default_factory=list)


class DocumentTree:
    """Prefix tree of restricted vectors, whose terms are numbered from the most frequent one on."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, n_terms: int):
        row = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((terms, row))
        terms, tfs = terms[order], tfs[order]
        cuts = np.r_[0, np.cumsum(sizes)]
        paths = terms.astype(">u4").tobytes()
        by_path = np.array(sorted(range(len(ids)), key=lambda i: paths[4 * cuts[i] : 4 * cuts[i + 1]]), np.int64)
        self.ids, self.m, self.sizes = ids[by_path], m[by_path], sizes[by_path]
        self.cuts = np.r_[0, np.cumsum(self.sizes)]
        entry = np.repeat(cuts[by_path] - self.cuts[:-1], self.sizes) + np.arange(len(terms))
        self.terms, self.tfs = terms[entry], tfs[entry].astype(np.int64)
        self.row = np.repeat(np.arange(len(ids)), self.sizes)
        self.nodes: list[Node] = []
        self.root = self._grow(0, len(ids), 0) if len(ids) else -1
        self.peaks = np.zeros((len(self.nodes), n_terms), np.int32)
        self.least_m = np.zeros(len(self.nodes), np.int64)
        for k, node in enumerate(self.nodes):  # children come before their parents
            if node.children:
                self.peaks[k] = self.peaks[node.children].max(axis=0)
                self.least_m[k] = self.least_m[node.children].min()
            else:
                a, b = self.cuts[node.lo], self.cuts[node.hi]
                np.maximum.at(self.peaks[k], self.terms[a:b], self.tfs[a:b])
                self.least_m[k] = self.m[node.lo : node.hi].min()

    def _add(self, lo: int, hi: int, children: list[int] | None = None) -> int:
        self.nodes.append(Node(lo, hi, children or []))
        return len(self.nodes) - 1

    def _grow(self, lo: int, hi: int, depth: int) -> int:
        """Add the subtree of documents whose paths share ``depth`` terms."""
        if hi - lo <= LEAF:
            return self._add(lo, hi)
        first, last = (self.terms[self.cuts[i] : self.cuts[i + 1]] for i in (lo, hi - 1))
        shared = min(len(first), len(last))
        off = np.flatnonzero(first[depth:shared] != last[depth:shared])
        depth = depth + int(off[0]) if len(off) else shared  # a path without a fork is one step
        if len(first) == len(last) == depth:
            return self._add(lo, hi, [self._add(a, min(a + LEAF, hi)) for a in range(lo, hi, LEAF)])
        place = self.cuts[lo:hi] + depth
        following = np.where(self.sizes[lo:hi] > depth, self.terms[np.minimum(place, len(self.terms) - 1)].astype(np.int64), -1)
        forks = [lo, *(lo + 1 + np.flatnonzero(following[1:] != following[:-1])).tolist(), hi]
        children, begin = [], lo
        for a, b in zip(forks[:-1], forks[1:], strict=True):  # small neighbouring branches share a leaf
            if b - begin <= LEAF:
                continue
            if a > begin:
                children.append(self._add(begin, a))
            begin = a
            if b - a > LEAF:
                children.append(self._grow(a, b, depth))
                begin = b
        if begin < hi:
            children.append(self._add(begin, hi))
        return self._add(lo, hi, children)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add this tree's documents to an item's best ones, depth first and the most promising branch first."""
        if self.root < 0:
            return
        weight_of = np.zeros(self.peaks.shape[1], np.int64)
        weight_of[terms] = weights

        def bounds(nodes: list[int]) -> np.ndarray:
            tf = self.peaks[np.ix_(nodes, terms)].astype(np.int64)
            return (weights * (1_000_000_000 * tf // (1000 * tf + 20 * self.least_m[nodes][:, None]))).sum(axis=1)

        open_nodes = [(int(bounds([self.root])[0]), self.root)]
        while open_nodes:
            bound, k = open_nodes.pop()
            if bound <= 0 or bound < best.least:  # an equal score may still win by its id
                continue
            node = self.nodes[k]
            if node.children:
                reach = bounds(node.children)
                open_nodes += [(int(reach[i]), node.children[i]) for i in np.argsort(reach, kind="stable")]
                continue
            a, b = self.cuts[node.lo], self.cuts[node.hi]
            weight = weight_of[self.terms[a:b]]
            hit = np.flatnonzero(weight)
            tf, row = self.tfs[a:b][hit], self.row[a:b][hit]
            score = np.zeros(node.hi - node.lo, np.int64)
            np.add.at(score, row - node.lo, weight[hit] * (1_000_000_000 * tf // (1000 * tf + 20 * self.m[row])))
            found = np.flatnonzero(score >= max(1, best.least))
            best.add(self.ids[node.lo + found], score[found])


class Best:
    """An item's ``most`` best documents so far, the highest score first and equal ones by id."""

    def __init__(self, most: int):
        self.most = most
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
            order = np.lexsort((ids, -scores))[: self.most]
            self.ids, self.scores = ids[order], scores[order]


def _search_block(docs: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """item, doc_id and score of each task's best documents; ``pairs`` has item (a number) and term."""
    asked = pairs.toArrow()  # BLOCK_TERMS rows, or one item's
    item, term = asked["item"].to_numpy(), asked["term"].to_numpy().view(np.uint64)
    wanted = np.unique(term)
    vectors = stored(_restricted(docs, wanted), "restricted-vectors")
    n_docs, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(wanted), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row[0]] = row[1]
    number = np.empty(len(wanted), np.int64)  # places in order of frequency
    number[np.argsort(-df, kind="stable")] = np.arange(len(wanted))
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    place = np.searchsorted(wanted, term)
    order = np.argsort(item, kind="stable")
    names, first = np.unique(item[order], return_index=True)
    asks = [(int(i), number[p], weight[p]) for i, p in zip(names, np.split(place[order], first[1:]), strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in asks]
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            m = 50 + 50 * batch.column(1).to_numpy() * n_docs // max(1, length)
            terms, tfs = (batch.column(k).flatten().to_numpy() for k in (2, 3))
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            tree = DocumentTree(ids, m, sizes.astype(np.int64), number[terms], tfs, len(wanted))
            for (_, numbers, weights), top in zip(asks, best, strict=True):
                tree.search(numbers, weights, top)
        for (name, _, _), top in zip(asks, best, strict=True):
            if len(top.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top.ids), name)), pa.array(top.ids), pa.array(top.scores)], ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, most: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` highest-scoring documents of each item, of those that share a term: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII in the whole text, A-Z as a-z.
    Equal scores are ranked by ascending doc_id, which has to be an integer; NULL comes last. Rows of one
    item_id are one item, NULL included, and a term counts once in it; every row of ``docs`` is a document
    of its own. NULL and termless texts match nothing, and a term in all documents may weigh 0.

    Items are searched for in blocks of bounded size, each with a pass over the documents.
    """
    pairs = stored(_item_terms(items, item_id, item_text), "item-terms")
    numbered = stored(pairs.groupBy("item_id").count().withColumn("item", F.monotonically_increasing_id()), "items")
    total = int(pairs.count())
    blocks = -(-total // BLOCK_TERMS)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = stored(
        pairs.join(numbered, pairs.item_id.eqNullSafe(numbered.item_id)).select(F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))).alias("block"), "item", "term"), "asked"
    )
    empty = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    found = reduce(DataFrame.union, [_search_block(docs, asked.filter(F.col("block") == b).select("item", "term"), most) for b in range(blocks)], empty)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= most)
    return ranked.join(numbered, "item").select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
