"""Toxicity of texts from their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples; words that the labels don't tell
apart weigh a tenth, so that a few telling words count for more than a text's subject. The examples lie in
an inverted index whose postings are cut into blocks with their largest weight: a search looks at the
blocks that could reach most, then at those that could still beat the neighbours found. Words that many
examples have would make long postings; they form a matrix, by which many texts are multiplied at once.
So the cosine neighbours are exact, for whole texts. Each neighbour votes, much more if it is almost equal to the text;
the share of toxic examples is the starting score, and the whole score of texts without a known word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.llm.samples import labelled_sample
from wattscope.llm.search import term_counts
from wattscope.llm.tables import schema_of, with_columns
from wattscope.llm.texts import signed

#: Most labelled documents to learn from.
MOST_EXAMPLES = 4_000
NEIGHBOURS = 15
#: Examples per block, and blocks looked at before any is left out.
BLOCK, FIRST_BLOCKS = 64, 4
#: Weight of words that labels don't tell apart, and of the starting score among the votes.
OTHER_WORDS, PRIOR = 0.1, 0.2
#: Share of the examples from which on a word is frequent, and texts multiplied at once.
FREQUENT, TEXTS = 1 / 32, 256


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end in a row, and the number of places of each."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum())), sizes


@dataclass
class ExampleIndex:
    """Inverted index of examples. Word i has the segments firsts[i] to firsts[i + 1], one for each block that it is in.

    A frequent word has none, but a row of ``matrix``, whose number is in ``rows`` (-1: not frequent).
    """

    words: np.ndarray
    idf: np.ndarray
    ids: list
    toxic: np.ndarray
    base: float
    firsts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    blocks: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    peaks: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    examples: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    rows: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    matrix: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def fill(self, word: np.ndarray, example: np.ndarray, weight: np.ndarray) -> None:
        """Build the index from one entry per word of each example."""
        often = np.bincount(word, minlength=len(self.words)) >= max(2, FREQUENT * len(self.ids))
        self.rows = np.where(often, np.cumsum(often) - 1, -1)
        self.matrix = np.zeros((int(often.sum()), len(self.ids)), np.float32)
        dense = often[word]
        self.matrix[self.rows[word[dense]], example[dense]] = weight[dense]
        word, example, weight = word[~dense], example[~dense], weight[~dense]
        order = np.lexsort((example, word))
        word, self.examples, self.weights = word[order], example[order].astype(np.int32), weight[order].astype(np.float32)
        block = self.examples // BLOCK
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])]) if len(word) else np.zeros(0, np.int64)
        self.blocks, self.cuts = block[first], np.r_[first, len(word)]
        self.peaks = np.maximum.reduceat(self.weights, first) if len(first) else self.weights
        self.firsts = np.searchsorted(word[first], np.arange(len(self.words) + 1))

    def nearest(self, words: np.ndarray, values: np.ndarray, common: np.ndarray, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine to a vector, and these cosines, to six decimals; ties go to the first.

        ``common`` is what the vector's frequent words add to each example's cosine.
        """
        rare = self.rows[words] < 0
        words, values = words[rare], values[rare]
        segments, sizes = _ranges(self.firsts[words], self.firsts[words + 1])
        value, block = np.repeat(values, sizes), self.blocks[segments]
        starts = np.arange(0, len(self.ids), BLOCK)
        bounds = np.maximum.reduceat(common, starts) + np.bincount(block, value * self.peaks[segments], len(starts))
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        for wanted in (first, ~first):
            if len(found) == most:
                wanted = wanted & (bounds >= cosine[-1] - 1e-5)
            use = wanted[block]
            places, sizes = _ranges(self.cuts[segments[use]], self.cuts[segments[use] + 1])
            sums = np.bincount(self.examples[places], np.repeat(value[use], sizes) * self.weights[places], len(self.ids)) + common
            sums = np.round(sums, 6)
            hit = np.flatnonzero((sums >= (cosine[-1] if len(found) == most else 1e-6)) & np.repeat(wanted, BLOCK)[: len(sums)])
            found, cosine = np.r_[found, hit], np.r_[cosine, sums[hit]]
            if len(found) > most:
                least = np.partition(cosine, -most)[-most]
                found, cosine = found[cosine >= least], cosine[cosine >= least]
            best = np.lexsort((found, -cosine))[:most]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """Score of each text from its index words and their counts, and the neighbours that gave it."""
        for lo in range(0, len(texts), TEXTS):
            part = texts[lo : lo + TEXTS]
            vectors = [(1 + np.log(counts)) * self.idf[words] for words, counts in part]
            vectors = [v / np.sqrt(v @ v) if len(v) else v for v in vectors]
            dense = np.zeros((len(part), len(self.matrix)), np.float32)
            for k, ((words, _), vector) in enumerate(zip(part, vectors, strict=True)):
                rows = self.rows[words]
                dense[k, rows[rows >= 0]] = vector[rows >= 0]
            common = dense @ self.matrix
            for (words, _), vector, own in zip(part, vectors, common, strict=True):
                if not len(words):
                    yield self.base, np.zeros(0, np.int64)
                    continue
                found, cosine = self.nearest(words, vector, own)
                votes = cosine**2 / np.maximum(1.02 - cosine, 0.02)
                yield float((votes @ self.toxic[found] + PRIOR * self.base) / (votes.sum() + PRIOR)), found


def _index_words(column: pa.Array, known: np.ndarray) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For slices of texts: of each text, its distinct index words and their counts."""
    for _, terms, counts, row, n in term_counts(column):
        place = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
        hit = known[place] == terms if len(known) else np.zeros(len(terms), bool)
        place, counts = place[hit], counts[hit]
        cuts = np.searchsorted(row[hit], np.arange(len(n) + 1)).tolist()
        yield [(place[a:b], counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _told_apart(df: np.ndarray, toxic: np.ndarray, n: int, t: float) -> np.ndarray:
    """Which words and labels depend on each other beyond chance (chi-square), by the examples that have the word."""
    spread = df * (n - df) * t * (n - t)
    return n * (toxic * n - df * t) ** 2 > 4 * np.log(10.0 + n) * np.maximum(spread, 1e-9)


def index_examples(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> ExampleIndex:
    """Index all words of at most ``most`` labelled documents; ``labels`` has doc_id and label (1 toxic, 0 not).

    A document whose id repeats is as many examples. Without examples, every text scores 0.
    """
    sample = labelled_sample(docs, labels, most)
    kind = sample.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, terms, counts, row, n in term_counts(batch.column(2)):
                cuts = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (signed(terms), counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(n)), batch.column(1).slice(lo, len(n)), *lists], ["doc_id", "label", "words", "counts"])

    found = sample.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(run, f"doc_id {kind}, label int, words array<long>, counts array<long>")
    rows = found.orderBy("doc_id", "label", "words").toArrow().combine_chunks()  # ``most`` rows
    n, toxic = rows.num_rows, rows["label"].to_numpy().astype(np.float64)
    if not n:
        return ExampleIndex(np.zeros(0, np.uint64), np.zeros(0), [], toxic, 0.0)
    lists = [rows[c].combine_chunks() for c in ("words", "counts")]
    example = np.repeat(np.arange(n), np.diff(lists[0].offsets.to_numpy()))
    words, word = np.unique(lists[0].flatten().to_numpy().view(np.uint64), return_inverse=True)
    df = np.bincount(word, minlength=len(words)).astype(np.float64)
    telling = _told_apart(df, np.bincount(word, toxic[example], len(words)), n, toxic.sum())
    idf = np.log((2 + n) / (1 + df)) * np.where(telling, 1.0, OTHER_WORDS)
    weight = (1 + np.log(lists[1].flatten().to_numpy())) * idf[word]
    weight /= np.sqrt(np.bincount(example, weight**2, n))[example]

    # Examples with the same frequent words stand together, so that blocks differ in their largest weights.
    order = np.lexsort((-df[word], example))
    first = np.searchsorted(example[order], np.arange(n))
    sizes = np.bincount(example, minlength=n)
    marks = [np.where(sizes > k, word[order][np.minimum(first + k, len(order) - 1)] if len(order) else 0, -1) for k in range(3)]
    place = np.empty(n, np.int64)
    by_place = np.lexsort(marks[::-1])
    place[by_place] = np.arange(n)
    ids = rows["doc_id"].to_pylist()
    index = ExampleIndex(words, idf, [ids[i] for i in by_place], toxic[by_place], float(toxic.mean()))
    index.fill(word, place[example], weight)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """Score every whole text from 0 to 1: doc_id, score, evidence (ids of the nearest examples), and the columns ``also``.

    NULL, empty and wordless texts, and those without any example's word, get the share of toxic examples.
    Rows are scored one by one, so repeated rows and ids stay as they are, and equal texts score alike.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [found for texts in _index_words(batch.column(1), index.words) for found in index.score(texts)]
            evidence = pa.array([[index.ids[i] for i in found[:5]] for _, found in scored], pa.list_(batch.schema.field(0).type))
            added = [batch.column(0), pa.array([s for s, _ in scored], pa.float64()), evidence]
            yield pa.RecordBatch.from_arrays([*added, *batch.columns[2:]], ["doc_id", "score", "evidence", *also])

    return with_columns(docs, doc_id, text, also).mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>{schema_of(docs, also)}")
