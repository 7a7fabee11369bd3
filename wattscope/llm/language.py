"""Language identification by sparse logistic regression on character n-grams.

A text is its TF-IDF vector of hashed runs of one to three characters. One weight vector per
language is learned by follow-the-regularised-leader with an elastic net, which leaves most weights
at zero; then one temperature is fitted on examples left aside, so that scores are honest
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.llm.encoding import strings
from wattscope.llm.pretokens import LETTER, character_classes, code_points
from wattscope.llm.samples import labelled_sample
from wattscope.llm.tables import schema_of, with_columns
from wattscope.llm.texts import text_slices

FEATURES = 1 << 13
#: Most labelled documents to learn from; their vectors are fitted on the driver.
MOST_EXAMPLES = 4000
UNDETERMINED = "und"
#: From so many n-grams on (about 300 characters), a text in a learned language shows signs of it.
LONG = 900
#: Signs of a language, from 0 to 1, that a long text needs to be readable.
LEAST_SIGNS = 0.1


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed 1-, 2- and 3-grams, one row per text, and whether a text has a letter."""
    points, edges = code_points([t.lower() for t in texts])
    n = len(texts)
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(edges))
    counts = np.zeros(n * FEATURES, np.int64)
    runs = np.zeros(len(points), np.uint32)
    for size in range(1, 4):
        runs = runs[: len(points) - size + 1] * np.uint32(0x01000193) + (points[size - 1 :] + np.uint32(size)) * np.uint32(0x9E3779B1)
        if len(runs):
            same = row[: len(runs)] == row[size - 1 :]
            place = row[: len(runs)] * FEATURES + ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(19))
            counts += np.bincount(place[same], minlength=n * FEATURES)
    letters = np.r_[0, np.cumsum(character_classes()[points] == LETTER)]
    return counts.reshape(n, FEATURES), letters[edges[1:]] > letters[edges[:-1]]


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_signs: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each language, one row per text."""
        return softmax((_vectors(counts, self.idf) @ self.weights + self.bias) / self.temperature)

    def signs(self, scores: np.ndarray) -> np.ndarray:
        """How clearly each text itself tells its language: 0 if it leaves all as likely as an empty text does, 1 if one is certain."""
        even = scores / softmax(self.bias / self.temperature)
        even /= even.sum(axis=1, keepdims=True)
        return 1 + (even * np.log(even + 1e-12)).sum(axis=1) / np.log(len(self.languages))

    def readable(self, counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """False for long texts without signs of any language. Of two languages, an even mix looks like neither, so three are needed."""
        if len(self.languages) < 3:
            return np.ones(len(counts), bool)
        return (counts.sum(axis=1) < LONG) | (self.signs(scores) >= self.least_signs)


def fit_leader(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, width: int, classes: int, passes: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow-the-regularised-leader over sparse rows (places, values); returns width x classes weights."""
    z, n = np.zeros((width, classes)), np.zeros((width, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2), 0)

    for _ in range(passes):
        for (at, values), label in zip(x, y, strict=True):
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / rate * w
            n[at] += squares
    return weights(slice(None))


def fit_languages(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> LanguageModel:
    """Learn from at most ``most`` labelled documents; ``labels`` has doc_id and label (a language name).

    A table without labelled texts gives a model without languages, which finds every text undetermined.
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                counts, _ = ngram_counts(strings(batch.column(1).slice(part.lo, part.hi - part.lo)))
                row, place = np.nonzero(counts)
                ends = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (place, counts[row, place])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.lo, part.hi - part.lo), *lists], ["label", "places", "counts"])

    sample = labelled_sample(docs, labels, most).select(F.col("label").cast("string"), "text", "doc_id")
    examples = sample.orderBy(F.xxhash64("doc_id", F.lit(1)), "text").select("label", "text").mapInArrow(sparse, "label string, places array<int>, counts array<int>").toArrow()
    names = sorted(set(examples["label"].to_pylist()))
    seen = np.zeros(FEATURES)
    rows = [(p.values.to_numpy(), c.values.to_numpy().astype(np.float32)) for p, c in zip(examples["places"], examples["counts"], strict=True)]
    for at, _ in rows:
        seen[at] += 1
    idf = (np.log((1 + len(rows)) / (1 + seen)) + 0.1).astype(np.float32)
    if not names:
        return LanguageModel([], idf, np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    label = np.array([names.index(v) for v in examples["label"].to_pylist()])
    scaled = []
    for at, counts in rows:
        v = np.log1p(counts) * idf[at]
        scaled.append((np.r_[at, FEATURES], np.r_[v / max(np.sqrt(v @ v), 1e-9), 1].astype(np.float32)))
    aside = np.arange(len(rows)) % 5 == 4
    learned = fit_leader([r for r, a in zip(scaled, aside, strict=True) if not a], label[~aside], FEATURES + 1, len(names))
    logits = np.array([v @ learned[at] for (at, v), a in zip(scaled, aside, strict=True) if a]).reshape(-1, len(names))
    heats = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(logits)), label[aside]] + 1e-12).sum() + 0.01 * abs(np.log(t)) for t in heats]
    model = LanguageModel(names, idf, learned[:-1].astype(np.float32), learned[-1].astype(np.float32), float(heats[int(np.argmin(losses))]))
    long = np.array([counts.sum() >= LONG for _, counts in rows])[aside]
    if len(names) > 2 and long.any():  # a model that hardly knows its own examples rejects nothing
        model.least_signs = min(LEAST_SIGNS, float(np.quantile(model.signs(softmax(logits[long] / model.temperature)), 0.01)) / 2)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score, readable, and the columns ``also``.

    A NULL text or one without any letter is ``und`` with score 0 and not readable; nor is a long text
    whose probabilities are about those of an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                counts, lettered = ngram_counts(strings(batch.column(1).slice(part.lo, part.hi - part.lo)))
                readable = lettered.copy()
                names, best = np.full(len(counts), UNDETERMINED, object), np.zeros(len(counts))
                if model.languages:
                    scores = model.scores(counts)
                    names[lettered] = np.array(model.languages, object)[scores.argmax(axis=1)][lettered]
                    best[lettered] = scores.max(axis=1)[lettered]
                    readable &= model.readable(counts, scores)
                rest = [c.slice(part.lo, part.hi - part.lo) for c in (batch.column(0), *batch.columns[2:])]
                yield pa.RecordBatch.from_arrays(
                    [rest[0], pa.array(names, pa.string()), pa.array(best), pa.array(readable), *rest[1:]], ["doc_id", "lang_pred", "score", "readable", *also]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return with_columns(docs, doc_id, text, also).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, readable boolean{schema_of(docs, also)}")
