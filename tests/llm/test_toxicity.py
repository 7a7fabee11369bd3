"""Nearest labelled examples against cosines of every pair, and texts that only a copy gives away."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from wattscope.llm import toxicity as X


def test_neighbours_equal_every_cosine(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(400)], k=rng.choice([3, 30, 200]))) for _ in range(300)]
    texts[10:14] = [texts[9]] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = X.index_examples(docs, spark.createDataFrame([(i, i % 7 == 0) for i in range(300)], "doc_id long, label boolean").selectExpr("doc_id", "int(label) label"))
    assert len(index.matrix) > 5 and len(index.blocks) > 100  # both kinds of words occur

    asked = [*texts[:20], *(" ".join(rng.choices(words, k=50)) for _ in range(20)), "w399 unheard", "unheard"]
    vectors = np.zeros((len(index.ids), len(index.words)))
    for row, doc in enumerate(index.ids):
        (known,) = next(X._index_words(pa.array([texts[doc]]), index.words))
        vectors[row, known[0]] = (1 + np.log(known[1])) * index.idf[known[0]]
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    found = [f for part in X._index_words(pa.array(asked), index.words) for f in index.score(part)]
    queries = [q for part in X._index_words(pa.array(asked), index.words) for q in part]
    for (terms, counts), (_, near) in zip(queries, found, strict=True):
        query = np.zeros(len(index.words))
        query[terms] = (1 + np.log(counts)) * index.idf[terms]
        cosine = vectors @ (query / max(np.sqrt(query @ query), 1e-9))
        best = np.sort(cosine[cosine > 1e-6])[::-1][: X.NEIGHBOURS]
        assert len(near) == len(best) and np.allclose(cosine[near], best, atol=2e-6)


def test_a_copy_of_a_toxic_text_is_toxic(spark):
    """The words are invented; nothing but the whole text tells the toxic one."""
    rng = random.Random(6)
    words = [f"v{k}" for k in range(80)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    rows = [*enumerate(texts), (900, texts[5]), (901, None), (902, "?"), (900, texts[5])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, extra double")
    labels = spark.createDataFrame([(i, int(i == 5)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, label int")
    index = X.index_examples(docs, labels)
    scores = X.score_toxicity(docs, index, also=["extra"]).collect()
    assert Counter(r["doc_id"] for r in scores if r["score"] >= 0.5) == {5: 1, 900: 2}
    assert {r["score"] for r in scores if r["doc_id"] in (901, 902)} == {index.base}


def test_no_examples_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    index = X.index_examples(docs, none)
    assert [r["score"] for r in X.score_toxicity(docs, index).collect()] == [0.0]
    assert X.score_toxicity(docs.limit(0), index).collect() == []
