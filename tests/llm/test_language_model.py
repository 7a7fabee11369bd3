"""The language model against a plain seating of one customer after another, and its laws."""

import math
import random
from collections import Counter

import pytest

from wattscope.llm.language_model import CONTEXT_STRENGTH, PARENT_STRENGTH, context_classes, score_texts

SCHEMA = "doc_id long, text string"


def made_up_texts(rng, n):
    """Each word is mostly followed by the next of its circle."""
    words = "one two three four five six".split()  # none of them share a restaurant
    out = []
    for _ in range(n):
        at, text = rng.randrange(6), []
        for _ in range(rng.randrange(1, 30)):
            text.append(words[at])
            at = (at + 1) % 6 if rng.random() < 0.8 else rng.randrange(6)
        out.append(" ".join(text))
    return out


def pairs_of(text):
    words = (text or "").lower().split()
    return list(zip(["<start>", *words], [*words, "<end>"], strict=True))


def discount_of(counts):
    one, two = (sum(c == k for c in counts) for k in (1, 2))
    return min(0.95, max(0.05, one / max(1, one + 2 * two)))


def plain_model(texts, sweeps, rng):
    """Log10 probabilities by Gibbs sweeps that seat every customer on its own."""
    counts = Counter(p for t in texts for p in pairs_of(t))
    customers, total = Counter(), sum(counts.values())
    words = Counter()
    for (before, word), n in counts.items():
        customers[before] += n
        words[word] += n
    tables, above, inner = Counter(before for before, _ in counts), len(words), discount_of(counts.values())
    chance, outer = {w: n / total for w, n in words.items()}, inner
    own, later, opened, kept = Counter(), Counter(), Counter(), 0

    def seats(n, pull, discount):
        t = 1
        for k in range(1, n):
            t += rng.random() < pull / (pull + k - discount * t)
        return t

    for sweep in range(sweeps):
        seated = {p: seats(n, (CONTEXT_STRENGTH + inner * tables[p[0]]) * chance[p[1]], inner) for p, n in counts.items()}
        guests, tables = Counter(), Counter()
        for (before, word), t in seated.items():
            guests[word] += t
            tables[before] += t
        pull = (PARENT_STRENGTH + outer * above) / (len(words) + 1)
        top = {w: seats(n, pull, outer) for w, n in guests.items()}
        above, outer = sum(top.values()), discount_of(guests.values())
        chance = {w: (n - outer * top[w] + pull) / (PARENT_STRENGTH + sum(guests.values())) for w, n in guests.items()}
        if sweep >= sweeps // 4:
            kept += 1
            own.update({p: n - inner * seated[p] for p, n in counts.items()})
            later.update(chance)
            opened.update(tables)

    def score(text):
        return sum(
            math.log10((own[u, w] / kept + (CONTEXT_STRENGTH + inner * opened[u] / kept) * later[w] / kept) / (CONTEXT_STRENGTH + customers[u]))
            for u, w in pairs_of(text)
        )

    return score


def test_plain_seating_gives_the_same_scores(spark):
    rng = random.Random(5)
    texts = made_up_texts(rng, 300)
    asked = [*made_up_texts(rng, 60), "", None, "One TWO", "one " * 40]
    plain = plain_model(texts, 200, rng)
    docs = spark.createDataFrame(list(enumerate(asked)), SCHEMA)
    out = score_texts(docs, spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert len(out) == len(asked)
    for r in out:
        assert r.score == pytest.approx(plain(asked[r.doc_id]), rel=0.03, abs=0.15)  # both are drawn; few tables decide on a rare pair
    assert sum(r.score for r in out) > 0.7 * sum(r.base_score for r in out)  # words follow from the ones before


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(6)
    texts = [*made_up_texts(rng, 200), *(" ".join(f"w{rng.randrange(400)}" for _ in range(50)) for _ in range(100))]
    docs, got = spark.createDataFrame(list(enumerate(texts)), SCHEMA), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got.append({r.doc_id: r.score for r in score_texts(docs.repartition(int(parts)), docs.filter("doc_id % 5 > 0")).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == pytest.approx(got[1], rel=1e-9)


def test_contexts_grow_with_the_corpus():
    sizes = [context_classes(10**k) for k in range(15)]
    assert sizes == sorted(sizes) and sizes[0] == 64 and sizes[9] > 8_000 and sizes[14] > 100 * sizes[9]
