"""Ranked search against a plain scan of every document."""

import math
import random
import re
from collections import Counter

from wattscope.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def scan(docs, items, most):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, wanted in asked.items():
        found = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            found += [(-score, i is None, i)] if score else []
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:most])]
    return sorted(out, key=str)


def run(spark, docs, items, most):
    documents = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, search.search_documents(documents, wanted, most).collect()), key=str)


def test_equals_a_plain_scan(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Été", "日本", "A1"]
    docs = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.choice([1, 5, 40, 300])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(200)]  # copies, so that many scores are equal
    docs += [(2000, None), (2001, ""), (2002, "?! -"), (None, docs[7][1]), (None, "w1 w1"), (5, "w3"), (2003, "w2 " * 200_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)] + [(0, "w59 w58"), (None, "w1"), (90, None), (91, "unheard"), (92, docs[7][1])]
    monkeypatch.setattr(search, "BLOCK_TERMS", 100)  # several passes
    assert run(spark, docs, items, 20) == scan(docs, items, 20)


def test_nothing_to_search(spark):
    assert run(spark, [], [(1, "a")], 5) == []
    assert run(spark, [(1, "a")], [], 5) == []
    assert run(spark, [(1, None)], [(1, "a")], 5) == []
