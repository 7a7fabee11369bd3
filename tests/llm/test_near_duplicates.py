"""Near-duplicate groups against a plain comparison of all pairs of small texts."""

import random
import re

import pytest

from wattscope.llm import near_duplicates as nd


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(found[k : k + words]) for k in range(len(found) - words + 1)] or ([tuple(found)] if found else [])
        sets[i] = set(runs)
    root = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def family(rng, n, length, edits):
    base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [1000, 12])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    rng = random.Random(5)
    texts = [None, "", " \t ", "One", "one", "a B c", "A b  c", "Ünï cödé", "long " * 30_000]
    for _ in range(12):
        texts += family(rng, rng.randrange(2, 6), rng.choice([6, 40, 150]), 4)
    texts += family(rng, 120, 100, 8)
    texts += ["same words here again and again"] * 40
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df, words=4).collect()}
    assert out == brute(rows, 4, 80)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, bands string, area int")
    assert nd.near_duplicates(empty).count() == 0
    rows = [(None, "a b c d e f", "x", 1), (None, None, None, None), (3, "a b c d e f", "y", 2), (3, "a b c d e f", "y", 2)]
    out = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bands string, area int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True)]
