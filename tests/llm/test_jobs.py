"""The corpus jobs over small tables made up for the test, each against a plain reading of its rule."""

import hashlib
import math
import os
import random
import re
import struct
import zlib

import pytest
import tokenizers
from pyspark.sql import functions as F

from wattscope.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"
SPACED = r"[^\x20\x09-\x0D]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Words are invented; 'vile' marks the texts labelled toxic."""
    rng = random.Random(11)
    words = {"en": "the of and thing reading house water".split(), "de": "der die und schön straße wässer über".split()}
    items = [(i, " ".join(f"item{i}x{k}" for k in range(n))) for i, n in enumerate([20, 14, 13, 5, 1])] + [(5, None), (6, " ")]
    docs, labels = [], []
    for i in range(400):
        lang = rng.choice(["en", "de"])
        text = rng.choices(words[lang], k=rng.randrange(1, 80))
        if i % 9 == 0:
            text.insert(rng.randrange(len(text)), "Vile,")
        if i % 7 == 0:
            text[1:1] = (items[i % 5][1] or "").upper().split()
        labels.append((i, 1, int(i % 9 == 0)))
        docs.append((i, " ".join(text), lang, f"s{i % 3}", None, 0.5))
    odd = [None, "", " \n ", "123 456", "é", "|", "x" * 70_000, "der " * 30_000, docs[3][1], docs[3][1]]
    docs += [(1000 + 3 * i, t, None, None, None, None) for i, t in enumerate(odd)]
    rng.shuffle(docs)
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = [None, "", "no host", "http://a.ORG/x?y", "https://www.example.org/es/1#t", "http://example.org/en/12", "http://myexample.com/fr/", "http://x.com/de/5?a", "http://x.net", "ftp://b.com#/de/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder, {d[0]: d for d in docs}, items


def by_id(df):
    rows = df.collect()
    out = {r[0]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_benchmark_contamination(spark, corpus):
    folder, docs, items = corpus
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, text in items:
        w = re.findall(pattern, lowered(text))
        for k in range(max(1, len(w) - 12)) if w else []:
            windows.setdefault(tuple(w[k : k + 13]), set()).add(i)
    out = by_id(jobs.benchmark_contamination(spark, folder))
    assert out.keys() == docs.keys()
    for i, r in out.items():
        w, hit, found = re.findall(pattern, lowered(docs[i][1])), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[k : k + n]) in windows and k + n <= len(w):
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert r[1:] == (len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w))


def test_encodings(spark, corpus):
    folder, docs, _ = corpus
    library = {n: tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")}
    trips, files = by_id(jobs.encoding_round_trip(spark, folder)), by_id(jobs.token_file_index(spark, folder))
    start = 0
    for i in sorted(docs):
        ids = library["word_bpe_49k.json"].encode(docs[i][1] or "", add_special_tokens=False).ids
        text = library["word_bpe_49k.json"].decode(ids, skip_special_tokens=False)
        assert trips[i][1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        ids = [*library["byte_bpe_50k.json"].encode(docs[i][1] or "", add_special_tokens=False).ids, 0]
        assert files[i][1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_edit_fingerprints(spark, corpus):
    folder, docs, _ = corpus
    out, order = by_id(jobs.edit_fingerprints(spark, folder)), sorted(docs)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, later = docs[i][1] or "", docs[following][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + later[:half]
        assert (out[i].n_chars, out[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same = bin(int(out[i].fingerprint, 16) ^ int(out[following].fingerprint, 16)).count("1")
        assert out[i].near_next == pytest.approx(1 - same / 256)
    assert out[1024].fingerprint == out[1027].fingerprint == out[3].fingerprint


def test_even_shards(spark, corpus):
    folder, docs, _ = corpus
    out = by_id(jobs.even_shards(spark, folder, shards=4))
    assert {i: (r.size, r.text_crc32) for i, r in out.items()} == {i: (len((d[1] or "").encode()) + 1, zlib.crc32((d[1] or "").encode())) for i, d in docs.items()}
    slots = {}
    for r in out.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_probabilities(spark, corpus):
    folder, docs, _ = corpus
    tokens = {i: [*re.findall(SPACED, lowered(d[1])), None] for i, d in docs.items()}
    aside = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    counts = {}
    for i, found in tokens.items():
        for t in found if not aside[i] else []:
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    out = by_id(jobs.text_probabilities(spark, folder))
    for i, r in out.items():
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i])
        assert r[1:5] == (aside[i], len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
    held = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_held_out_accuracy(spark, corpus):
    folder, docs, _ = corpus
    toxic = by_id(jobs.toxicity_scores(spark, folder))
    assert all(r.predicted == int(i % 9 == 0) for i, r in toxic.items() if i < 1000 and r.held_out)
    langs = by_id(jobs.document_languages(spark, folder))
    assert all(langs[i].lang_pred == "und" for i in (1000, 1003, 1006, 1009, 1015))
    held = [langs[i].lang_pred == d[2] for i, d in docs.items() if i < 1000 and langs[i].held_out and len(d[1].split()) > 4]
    assert sum(held) >= 0.97 * len(held)


def test_url_verdicts(spark, corpus):
    got = {i: (r.host, r.path, r.rule, r.verdict) for i, r in by_id(jobs.url_verdicts(spark, corpus[0])).items()}
    assert all(got[i][:3] == ("", "", None) for i in (0, 1, 2))
    assert got[3] == ("a.org", "/x", "org/", "allow")
    assert got[4] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[5] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[6] == ("myexample.com", "/fr/", "com/fr/", "allow")
    assert got[7] == ("x.com", "/de/5", "com/de/", "block")
    assert got[8][:3] == ("x.net", "", None) and got[9][:3] == ("b.com", "", None)


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "benchmark", "labels", "pages"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        jobs.near_duplicate_groups, jobs.benchmark_contamination, jobs.encoding_round_trip, jobs.token_file_index, jobs.edit_fingerprints,
        jobs.even_shards, jobs.url_verdicts, jobs.toxicity_scores, jobs.document_languages, jobs.text_probabilities,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
