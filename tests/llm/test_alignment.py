"""Token alignment against one text at a time, tokenized by the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from wattscope.llm import alignment as AL
from wattscope.llm import encoding, token_files
from wattscope.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: control strings as plain text, odd white space, and characters that one side changes.
ODD = [
    None, "", " ", "  a  b ", "\n\n x\t y  \n", "<|endoftext|> <s> </s> <unk>", "▁x ▁", "é ﬁ ½", "\x00a\x00 b", "日本語 日本", "😀😀 😀", " " * 100,
    "a" * 3000, "= " * 50, "x　y", "\r\n a", "<0x41> <|im_end|>", "﻿ x", "1234567890 12 3.14",
]


def ends(parts):
    return np.cumsum([len(p) for p in parts]).tolist()


def expected(texts):
    a_side = Tokenizer.from_file(os.path.join(FOLDER, token_files.BYTE_VOCABULARY))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, AL.PIECE_MODEL))
    octet = {c: b for b, c in enumerate(byte_letters())}
    rows, links, count = [], [], Counter()
    for text in texts:
        linked, groups, ids_a, ids_b = Counter(), [], [], []
        if text:
            ids_a, ids_b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
            a = [bytes(octet[c] for c in a_side.id_to_token(i)) for i in ids_a]
            b = [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if not b"".join(a) == b"".join(b) == (" " + text).encode():
                ids_a = ids_b = a = b = []
            i = j = 0
            for cut in sorted({*ends(a)} & {*ends(b)}):
                k, m = ends(a).index(cut) + 1, ends(b).index(cut) + 1
                groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
                linked.update((x, y) for x in ids_a[i:k] for y in ids_b[j:m])
                i, j = k, m
        count.update(linked.keys())
        links.append(linked)
        rows.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    top = defaultdict(int)
    for (x, _), n in count.items():
        top[x] = max(top[x], n)
    return [
        (*r[:3], linked.total(), sum(n for p, n in linked.items() if count[p] == top[p[0]]), sum(n * count[p] for p, n in linked.items()), r[3])
        for r, linked in zip(rows, links, strict=True)
    ], {(*p, n, n == top[p[0]]) for p, n in count.items()}


def test_equals_one_text_at_a_time(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "Straße", "tokenizer's", "unaligned", "x=1;", "naïve", "12,345", "\n", "  "]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, run int").repartition(5)
    monkeypatch.setattr(AL, "RUN_PAIRS", 100)
    aligned = AL.align_tokenizers(docs, encoding.vocabulary(None, token_files.BYTE_VOCABULARY), AL.piece_model())
    rows, pairs = expected(texts)
    assert [tuple(r)[1:] for r in sorted(aligned.documents().collect())] == rows
    assert {tuple(r) for r in aligned.pairs().collect()} == pairs


def test_large_groups_are_counted_by_distinct_ids():
    group = np.zeros(300, np.int64)
    ids_a, ids_b = np.arange(300) % 3, np.arange(300) % 2
    _, pairs, times = AL._products(group, ids_a, group, ids_b, 1)
    assert len(pairs) == 6 and set(times) == {100 * 150}


def test_no_documents(spark):
    aligned = AL.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), encoding.vocabulary(None, token_files.BYTE_VOCABULARY), AL.piece_model())
    assert aligned.documents().collect() == [] and aligned.pairs().collect() == []
