"""The byte-pair transducers against the tokenizers library, over texts made up for the test."""

import os
import random

import pytest
import tokenizers

from wattscope.llm.bpe import BytePairs, TextDecoder, TextEncoder

ALPHABET = "aeiou thnsr'smdlvABCÄßéñİΣσςﬁ  \t\n \u0085 ​.,!?_-$%#19٣½Ⅷ中文日本한글̧́é😀👩‍🚀﻿\x00\x1c"


def texts(seed):
    rng = random.Random(seed)
    out = ["", " ", "'s 're I'll they'VE 'tis ''s", "don't  stop\n\n now ", "<|endoftext|>", "a<|endoftext|> b <|startoftext|>'s", "'<|endoftext|>s"]
    out += ["".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(3000)]
    out += ["".join(rng.choices("abcdefghinorstuE", k=9000)), "a" * 7001, "lying" * 2000, "é" * 5000]
    return out


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, encoding="utf-8") as f:
        return tokenizers.Tokenizer.from_file(path), BytePairs(f.read())


def test_same_ids_and_same_text(both):
    library, pairs = both
    encoder, decoder = TextEncoder(pairs), TextDecoder(pairs)
    rows = texts(1)
    ids, ends = encoder.encode(rows)
    for text, a, b in zip(rows, ends[:-1], ends[1:], strict=True):
        own = ids[a:b].tolist()
        assert own == library.encode(text, add_special_tokens=False).ids, repr(text[:60])
        decoded = "".join(decoder.feed([i]) for i in own) if len(own) < 50 else decoder.feed(own)
        assert decoded + decoder.finish() == library.decode(own, skip_special_tokens=False), repr(text[:60])


def test_emitted_tokens_are_final(both):
    """Tokens with the lookahead behind them stay, whatever follows."""
    _, pairs = both
    rng = random.Random(2)
    for _ in range(20):
        word = "".join(rng.choices(rng.choice(["in", "tha", "lying", "banknote", "DRAGONS"]), k=3 * pairs.lookahead))
        whole = pairs.merged(pairs.symbols(word))
        assert list(pairs.stream(iter(pairs.symbols(word)))) == whole
        part = pairs.merged(pairs.symbols(word)[: 2 * pairs.lookahead])
        certain, left = 0, 2 * pairs.lookahead
        for token in part:
            left -= pairs.width(token)
            if left < pairs.lookahead:
                break
            certain += 1
        assert part[:certain] == whole[:certain]


def test_small_table_gives_the_same(both):
    library, pairs = both
    encoder = TextEncoder(pairs)
    encoder.cache.__init__(pairs.encode_words, slots=64, arena=2000)
    for text in texts(3)[:800]:
        ids, _ = encoder.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
