"""Which documents the language stage keeps."""

import random

import corpus_pipeline

WORDS = {
    "en": "the of and thing reading house water with".split(),
    "de": "der die und schön straße wässer über nicht".split(),
    "fr": "le les et chose maison être où avec".split(),
}


def documents(spark, labelled):
    """Texts of random words and, with ids from 1000 on, unreadable ones; all are made up for the test."""
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(WORDS[lang], k=rng.choice([1, 3, 90]))), lang if labelled else None) for i in range(300) for lang in [rng.choice(sorted(WORDS))]]
    docs += [(900, " ".join(WORDS["en"] * 9 + WORDS["de"] * 9), None), (901, "Привет", None), (902, "ok", None)]
    docs += [(1000, None, None), (1001, "12 34 !", None)]
    docs += [(1002, "".join(rng.choices("БГДЖЗИЙЛПФЦЧШЩЪЫЬЭЮЯ", k=900)), None)] if labelled else []
    return spark.createDataFrame(docs, "doc_id long, text string, lang string")


def test_language_stage_keeps_readable_texts(spark):
    for labelled in (True, False):
        docs = documents(spark, labelled)
        kept = sorted(r.doc_id for r in corpus_pipeline.drop_unreadable(spark, docs, "").collect())
        assert kept == [*range(300), 900, 901, 902], labelled
