"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, tables_dir) and returns a table, which is written before the next
stage reads it. All but the last return the columns of ``docs``, whatever they are besides doc_id,
text and, for the language stage, lang. NULL texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.llm import encoding, language, toxicity
from wattscope.llm.near_duplicates import near_duplicates
from wattscope.llm.overlap import benchmark_overlap, contaminated
from wattscope.llm.tables import stored, table


def _judged(docs: DataFrame, judge, keep: Column) -> DataFrame:
    """Rows of ``docs`` that a judge of whole texts keeps; they pass through it, so nothing is joined."""
    names = [f"column_{k}" for k in range(len(docs.columns))]
    plain = docs.toDF(*names)
    found = judge(plain, names[docs.columns.index("doc_id")], names[docs.columns.index("text")], names)
    return found.filter(keep).select(*names).toDF(*docs.columns)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples find toxic go."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    index = toxicity.index_examples(docs, labels)
    return _judged(docs, lambda df, i, t, also: toxicity.score_toxicity(df, index, i, t, also), F.col("score") < 0.5)


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a letter go, and long ones that show no sign of any language the corpus is labelled with.

    Short texts stay, as they may be too short to tell; without labels, every text with a letter stays.
    """
    model = language.fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return _judged(docs, lambda df, i, t, also: language.identify_languages(df, model, i, t, also), F.col("readable"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-equal texts stays, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which a twentieth or more repeats benchmark passages go."""
    found = benchmark_overlap(docs, table(spark, tables_dir, "benchmark"))
    return _without(docs, contaminated(found).filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    return encoding.encode_texts(docs, encoding.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
