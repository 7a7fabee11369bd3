"""Labelled examples for fitting a classifier: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.llm.tables import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents with their texts: doc_id, label, text.

    ``labels`` has doc_id and label; rows with a NULL in either are left out. Which ones are taken
    depends on their ids alone. Only ``most`` ids are joined with the documents.
    """
    chosen = labels.filter("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = stored(chosen.dropDuplicates(["doc_id"]), "label-sample")
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")


def part_of(doc_id: str, parts: int) -> Column:
    """A repeatable part number from 0 to parts - 1 for each id, from its decimal digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
