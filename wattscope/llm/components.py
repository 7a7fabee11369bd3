"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches: ``node``, ``root``.

    ``links`` has two columns of one orderable type. Links with a NULL end and links of a node to
    itself are ignored. Every pass rewrites the links as stars around ever smaller nodes, with
    aggregates and joins only, so no task ever holds a component; the passes end when the links
    no longer change, after a number of passes that grows with the logarithm of the graph's size.
    """
    a, b = links.columns
    now = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b"), "links")  # each pass reads them often
    before = None
    while True:
        now = stored(_small_star(_large_star(now)), "links")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
