"""Groups of near-duplicate texts: similarity sketches, banding, exact verification.

1. Every text becomes its set of word shingles, a sketch of it (see ``sketches``) and one key per
   band of the sketch. Two sets of similarity 0.8 share a band with a probability above 0.99996.
2. Texts with equal sets are one class from here on, however many copies there are.
3. Classes that share bands form *neighbourhoods*, found as connected components of star-shaped
   links, so a band with many classes adds one link per class and never pairs.
4. Only texts in neighbourhoods are read again. Each neighbourhood is compared exactly, on full sets.
   A large one is dealt out in blocks: every block meets the first one, which joins most members;
   then only members outside the largest group found so far meet all blocks. Pairs left out are
   those already joined, so no link that matters is lost, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.llm.components import connected_components
from wattscope.llm.membership import listed_rows
from wattscope.llm.sketches import MAX_ROWS, Sets, band_keys, set_keys, shingle_sets, similarity_sketches
from wattscope.llm.tables import stored
from wattscope.llm.texts import signed, text_slices

BANDS, DEPTH = 56, 8
#: A block of a large neighbourhood has about this many texts, and this many shingles, at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000


def _sketch_task(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), most_rows=MAX_ROWS):
                sets = shingle_sets(part, words)
                keys = signed(band_keys(similarity_sketches(sets, BANDS * DEPTH), BANDS))
                ends = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.lo, part.hi - part.lo),
                        pa.array(sets.sizes.astype(np.int64)),
                        pa.array(signed(set_keys(sets, 1))),
                        pa.array(signed(set_keys(sets, 2))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))),
                    ],
                    ["doc_id", "n_shingles", "set_key", "set_check", "bands"],
                )

    return run


def _intersections(sets: Sets) -> np.ndarray:
    """Number of common elements of every two sets, by products of 0/1 matrices."""
    n = len(sets.sizes)
    out = np.zeros((n, n), np.float32)
    row = np.repeat(np.arange(n), sets.sizes)
    order = np.argsort(sets.elements, kind="stable")
    ranked = sets.elements[order]
    column = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]]) - 1 if len(ranked) else np.zeros(0, np.int64)
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    column, row_of = column[shared], row[order][shared]
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            present = np.zeros((n, min(width, int(column[b - 1]) - k * width + 1)), np.float32)
            present[row_of[a:b], column[a:b] - k * width] = 1
            out += present @ present.T
    sizes = sets.sizes
    out[np.arange(n), np.arange(n)] = sizes
    return out


def _groups(linked: np.ndarray) -> np.ndarray:
    """Lowest row number reachable from each row of a symmetric 0/1 matrix."""
    label = np.arange(len(linked))
    seen = np.zeros(len(linked), bool)
    for i in range(len(linked)):
        if seen[i]:
            continue
        front = np.zeros(len(linked), bool)
        front[i] = True
        while front.any():
            seen |= front
            label[front] = i
            front = linked[front].any(axis=0) & ~seen
    return label


def _compare_task(words: int, percent: int):
    """Compare the texts of each cell with one another; rows come sorted by cell."""

    def compared(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        order = pa.compute.sort_indices(ids)
        ids, texts = ids.take(order), texts.take(order)
        parts = [shingle_sets(part, words) for part in text_slices(texts, most_rows=MAX_ROWS)]
        sizes = np.concatenate([p.sizes for p in parts])
        sets = Sets(np.concatenate([p.elements for p in parts]), np.r_[0, np.cumsum(sizes)])
        common = _intersections(sets).astype(np.float64)
        union = sizes[:, None] + sizes[None, :] - common
        label = _groups((100 * common >= percent * union) & (sizes > 0)[:, None])
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, texts = None, [], []
        for batch in batches:
            cells = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True]) if len(cells) else []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if cells[a] != cell and ids:
                    yield compared(pa.concat_arrays(ids), pa.concat_arrays(texts))
                    ids, texts = [], []
                cell = cells[a]
                ids.append(batch.column(1).slice(a, b - a))
                texts.append(batch.column(2).slice(a, b - a).cast(pa.large_string()))
        if ids:
            yield compared(pa.concat_arrays(ids), pa.concat_arrays(texts))

    return run


def _compare(cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of each text to the smallest id that its cell joins it with."""
    kind = cells.schema["doc_id"].dataType.simpleString()
    return (
        cells.select("cell", "doc_id", "text").repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_compare_task(words, percent), f"a {kind}, b {kind}")
    )


def _large_neighbourhoods(large: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within neighbourhoods of several blocks."""
    everyone = F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("block")))
    first = stored(
        _compare(large.withColumn("part", everyone).withColumn("cell", F.xxhash64("area", "part")), words, percent), "near-first-links"
    )
    known = large.select("doc_id", "area").join(connected_components(first).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    known = stored(known.select("doc_id", "area", F.coalesce("root", "doc_id").alias("root")), "near-first-groups")
    largest = known.groupBy("area", "root").count().groupBy("area").agg(F.max_by("root", "count").alias("main"))
    rest = known.join(largest, "area").filter("root <> main").select("area", "doc_id")
    shares = rest.groupBy("area").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("shares"))
    open_areas = stored(large.join(shares, "area").join(rest.withColumn("outside", F.lit(True)), ["area", "doc_id"], "left"), "near-open")
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("shares")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    all_shares = F.sequence(F.lit(0), F.col("shares") - 1)
    guests = open_areas.filter("outside").withColumn("share", share).withColumn("part", F.explode(all_blocks))
    hosts = open_areas.withColumn("share", F.explode(all_shares)).withColumn("part", F.col("block"))
    columns = ["doc_id", "text", F.xxhash64("area", "part", "share").alias("cell")]  # each block meets each share of the rest
    met = guests.filter("part <> block").select(*columns).union(hosts.select(*columns))
    return first.union(_compare(met, words, percent))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Put each document into the group of documents that links of near-equal texts reach.

    Two documents are linked if their sets of ``words``-word shingles have at least ``percent`` per
    cent of their union in common. Words lie between white space; A-Z count as a-z. Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept (true for that one).

    A text with fewer words is one shingle; NULL, empty and blank texts have none and stay alone.
    Rows with the same ``doc_id`` count as one document; a row without one is linked with nothing,
    is its own group (NULL) and is kept.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = stored(
        docs.mapInArrow(
            _sketch_task(words), f"doc_id {kind}, n_shingles long, set_key long, set_check long, bands array<long>"
        ),
        "near-sketches",
    )
    filled = sketched.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_key", "set_check", "n_shingles").agg(F.min("doc_id").alias("first_id")), "near-classes")

    banded = filled.dropDuplicates(["set_key"]).select("set_key", F.explode("bands").alias("key")).repartition("key")
    shared = banded.groupBy("key").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).filter("least < most")
    stars = banded.join(shared.select("key", "least"), "key").filter("set_key > least").select("set_key", "least").distinct()
    areas = connected_components(stars).select(F.col("node").alias("set_key"), F.col("root").alias("area"))
    areas = areas.union(areas.select(F.col("area").alias("set_key"), "area").distinct())

    members = stored(classes.join(areas, "set_key").select(F.col("first_id").alias("doc_id"), "area", "n_shingles"), "near-members")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    plan = members.groupBy("area").agg(blocks.alias("blocks"))
    members = members.join(plan, "area").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    texts = stored(listed_rows(docs, members, "doc_id").join(members.drop("n_shingles"), "doc_id"), "near-texts")

    links = stored(_compare(texts.filter("blocks = 1").withColumn("cell", F.col("area")), words, percent), "near-links")
    large = texts.filter("blocks > 1")
    if not large.isEmpty():
        links = links.union(_large_neighbourhoods(large, words, percent))
    roots = connected_components(links)

    grouped = classes.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", "set_check", F.coalesce("root", "first_id").alias("component_id")
    )
    return (
        sketched.drop("bands").join(grouped, ["set_key", "set_check"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
