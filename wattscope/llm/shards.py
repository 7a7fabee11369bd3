"""Even shards by a k-d tree over document metadata, in DataFrame operations throughout.

Every document is a point with one coordinate per metadata dimension and its bytes as weight. The
tree cuts the widest dimension of each node at its weighted median, again and again, until a leaf
holds the target bytes; leaves are the shards. Documents with equal text are one point and stay
together; only a text whose copies outweigh ``WHOLE`` of a shard may be cut, between its copies.

A cut is found digit by digit: each pass sums the weights of up to 4096 ranges per node and narrows
every cut to one of them. So the driver sees a bounded number of sums, whatever the input.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattscope.llm.tables import stored

#: Share of a shard that the copies of one text may weigh and still never be separated.
WHOLE = 0.02
#: A position has 20 bits of its dimension, 28 of the text's hash and 12 to tell copies apart.
DIGIT, DIGITS = 12, 5
#: Rows that one task numbers at a time, on average.
RUN_ROWS = 50_000


def _points(docs: DataFrame, shards: int | None, target_bytes: int | None) -> tuple[DataFrame, int]:
    """doc_id, size, text_crc32 and one position per dimension; and the number of shards."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id", "lang", "source", (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("text_key"),
    )
    rows = stored(rows, "shard-rows")
    texts = rows.groupBy("text_key").agg(F.sum("size").alias("weight"), F.min("lang").alias("lang"), F.min("source").alias("source"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, ceil(total / target_bytes))

    def scaled(code: Column) -> Column:
        return F.least(F.lit((1 << 20) - 1), F.floor(code)).cast("long")

    def category(name: str) -> Column:
        return scaled(F.crc32(F.coalesce(F.col(name), F.lit("")).cast("binary")) / 4096)

    copy = F.when(F.col("weight") > WHOLE * total / shards, F.pmod(F.xxhash64("doc_id"), F.lit(4096))).otherwise(0)
    tail = F.shiftleft(F.shiftrightunsigned("text_key", 36), 12) + copy
    dims = [scaled(F.log2("size") * 32768), category("lang"), category("source")]
    joined = rows.drop("lang", "source").join(texts, "text_key")
    positions = [(F.shiftleft(d, 40) + tail).alias(f"at{k}") for k, d in enumerate(dims)]
    return stored(joined.select("doc_id", "size", "text_crc32", *positions), "shard-points"), shards


def _by_node(values: dict[int, object], otherwise: object = None) -> Column:
    out = F.lit(otherwise)
    for node, value in values.items():
        out = F.when(F.col("node") == node, value).otherwise(out)
    return out


def _cuts(points: DataFrame, wanted: dict[int, float]) -> dict[int, int]:
    """Position in each node before which about the wanted weight lies; points have node, at, size."""
    low = dict.fromkeys(wanted, 0)
    before = dict.fromkeys(wanted, 0.0)
    for digit in range(DIGITS - 1, -1, -1):
        shift = DIGIT * digit
        inside = F.shiftright("at", shift + DIGIT) == _by_node({n: F.lit(v >> (shift + DIGIT)).cast("long") for n, v in low.items()})
        sums = points.filter(inside).groupBy("node", F.shiftright("at", shift).alias("cell")).agg(F.sum("size").alias("size")).collect()
        cells: dict[int, list[tuple[int, int]]] = {}
        for r in sums:
            cells.setdefault(r["node"], []).append((r["cell"], r["size"]))
        for node, found in cells.items():
            for cell, size in sorted(found):
                low[node] = cell << shift
                if before[node] + size > wanted[node]:
                    if digit == 0 and wanted[node] - before[node] > size / 2:
                        low[node] = (cell + 1) << shift
                    break
                before[node] += size
            else:
                low[node] = (max(found)[0] + 1) << shift
    return low


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Deal all documents into shards of near equal bytes: doc_id, size, text_crc32, shard, slot.

    Give the number of ``shards``, or ``target_bytes`` for one. ``docs`` has doc_id, text, lang and
    source. A document's size is its text's UTF-8 bytes plus one; NULL texts and metadata count as
    empty. ``slot`` numbers a shard's documents from 0 without gaps. Rows may repeat, and a row
    without an id gets its place like any other.
    """
    points, shards = _points(docs, shards, target_bytes)
    leaves = {0: (0, shards)}  # node: first shard and number of shards
    points = points.withColumn("node", F.lit(0))
    while any(n > 1 for _, n in leaves.values()):
        open_nodes = {k: v for k, v in leaves.items() if v[1] > 1}
        sides = [f(F.shiftright(f"at{k}", 40)).alias(f"{name}{k}") for k in range(3) for name, f in (("lo", F.min), ("hi", F.max))]
        seen = {r["node"]: r for r in points.groupBy("node").agg(F.sum("size").alias("size"), *sides).collect()}
        open_nodes = {k: v for k, v in open_nodes.items() if k in seen}
        if not open_nodes:
            break
        widest = {n: max(range(3), key=lambda k, r=seen[n]: r[f"hi{k}"] - r[f"lo{k}"]) for n in open_nodes}
        at = _by_node({n: F.col(f"at{k}") for n, k in widest.items()})
        wanted = {n: seen[n]["size"] * (count // 2) / count for n, (_, count) in open_nodes.items()}
        cuts = _cuts(points.filter(F.col("node").isin(list(open_nodes))).select("node", at.alias("at"), "size"), wanted)
        after = F.when(at >= _by_node({n: F.lit(c).cast("long") for n, c in cuts.items()}), 1).otherwise(0)
        points = stored(points.withColumn("node", 2 * F.col("node") + after), "shard-nodes")
        leaves = {
            2 * n + side: (first + side * (count // 2), count - count // 2 if side else count // 2) if count > 1 else (first, 1)
            for n, (first, count) in leaves.items() for side in (0, 1) if count > 1 or not side
        }
    shard = _by_node({n: F.lit(first) for n, (first, _) in leaves.items()}, 0).cast("int")
    return _numbered(points.select("doc_id", "size", "text_crc32", shard.alias("shard")))


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard in runs, so that no task sorts a whole shard."""
    runs = placed.count() // RUN_ROWS + 1
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    sizes = placed.groupBy("shard", "run").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("run").rowsBetween(W.unboundedPreceding, -1))
    offsets = sizes.select("shard", "run", F.coalesce(before, F.lit(0)).alias("offset"))
    within = F.row_number().over(W.partitionBy("shard", "run").orderBy("doc_id"))
    return placed.withColumn("within", within).join(offsets, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")
    )
