"""SimHash fingerprints of whole texts, and search for fingerprints that differ in few bits.

A text's terms are its distinct pairs of neighbouring words, weighted by 1 + ln(count). Every bit of
a term's hash votes with that weight for or against the bit of the fingerprint. Texts that share
much agree in many bits; unrelated ones in about half. A fingerprint depends on its text alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.llm.membership import listed_rows
from wattscope.llm.sketches import MAX_ROWS, shingle_sets
from wattscope.llm.tables import stored
from wattscope.llm.texts import mix, seeded, text_slices

BITS = 256
#: Fingerprints at most this many bits apart are near: texts with a cosine of about 0.99 or more.
RADIUS = 11
_VOTES = np.where(np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1, 1, -1).astype(np.float32)


def fingerprints_of(texts: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes per text; a text without words has no bit set."""
    rows = []
    for part in text_slices(texts, most_rows=MAX_ROWS // 4):
        terms = shingle_sets(part, 2)
        n = len(terms.sizes)
        place = np.repeat(np.arange(n) * 256, terms.sizes)
        weights = 1 + np.log(terms.counts)
        votes = np.empty((n, BITS), np.float32)
        for k, seed in enumerate(seeded(BITS // 64, 17)):
            octets = mix(terms.elements ^ seed).view(np.uint8).reshape(-1, 8)
            for j in range(8):
                tally = np.bincount(place + octets[:, j], weights, n * 256).reshape(n, 256).astype(np.float32)
                votes[:, 64 * k + 8 * j : 64 * k + 8 * j + 8] = tally @ _VOTES
        rows.append(np.packbits(votes > 0, axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, BITS // 8), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes().hex() for p in prints], pa.string())


def fingerprint_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, as hexadecimal digits: doc_id, fingerprint. NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _hex(fingerprints_of(batch.column(1)))], ["doc_id", "fingerprint"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fingerprint string")


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """Word, lowest bit and mask of each block: at least ``radius`` + 1 of them, so that one must be equal."""
    share = max(2, radius // 4 + 1)
    cuts = [64 * k // share for k in range(share + 1)]
    return [(w, low, (1 << high - low) - 1) for w in range(4) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def near_documents(prints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """For each row that ``asked`` selects, how many other rows have a fingerprint at most ``radius`` bits away.

    ``prints`` has the columns doc_id and fingerprint. Returns the selected rows with two more columns:
    near_docs, and nearest_doc, the id of the nearest of them (the smallest id if several are as near;
    another row with the same fingerprint comes first, and one that repeats the id, or has none, counts
    under the row's own id). Repeated rows count one by one.

    The 256 bits are cut into more than ``radius`` blocks, so near fingerprints agree in one block at
    least. Each block has a table with that block moved to the front as its key, and pairs that meet in
    several tables count in the first. All pairs within the radius are found. Equal fingerprints are
    looked up once for all their rows. A wider radius (15 at most) has shorter blocks, in which more
    unrelated fingerprints meet. Texts without words, and NULL fingerprints, are near nothing.
    """
    if not 0 <= radius <= 15:
        raise ValueError("radius must lie between 0 and 15")
    own, other = [f"_own{w}" for w in range(4)], [f"_other{w}" for w in range(4)]
    bits = [F.conv(F.substring("fingerprint", 16 * w + 1, 16), 16, -10).cast("long") for w in range(4)]
    rows = prints.withColumn("_asked", F.coalesce(asked, F.lit(False))).withColumns(dict(zip(own, bits, strict=True)))
    groups = stored(
        rows.filter(F.col("fingerprint") != "0" * (BITS // 4)).groupBy(*own)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("_asked").alias("asked")),
        "fingerprints",
    )
    blocks = _blocks(radius)

    def tables(df: DataFrame, names: list[str], *also: str) -> DataFrame:
        keys = [F.shiftrightunsigned(names[w], low).bitwiseAND(mask) * len(blocks) + k for k, (w, low, mask) in enumerate(blocks)]
        return df.select(*names, *also, F.explode(F.array(*keys)).alias("key"))

    questions = tables(groups.filter("asked"), own)
    answers = tables(groups.select(*[F.col(o).alias(n) for o, n in zip(own, other, strict=True)], "copies", "first", "last"), other, "copies", "first", "last")
    differing = [F.col(o).bitwiseXOR(F.col(n)) for o, n in zip(own, other, strict=True)]
    first_equal = F.coalesce(*[F.when(differing[w].bitwiseAND(F.shiftleft(F.lit(mask).cast("long"), low)) == 0, k) for k, (w, low, mask) in enumerate(blocks)])
    distance = sum((F.bit_count(d) for d in differing[1:]), F.bit_count(differing[0]))
    met = questions.join(listed_rows(answers, questions, "key"), "key").filter((distance <= radius) & (F.pmod("key", F.lit(len(blocks))) == first_equal))
    same = distance == 0
    found = met.groupBy(*own).agg(
        F.sum("copies").alias("_near"), F.max(F.when(same, F.col("copies"))).alias("_copies"),
        F.max(F.when(same, F.col("first"))).alias("_first"), F.max(F.when(same, F.col("last"))).alias("_last"),
        F.min(F.when(~same, F.struct(distance.alias("distance"), F.col("first").alias("id")))).alias("_closest"),
    )
    copy = F.when(F.col("_first") == F.col("doc_id"), F.col("_last")).otherwise(F.col("_first"))
    return rows.filter("_asked").join(found, own, "left").select(
        *prints.columns, F.coalesce(F.col("_near") - 1, F.lit(0)).alias("near_docs"),
        F.when(F.col("_copies") > 1, copy).otherwise(F.col("_closest.id")).alias("nearest_doc"),
    )


def _cut_points(docs: DataFrame, parts: int) -> list:
    """Document ids that cut the table, in order of id, into about equal parts; the smallest id comes first."""
    shares = [k / parts for k in range(1, parts)]
    row = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares or [0.5], 10 * parts)).first()
    return [] if row[0] is None else sorted({row[0], *(row[1] if shares else [])})


def follow_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How a fingerprint follows an edit: each text with its second half replaced by the next text.

    The last floor(n_chars / 2) characters give way to as many of the next document's first ones, or
    all it has; documents are in order of their numeric id, and the first follows the last. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and near_edited and near_next,
    the likeness of a document's fingerprint to those of the edited and of the next text.

    NULL texts count as empty. A row without an id has no next document: nothing fills its second half.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(_cut_points(docs, parts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each document to its part, and the first of a part also to the end of the part before."""
        for batch in batches:
            ids = batch.column(0)
            known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
            values = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
            part = np.where(known, np.searchsorted(cuts, values, "right") - 1, -1) if len(cuts) else np.full(len(ids), -1)
            first = np.flatnonzero(known & (values == cuts[part])) if len(cuts) else part[:0]
            rows = pa.array(np.r_[np.arange(len(ids)), first])
            parts_of = np.r_[part, (part[first] - 1) % max(1, len(cuts))]
            guest = np.arange(len(rows)) >= len(ids)
            prints = pa.array([p.tobytes() for p in fingerprints_of(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts_of.astype(np.int32)), pa.array(guest), ids.take(rows), batch.column(1).take(rows), prints.take(rows)],
                ["part", "guest", "doc_id", "text", "print"],
            )

    def edited(rows: list[tuple], after: tuple | None) -> pa.RecordBatch:
        texts, following = [r[3] or "" for r in rows], []
        for row, later in zip(rows, [*rows[1:], after], strict=True):
            following.append(later if later is not None and row[0] >= 0 and later[0] == row[0] else (None, None, None, "", bytes(BITS // 8)))
        changed = [t[: len(t) - len(t) // 2] + (f[3] or "")[: len(t) // 2] for t, f in zip(texts, following, strict=True)]
        own, later = (np.frombuffer(b"".join(r[4] for r in x), np.uint8).reshape(-1, BITS // 8) for x in (rows, following))
        new = fingerprints_of(pa.array(changed, pa.string()))
        keep = pa.array([not r[1] for r in rows])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[2] for r in rows], to_type), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]), _hex(own), _hex(new),
                pa.array(likeness(own, new)), pa.array(likeness(own, later)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        ).filter(keep)

    to_type = pa.int64() if kind == "bigint" else pa.int32()

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > 1 << 20:
                    yield edited(held, row)
                    held, size = [], 0
                held.append(row)
                size += len(row[3] or "") + 1
        if held:
            yield edited(held, None)

    dealt = docs.mapInArrow(deal, f"part int, guest boolean, doc_id {kind}, text string, print binary")
    return dealt.repartition("part").sortWithinPartitions("part", "guest", "doc_id").mapInArrow(
        follow,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
