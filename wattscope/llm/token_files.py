"""Token ids in Arrow files of equal-length sequences.

All texts' ids, each followed by an end id, form one long row in ascending order of document; a file
holds a stretch of it. Its rows are sequences of ``length`` ids in a fixed-size list, so any sequence
is found by its number and read from a memory map without a copy. ``mask`` marks real ids (the last
sequence of a file is filled up), and ``begins`` lists the documents that begin in a sequence.

Each task streams one file and reports it once it is complete. The table of reports is the list of
valid files: what a lost or repeated task has left behind isn't in it.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattscope.llm.bpe import BytePairs, TextEncoder
from wattscope.llm.encoding import packed, strings
from wattscope.llm.tables import stored
from wattscope.llm.texts import text_slices

#: Vocabulary of bytes; texts come back exactly.
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Sequences written at a time.
GROUP = 64


@lru_cache(maxsize=2)
def _library_encoder(definition: str) -> TextEncoder:
    import tokenizers

    library = tokenizers.Tokenizer.from_str(definition)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in lists for i in x], np.uint32), np.array([len(x) for x in lists], np.int64)

    return TextEncoder(BytePairs(definition), encode)


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """A file system and the path in it, of a path as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path) if ":" in path else f"file://{path}")


class _SequenceFile:
    """Writes ids as sequences of equal length."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, key_type: pa.DataType):
        system, place = _at(path)
        system.create_dir(posixpath.dirname(place), recursive=True)
        begins = pa.list_(pa.struct([("doc_id", key_type), ("at", pa.int32())]))
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("begins", begins)])
        self.out = system.open_output_stream(place)
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.length, self.held, self.begins, self.count = length, [], [], 0
        self.n_held = 0

    def add(self, ids: np.ndarray, keys: pa.Array, starts: np.ndarray) -> None:
        """Append ids; documents ``keys`` begin at ``starts`` within them."""
        self.begins.append((keys, starts + self.n_held))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= GROUP * self.length:
            self._write(self.n_held // self.length * self.length)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.held)
        keys = pa.concat_arrays([k for k, _ in self.begins])
        starts = np.concatenate([s for _, s in self.begins])
        rows = -(-n // self.length)
        full = np.zeros(rows * self.length, self.schema.field("ids").type.value_type.to_pandas_dtype())
        full[:n] = ids[:n]
        mask = np.arange(len(full)) < n
        now = int(np.searchsorted(starts, n))
        ends = np.searchsorted(starts[:now], np.arange(rows + 1) * self.length).astype(np.int32)
        places = pa.array((starts[:now] % self.length).astype(np.int32))
        begins = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([keys.slice(0, now), places], ["doc_id", "at"]))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays([*lists, begins], schema=self.schema))
        self.count += n
        self.held, self.begins, self.n_held = [ids[n:]], [(keys.slice(now), starts[now:] - n)], len(ids) - n

    def close(self) -> int:
        if self.n_held:
            self._write(self.n_held)
        self.writer.close()
        self.out.close()
        return self.count


def write_token_files(
    docs: DataFrame, folder: str, definition: str, length: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text and write all ids to files in ``folder``; returns the list of files.

    The list has path, first_id (the file's smallest doc_id), n_tokens and start, the number of ids
    in all files before it. NULL texts count as empty and leave only the end id. Rows without a
    doc_id come first; rows that share one follow each other in any order. An empty table has no files.
    """
    key = docs.schema[doc_id].dataType
    key_type = to_arrow_type(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_encoder(definition)
        id_type = pa.uint16() if len(encoder.pairs.tokens) <= 1 << 16 else pa.uint32()
        path, out, first = f"{folder}/{uuid.uuid4().hex}.arrow", None, None
        for batch in batches:
            for part in text_slices(batch.column(1)):
                keys = batch.column(0).slice(part.lo, part.hi - part.lo)
                ids, ends = encoder.encode(strings(batch.column(1).slice(part.lo, part.hi - part.lo)))
                if out is None:
                    out, first = _SequenceFile(path, length, id_type, key_type), keys.slice(0, 1)
                out.add(np.insert(ids, ends[1:], end_id), keys, ends[:-1] + np.arange(len(keys)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([path]), first, pa.array([out.close()])], ["path", "first_id", "n_tokens"])

    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    files = stored(ordered.mapInArrow(run, f"path string, first_id {key.simpleString()}, n_tokens long"), "token-files")
    before = W.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(W.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _documents(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents of a file in turn: keys, ids in a row, and where each begins and the last ends."""
    system, place = _at(path)
    with system.open_input_file(place) as source:
        reader = pa.ipc.open_file(source)
        key, rest = None, []
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids = batch.column(0).flatten().to_numpy()[batch.column(1).flatten().to_numpy(zero_copy_only=False)]
            length, lists = batch.column(0).type.list_size, batch.column(2)
            keys = lists.flatten().field(0)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            starts = row * length + lists.flatten().field(1).to_numpy()
            if key is not None:
                keys, starts = pa.concat_arrays([key, keys]), np.r_[0, starts + sum(map(len, rest))]
            ids = np.concatenate([*rest, ids])
            if len(keys) > 1:
                yield keys.slice(0, len(keys) - 1), ids[: starts[-1]], starts
            key, rest = keys.slice(len(keys) - 1), [ids[starts[-1] :]]
        if key is not None:
            ids = np.concatenate(rest)
            yield key, ids, np.array([0, len(ids)])


def read_token_files(files: DataFrame) -> DataFrame:
    """Read documents back from the files of a list: doc_id, start, n_tokens, ids.

    ``start`` is the number of ids of all documents before; the end id belongs to its document.
    ``ids`` are packed as in ``encoding``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for keys, ids, edges in _documents(row["path"]):
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(edges[:-1] + start), pa.array(np.diff(edges)), packed(ids, edges).cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    start += int(edges[-1])

    kind = files.schema["first_id"].dataType.simpleString()
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")  # a number, so that files aren't read together
    return spread.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
