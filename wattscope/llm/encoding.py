"""Byte-pair encoding and decoding of a table's texts.

Ids are passed on packed: a binary value of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattscope.llm.bpe import BytePairs, TextDecoder, TextEncoder
from wattscope.llm.texts import text_slices

#: Vocabulary of lower-case words; white space is not kept.
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Text of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> TextEncoder:
    """A worker keeps its encoders, and with them the pretokens it has met."""
    return TextEncoder(BytePairs(definition))


def strings(column: pa.Array) -> list[str]:
    """A string column's values, with NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]


def packed(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per text from the ids of all texts in a row."""
    data = np.ascontiguousarray(ids, "<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64) * 4), pa.py_buffer(data)])


def _decoded(decoder: TextDecoder, ids: np.ndarray) -> str:
    return "".join([*(decoder.feed(ids[k : k + 65536].tolist()) for k in range(0, len(ids), 65536)), decoder.finish()])


def encode_texts(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """Encode every whole text: doc_id, n_tokens, ids; with ``decode`` also ``decoded``, the text of the ids.

    A NULL text counts as empty and has no ids. Special tokens that a text spells out become their
    ids; none are added. Rows are handled one by one, so repeated rows and ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition)
        decoder = TextDecoder(encoder.pairs)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids, ends = encoder.encode(strings(batch.column(1).slice(part.lo, part.hi - part.lo)))
                out = [batch.column(0).slice(part.lo, part.hi - part.lo), pa.array(np.diff(ends)), packed(ids, ends).cast(pa.binary())]
                if decode:
                    out.append(pa.array([_decoded(decoder, ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_tokens", "ids", "decoded"][: len(out)])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary" + ", decoded string" * decode)


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids`` (NULL ids: empty), to an encoded table."""
    columns = encoded.columns
    at = columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(encoder_of(definition).pairs)
        for batch in batches:
            texts = []
            for value in batch.column(at):
                ids = np.frombuffer(value.as_buffer() or b"", "<u4") if value.is_valid else np.zeros(0, np.uint32)
                texts.append(_decoded(decoder, ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
