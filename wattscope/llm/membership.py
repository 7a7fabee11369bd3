"""A fixed-size test whether a key may be in a table, to leave most other rows out before a join.

Keys are 64-bit hashes. The test is one bit for every value of their lowest bits; so it can let other
keys pass, more of them the larger the table is, but never stops a listed one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24  # 2**24 bits are 2 MB


def key_bits(keys: DataFrame, key: Column) -> np.ndarray:
    """The bits of all keys, as an array of 64-bit cells."""
    slot = key.bitwiseAND((1 << FILTER_BITS) - 1)
    cells = (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()  # 2**(FILTER_BITS - 6) rows at most
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits.view(np.uint64)


def listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the table."""
    slot = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def listed_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``keys``; a join with ``keys`` settles it."""
    bits = key_bits(keys, F.xxhash64(key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = listed(bits, batch.column(0).to_numpy().view(np.uint64))
            yield batch.filter(pa.array(keep)).select(range(1, batch.num_columns))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.select(F.xxhash64(key).alias("_hash"), "*").mapInArrow(run, schema)
