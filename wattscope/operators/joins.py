"""Joins of a large per-row table with a lookup that has one row per key.

A few meters (the catch-all id above all) can hold a large share of all readings.
The large side is read and exchanged once; adaptive execution splits a partition
that such a key makes too large, and repeats only the key's one lookup row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.operators.features import assert_unique


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", check_unique: bool = True) -> DataFrame:
    """Join ``big`` with a lookup that has one row per key.

    Fails when the lookup repeats a key, since that would multiply rows; pass
    ``check_unique=False`` only when the key is unique by construction.
    """
    if check_unique:
        assert_unique(lookup, [key], "lookup")
    return big.join(lookup, key, how)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
