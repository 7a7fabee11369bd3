"""Exact medians of many columns without funnelling a column's values into one task.

A global exact percentile aggregate merges every partition's value counts in a
single final task, which does not scale with the number of rows. Here the median
is found by selection instead:

1. one pass counts each column and takes an approximate bracket around the
   middle rank with ``percentile_approx`` (rank error at most n / accuracy);
2. a second pass counts the values below the bracket and the distinct values
   inside it (group by (column, value)), a set bounded by the bracket width;
3. the driver walks those few (value, count) pairs to the exact middle ranks.

The counts show whether a bracket holds the middle ranks. If it misses them, the range
beside it takes its place; if it holds too many rows, a closer bracket is taken inside
it. So no more than ``_BRACKET_ROWS`` values of a column are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct values one bracket may hold, per column, before the walk.
_BRACKET_ROWS = 50_000


def _accuracy(n: int) -> int:
    return max(10_000, int(4 * n / _BRACKET_ROWS) + 1)


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Median of each column's non-NULL values (mean of the two middle ones for even counts)."""
    if not cols:
        return {}
    n_row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    counts = {c: int(n_row[c]) for c in cols}
    result: dict[str, float | None] = {c: None for c in cols}
    pending = _brackets(df, {c: (0.5, float("-inf"), float("inf")) for c in cols if counts[c]}, max(counts.values()))

    def walk(c: str, below: int, pairs: list[tuple[float, int]]) -> float | None:
        n = counts[c]
        ranks = [(n - 1) // 2, n // 2]
        if below > ranks[0]:
            return None
        picked = []
        for rank in ranks:
            seen = below
            value = None
            for v, k in pairs:
                if seen + k > rank:
                    value = v
                    break
                seen += k
            if value is None:
                return None
            picked.append(value)
        a, b = picked
        return a + (b - a) * 0.5

    while pending:
        sizes = df.agg(
            *[F.count_if(F.col(c) < F.lit(lo)).alias(f"{c}_below") for c, (lo, _) in pending.items()],
            *[F.count_if(F.col(c).between(lo, hi)).alias(f"{c}_inside") for c, (lo, hi) in pending.items()],
        ).first()
        small, large, moved = {}, {}, {}
        for c, (lo, hi) in pending.items():
            below, inside = int(sizes[f"{c}_below"]), int(sizes[f"{c}_inside"])
            if below > (counts[c] - 1) // 2:
                moved[c] = (float("-inf"), lo)
            elif below + inside <= counts[c] // 2:
                moved[c] = (hi, float("inf"))
            elif inside > _BRACKET_ROWS and lo < hi:
                large[c] = ((counts[c] / 2 - below) / inside, lo, hi)
            else:
                small[c] = (lo, hi)
        narrowed = _brackets(df, large, max(counts.values())) if large else {}
        for c, (_, lo, hi) in large.items():
            if narrowed[c] == (lo, hi):  # few distinct values, each of them often
                small[c] = narrowed.pop(c)
        pairs: dict[str, list[tuple[float, int]]] = {c: [] for c in small}
        for r in _value_counts(df, small).collect() if small else []:
            pairs[r["name"]].append((r["v"], int(r["count"])))
        for c in small:
            result[c] = walk(c, int(sizes[f"{c}_below"]), sorted(pairs[c]))
        pending = moved | narrowed
    return result


def _brackets(df: DataFrame, ranges: dict[str, tuple[float, float, float]], n: int) -> dict[str, tuple[float, float]]:
    """Values close around a share (given with its range) of each column's values in the range."""
    if not ranges:
        return {}
    acc = _accuracy(n)
    eps = 2.0 / acc
    row = df.agg(
        *[
            F.percentile_approx(F.when(F.col(c).between(lo, hi), F.col(c)), [max(0.0, q - eps), min(1.0, q + eps)], acc).alias(c)
            for c, (q, lo, hi) in ranges.items()
        ]
    ).first()
    return {c: tuple(row[c]) for c in ranges}


def _value_counts(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """How often each value in a column's range occurs: name, v, count."""
    found = [
        F.when(F.col(c).between(lo, hi), F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v"))) for c, (lo, hi) in ranges.items()
    ]
    return df.select(F.explode(F.array(*found)).alias("p")).where(F.col("p").isNotNull()).groupBy("p.name", "p.v").count()
