"""Steps of k-means for many sets of centres at once: exact sums, and no distance that can't matter.

Sums are whole numbers. Coordinates and squared distances are rounded to units chosen from the largest
coordinate, so that every value has 52 bits, and added up as two halves of 26 bits; so they can't
overflow for up to 2**37 points, and neither order nor partitioning changes a sum.

Distances come from matrix products. Where two centres are nearer to each other in distance than their
rounding, the point's exact differences decide.

After a few steps centres hardly move. ``Steps`` then stores each point's label and its *margin*, how
much nearer its centre is than the next one. As long as the centres have moved by less than that, the
label holds, without looking at the point's distances; only points that change sides alter the sums.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.session import new_run_dir

# Task functions ship by value, so executors need NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALF = 26
_ROWS = 1024  # points per block of distances
#: Steps before margins are stored, and the share of distances looked at that makes storing them anew worthwhile.
MOVING, RENEW = 3, 0.5


def _unit(largest: float) -> int:
    """Power of two that gives values up to ``largest`` 52 bits."""
    return 2 * _HALF - 1 - math.frexp(largest or 1.0)[1]


def _halves(values: np.ndarray, power: int) -> np.ndarray:
    """Values in units of 2**-power as (upper, lower) halves along a new last axis."""
    whole = np.rint(np.ldexp(values, power)).astype(np.int64)
    return np.stack([whole >> _HALF, whole & ((1 << _HALF) - 1)], axis=-1).astype(np.float64)


def _joined(upper: int, lower: int) -> int:
    return (int(upper) << _HALF) + int(lower)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row per point."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Centres:
    """Sets of centres in one matrix; set i has the rows cuts[i] to cuts[i + 1]."""

    rows: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def of(sets: list[list[list[float]]]) -> Centres:
        return Centres(np.array([c for s in sets for c in s], np.float64), np.r_[0, np.cumsum([len(s) for s in sets])])

    def nearest(self, x: np.ndarray, sets: np.ndarray | list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Row of the nearest centre in each set, the first on ties, and by how much the next one is farther at least."""
        labels, margins = np.empty((len(x), len(sets)), np.int64), np.full((len(x), len(sets)), np.inf)
        squares = np.einsum("ij,ij->i", x, x)
        sizes = np.diff(self.cuts)[sets]
        for k in np.unique(sizes):
            own = np.flatnonzero(sizes == k)
            first = self.cuts[:-1][np.asarray(sets)[own]]
            c = self.rows[(first[:, None] + np.arange(k)).ravel()]
            norms = np.einsum("ij,ij->i", c, c)
            d2 = (squares[:, None] + norms - 2 * (x @ c.T)).reshape(len(x), len(own), k)
            at = d2.argmin(axis=2)
            if k > 1:
                low, high = np.moveaxis(np.partition(d2, 1, axis=2)[:, :, :2], 2, 0)
                slack = 1e-14 * (len(c[0]) + 4) * (squares[:, None] + norms.max())
                for i, j in np.argwhere(high - low <= 2 * slack):
                    diff = x[i] - c[j * k : (j + 1) * k]
                    at[i, j] = np.einsum("ij,ij->i", diff, diff).argmin()
                margins[:, own] = np.sqrt(np.maximum(high - slack, 0)) - np.sqrt(np.maximum(low, 0) + slack)
            labels[:, own] = at + first
        return labels, margins


def _tally(labels: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum the points' values for every row of centres; exact, as all are whole numbers."""
    chosen = np.zeros((len(labels), n))
    chosen[np.arange(len(labels))[:, None], labels] = 1
    return chosen.T @ values


@dataclass
class Sums:
    """Per row of centres: its members, and their summed coordinates as whole numbers."""

    n: np.ndarray
    totals: np.ndarray
    power: int

    def mean(self, row: int) -> list[float]:
        n = int(self.n[row])
        return [math.ldexp(int(t) / n, -self.power) for t in self.totals[row]]

    def plus(self, other: Sums) -> Sums:
        return Sums(self.n + other.n, self.totals + other.totals, self.power)


@dataclass
class Steps:
    """Sums of points (a column ``x``) by nearest centre, step after step of the same sets of centres."""

    points: DataFrame
    dims: int
    largest: float
    #: Distances looked at so far, and those of a full comparison.
    looked: int = 0
    full: int = 0
    _taken: int = 0
    _stored: DataFrame | None = None
    _sets: list[int] = field(default_factory=list)
    _centres: Centres | None = None
    _base: Sums | None = None

    @property
    def power(self) -> int:
        return _unit(self.largest)

    def _summed(self, run, source: DataFrame, rows: int) -> Sums:
        """Add up what each task found per row of centres; row -1 counts distances."""
        width = 2 * self.dims
        parts = source.mapInArrow(run, "row int, n long, halves array<long>")
        halves = ", ".join(f"sum(halves[{t}]) AS h{t}" for t in range(width))  # as text: a column each costs many calls
        parts = source.sparkSession.sql(f"SELECT row, sum(n) AS n, {halves} FROM {{parts}} GROUP BY row", parts=parts)
        n, totals = np.zeros(rows, np.int64), np.zeros((rows, self.dims), object)
        for r in parts.collect():
            if r["row"] < 0:
                self.looked += r["n"]
            else:
                n[r["row"]] = r["n"]
                totals[r["row"]] = [_joined(r[f"h{2 * t}"], r[f"h{2 * t + 1}"]) for t in range(self.dims)]
        return Sums(n, totals, self.power)

    def sums(self, sets: dict[int, list[list[float]]]) -> Sums:
        """Sums for each set's centres, in order of its key. Later steps may leave keys out."""
        keys = list(sets)
        centres = Centres.of(list(sets.values()))
        self._taken += 1
        if self._stored is None or not set(keys) <= set(self._sets):
            out = self._store(keys, centres) if self._taken > MOVING else self._compared(centres)
            self.full += len(centres.rows) * int(out.n[: centres.cuts[1]].sum())
            return out
        before = self.looked
        out = self._moved(keys, centres)
        everything = len(centres.rows) * int(out.n[: centres.cuts[1]].sum())
        self.full += everything
        if self.looked - before > RENEW * everything:
            self._stored = None
        return out

    def _compared(self, centres: Centres) -> Sums:
        """Compare every point with every centre."""
        power, dims = self.power, self.dims

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, looked = np.zeros((len(centres.rows), 2 * dims + 1)), 0
            for batch in batches:
                points = matrix(batch.column(0))
                for x in np.split(points, range(_ROWS, len(points), _ROWS)):
                    labels, _ = centres.nearest(x, range(len(centres.cuts) - 1))
                    sums += _tally(labels, np.c_[np.ones(len(x)), _halves(x, power).reshape(len(x), -1)], len(sums))
                    looked += len(x) * len(centres.rows)
            yield _sent(sums, looked)

        return self._summed(run, self.points.select("x"), len(centres.rows))

    def _store(self, keys: list[int], centres: Centres) -> Sums:
        """Compare every point with every centre, and keep labels and margins for the next steps."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, _ROWS):
                    part = batch.column(0).slice(lo, _ROWS)
                    labels, margins = centres.nearest(matrix(part), range(len(centres.cuts) - 1))
                    kept = [pa.array([row.tobytes() for row in v]) for v in (labels.astype(np.uint32), (margins * (1 - 1e-6)).astype(np.float32))]
                    yield pa.RecordBatch.from_arrays([part, *kept], ["x", "labels", "margins"])

        spark = self.points.sparkSession
        path = new_run_dir(spark, "k-means-margins")
        schema = "x array<double>, labels binary, margins binary"
        self.points.select("x").mapInArrow(run, schema).write.parquet(path)
        self._stored, self._sets, self._centres = spark.read.schema(schema).parquet(path), keys, centres
        dims, power, n_sets = self.dims, self.power, len(keys)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, looked = np.zeros((len(centres.rows), 2 * dims + 1)), 0
            for batch in batches:
                points, labels = matrix(batch.column(0)), _packed(batch.column(1), np.uint32, n_sets)
                for lo in range(0, len(points), _ROWS):
                    x = points[lo : lo + _ROWS]
                    sums += _tally(labels[lo : lo + _ROWS], np.c_[np.ones(len(x)), _halves(x, power).reshape(len(x), -1)], len(sums))
                looked += len(points) * len(centres.rows)
            yield _sent(sums, looked)

        self._base = self._summed(count, self._stored, len(centres.rows))
        return self._base

    def _moved(self, keys: list[int], centres: Centres) -> Sums:
        """Look only at points whose margin the centres' moves since then have used up."""
        before, n_sets, dims, power = self._centres, len(self._sets), self.dims, self.power
        places = [self._sets.index(key) for key in keys]
        rows_before = np.concatenate([np.arange(before.cuts[p], before.cuts[p + 1]) for p in places])
        drift = np.sqrt(((centres.rows - before.rows[rows_before]) ** 2).sum(axis=1)) * (1 + 1e-9)
        limit = np.empty(len(drift))
        for a, b in zip(centres.cuts[:-1], centres.cuts[1:], strict=True):
            own = drift[a:b]
            others = [np.delete(own, i).max(initial=0) for i in range(b - a)]
            limit[a:b] = own + others
        shift = centres.cuts[:-1] - before.cuts[places]  # from rows then to rows now

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, looked = np.zeros((len(centres.rows), 2 * dims + 1)), 0
            for batch in batches:
                points = matrix(batch.column(0))
                labels = _packed(batch.column(1), np.uint32, n_sets)[:, places].astype(np.int64) + shift
                loose = _packed(batch.column(2), np.float32, n_sets)[:, places] <= limit[labels]
                for j in np.flatnonzero(loose.any(axis=0)):
                    at = np.flatnonzero(loose[:, j])
                    now = centres.nearest(points[at], [j])[0][:, 0]
                    looked += len(at) * int(centres.cuts[j + 1] - centres.cuts[j])
                    left = labels[at, j]
                    changed = np.flatnonzero(now != left)
                    if len(changed):
                        x = points[at[changed]]
                        values = np.c_[np.ones(len(x)), _halves(x, power).reshape(len(x), -1)]
                        np.add.at(sums, now[changed], values)
                        np.subtract.at(sums, left[changed], values)
            yield _sent(sums, looked)

        change = self._summed(run, self._stored, len(centres.rows))
        return Sums(self._base.n[rows_before], self._base.totals[rows_before], power).plus(change)

    def farthest(self, sets: dict[int, list[list[float]]]) -> dict[int, tuple[float, list[float]]]:
        """For each set, the point farthest from its nearest centre, and its squared distance."""
        keys, centres = list(sets), Centres.of(list(sets.values()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(0))
                if not len(x):
                    continue
                labels, _ = centres.nearest(x, range(len(keys)))
                d2 = np.stack([((x - centres.rows[labels[:, j]]) ** 2).sum(axis=1) for j in range(len(keys))])
                best = [np.flatnonzero(d == d.max()) for d in d2]
                found = [max(b, key=lambda i: x[i].tolist()) for b in best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int32()), pa.array(d2.max(axis=1)), pa.array([x[i].tolist() for i in found], pa.list_(pa.float64()))], ["key", "d2", "x"]
                )

        rows = self.points.select("x").mapInArrow(run, "key int, d2 double, x array<double>").groupBy("key").agg(F.max(F.struct("d2", "x")).alias("p")).collect()
        return {r["key"]: (r["p"]["d2"], list(r["p"]["x"])) for r in rows}

    def within(self, sets: dict[int, list[list[float]]]) -> dict[int, list[float]]:
        """Summed squared distance of each centre's members to it."""
        keys, centres = list(sets), Centres.of(list(sets.values()))
        power = _unit(4 * self.dims * self.largest**2)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centres.rows), 2))
            for batch in batches:
                x = matrix(batch.column(0))
                labels, _ = centres.nearest(x, range(len(keys)))
                for j in range(len(keys)):
                    d2 = _halves(((x - centres.rows[labels[:, j]]) ** 2).sum(axis=1), power)
                    for h in (0, 1):
                        sums[:, h] += np.bincount(labels[:, j], d2[:, h], len(sums))
            columns = [np.arange(len(sums), dtype=np.int32), *sums.astype(np.int64).T.copy()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "upper", "lower"])

        found = np.zeros(len(centres.rows))
        for r in self.points.select("x").mapInArrow(run, "row int, upper long, lower long").groupBy("row").agg(F.sum("upper"), F.sum("lower")).collect():
            found[r[0]] = math.ldexp(_joined(r[1], r[2]), -power)
        return {key: found[a:b].tolist() for key, a, b in zip(keys, centres.cuts[:-1], centres.cuts[1:], strict=True)}


def _sent(sums: np.ndarray, looked: int) -> pa.RecordBatch:
    """A task's sums per row of centres, and as row -1 the distances it looked at."""
    found = np.flatnonzero(np.abs(sums).sum(axis=1))
    values = np.r_[sums[found], np.zeros((1, sums.shape[1]))].astype(np.int64)
    values[-1, 0] = looked
    cuts = np.arange(len(values) + 1, dtype=np.int32) * (sums.shape[1] - 1)
    halves = pa.ListArray.from_arrays(cuts, pa.array(values[:, 1:].ravel()))
    return pa.RecordBatch.from_arrays([pa.array(np.r_[found, -1].astype(np.int32)), pa.array(values[:, 0].copy()), halves], ["row", "n", "halves"])


def _packed(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)
