"""K-means with many restarts, run as one batched Lloyd iteration per Spark job.

Why not one MLlib fit per restart: fifty sequential fits each pay their own jobs,
and MLlib's k-means|| seeding depends on the partitioning, so a fixed seed does
not fix the result. Here every restart (and, for a sweep, every k) advances in
the same pass over the points:

* the current centres of all runs are model-sized (runs x k x features numbers)
  and travel with the task closure;
* each task assigns its points per run with NumPy and emits only per (run, cluster)
  counts and sums, so one iteration exchanges runs x k rows per task; points whose
  assignment can't have changed are passed over (``lloyd``);
* seeding is k-means++ with an exponential race: in each round the pick is the
  point with the smallest -ln(u) / D^2, where u is a hash of (run seed, round,
  meter_id), so a run's result depends on its seed and the points only, never on
  their order, their partitioning or the other runs batched with it.

A centre that loses all its points moves to the point farthest from any centre, so a
run has k clusters unless there are fewer distinct points. Runs iterate until no
centre moves (an exact fixed point, so every meter is assigned to the nearest mean of
its cluster), however long that takes. Sums are exact, so neither the order of the
points nor their partitioning changes a centre.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.config import FEATURES, SEED
from wattscope.operators.lloyd import Steps
from wattscope.session import shared_dir

# Task functions ship by value, so executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points per distance block inside a task (block memory: rows x centres x features doubles).
_CHUNK = 256
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def points_frame(scaled: DataFrame, cols=FEATURES) -> DataFrame:
    """(meter_id, x) with the feature vector as an array column."""
    return scaled.select("meter_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))


def _splitmix(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (z + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def uniform(seed: int, round_no: int, ids: np.ndarray) -> np.ndarray:
    """A uniform number in (0, 1) per meter id: a hash of (run seed, round, meter_id).

    The run's own seed (derived from the user seed, k and restart number) is the
    only run input, so a run draws the same numbers whichever batch it runs in.
    """
    h = _splitmix(np.full(len(ids), seed, dtype=np.int64).astype(np.uint64))
    h = _splitmix(h ^ np.uint64(round_no & 0xFFFFFFFFFFFFFFFF))
    h = _splitmix(h ^ ids.astype(np.int64).astype(np.uint64))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _matrix(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = pdf["meter_id"].to_numpy(dtype=np.int64)
    if len(pdf) == 0:
        return np.zeros((0, 0)), ids
    return np.stack(pdf["x"].to_numpy()).astype(np.float64), ids


def sq_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, points x centres, from exact differences (no expansion)."""
    out = np.empty((len(x), len(centres)))
    for s in range(0, len(x), _CHUNK):
        diff = x[s : s + _CHUNK, None, :] - centres[None, :, :]
        out[s : s + _CHUNK] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def _stacked(center_sets: list[list[list[float]]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    offsets, lo = [], 0
    for cs in center_sets:
        offsets.append((lo, lo + len(cs)))
        lo += len(cs)
    flat = [c for cs in center_sets for c in cs]
    return np.asarray(flat, dtype=np.float64), offsets


@dataclass
class Run:
    k: int
    seed: int
    centers: list[list[float]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    within: list[float] = field(default_factory=list)
    converged: bool = False
    iterations: int = 0

    @property
    def inertia(self) -> float:
        return float(sum(self.within))


def _picks(points: DataFrame, runs: list[Run], active: list[int], round_no: int) -> dict[int, list]:
    """One seeding round for the active runs: per run, the point with the smallest race key.

    The key is -ln(u) / D^2 (D^2 = squared distance to the run's nearest chosen
    centre; every point weighs the same in round 0), so a point is picked with
    probability proportional to D^2. Points already chosen (D^2 = 0) never win.
    """
    seeds = [runs[i].seed for i in active]
    chosen, offsets = _stacked([runs[i].centers for i in active]) if round_no else (None, None)

    def race(batches):
        for pdf in batches:
            x, ids = _matrix(pdf)
            if len(ids) == 0:
                continue
            d2 = sq_distances(x, chosen) if round_no else None
            rows = []
            for j, run in enumerate(active):
                w = np.ones(len(ids)) if d2 is None else d2[:, offsets[j][0] : offsets[j][1]].min(axis=1)
                with np.errstate(divide="ignore"):
                    key = np.where(w > 0, -np.log(uniform(seeds[j], round_no, ids)) / w, np.inf)
                order = np.lexsort((ids, key))
                best = order[0]
                if np.isfinite(key[best]):
                    rows.append((run, float(key[best]), int(ids[best]), x[best].tolist()))
            yield pd.DataFrame(rows, columns=["run", "key", "meter_id", "x"])

    picked = (
        points.mapInPandas(race, "run int, key double, meter_id long, x array<double>")
        .groupBy("run")
        .agg(F.min(F.struct("key", "meter_id", "x")).alias("p"))
        .collect()
    )
    return {int(r["run"]): list(r["p"]["x"]) for r in picked}


def _seed_runs(points: DataFrame, runs: list[Run]) -> None:
    """k-means++ seeding of every run, one pass over the points per round."""
    for i, x in _picks(points, runs, list(range(len(runs))), 0).items():
        runs[i].centers = [x]
    for round_no in range(1, max(r.k for r in runs)):
        active = [i for i, r in enumerate(runs) if len(r.centers) == round_no and r.k > round_no]
        if not active:
            break
        for i, x in _picks(points, runs, active, round_no).items():
            runs[i].centers.append(x)


def _lloyd(steps: Steps, runs: list[Run], max_iter: int | None) -> None:
    """Move every run's centres to the means of their points until none moves."""
    seen: list[set[int]] = [set() for _ in runs]
    while active := [i for i, r in enumerate(runs) if not r.converged]:
        if max_iter is not None and runs[active[0]].iterations >= max_iter:
            raise RuntimeError(f"{len(active)} runs still move after {max_iter} iterations")
        sums = steps.sums({i: runs[i].centers for i in active})
        moved: dict[int, list[list[float]]] = {}
        row = 0
        for i in active:
            r = runs[i]
            rows = range(row, row + len(r.centers))
            row = rows.stop
            r.sizes = [int(sums.n[j]) for j in rows]
            moved[i] = [sums.mean(j) if sums.n[j] else old for j, old in zip(rows, r.centers, strict=True)]
            r.iterations += 1
        emptied = {i: moved[i] for i in active if 0 in runs[i].sizes}
        for i, (distance, x) in (steps.farthest(emptied) if emptied else {}).items():
            if distance > 0:  # else every point stands on a centre, and there are fewer distinct points than centres
                moved[i][runs[i].sizes.index(0)] = x
        for i in active:
            r, centers = runs[i], moved[i]
            mark = hash(tuple(map(tuple, centers)))
            if centers == r.centers or mark in seen[i]:  # a repeat: points as near to two centres take turns
                r.converged = True
            seen[i].add(mark)
            r.centers = centers


def fit_runs(points: DataFrame, runs: list[Run], max_iter: int | None = None) -> list[Run]:
    """Seed and iterate every run together; points are checkpointed once to the shared folder.

    There is no limit to the iterations; one set by the caller raises when it is hit.
    """
    shared_dir(points.sparkSession)
    points = points.select("meter_id", "x").checkpoint(eager=True)
    largest = F.max(F.array_max(F.transform("x", F.abs)))
    dims, reach = points.agg(F.max(F.size("x")), largest).first()
    if dims is None:
        return runs
    steps = Steps(points, int(dims), float(reach or 0))
    _seed_runs(points, runs)
    _lloyd(steps, runs, max_iter)
    for i, within in steps.within({i: r.centers for i, r in enumerate(runs)}).items():
        runs[i].within = within
    for r in runs:
        _renumber(r)
    return runs


def _renumber(r: Run) -> None:
    """Number non-empty clusters by the lexicographic order of their centres."""
    keep = [c for c in range(len(r.centers)) if not r.sizes or r.sizes[c] > 0]
    order = sorted(keep, key=lambda c: r.centers[c])
    r.centers = [r.centers[c] for c in order]
    if r.sizes:
        r.sizes = [r.sizes[c] for c in order]
        r.within = [r.within[c] for c in order]


def make_runs(ks, restarts: int, seed: int = SEED) -> list[Run]:
    """One run per (k, restart); every run gets its own derived seed."""
    return [Run(k=k, seed=seed * 1_000_003 + k * 1009 + i) for k in ks for i in range(restarts)]


def best_runs(runs: list[Run]) -> dict[int, Run]:
    """The lowest-inertia run per k (earliest restart on ties)."""
    best: dict[int, Run] = {}
    for r in runs:
        if r.k not in best or r.inertia < best[r.k].inertia:
            best[r.k] = r
    return best


def kmeans(points: DataFrame, k: int, restarts: int, seed: int = SEED, max_iter: int | None = None) -> Run:
    """The lowest within-cluster sum of squares among ``restarts`` runs of k-means."""
    runs = fit_runs(points, make_runs([k], restarts, seed), max_iter)
    return best_runs(runs)[k]


def assign_many(points: DataFrame, center_sets: list[list[list[float]]]) -> DataFrame:
    """(meter_id, x, labels): the nearest-centre cluster under each set of centres, in one pass."""
    centres, offsets = _stacked(center_sets)

    def label(batches):
        for pdf in batches:
            x, _ = _matrix(pdf)
            if len(pdf) == 0:
                continue
            d2 = sq_distances(x, centres)
            labels = np.stack([d2[:, lo:hi].argmin(axis=1) for lo, hi in offsets], axis=1)
            yield pd.DataFrame(
                {"meter_id": pdf["meter_id"], "x": pdf["x"], "labels": list(labels.astype(np.int32))}
            )

    return points.select("meter_id", "x").mapInPandas(
        label, "meter_id long, x array<double>, labels array<int>"
    )


def assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """(meter_id, cluster, distance) to the nearest centre; ties go to the smaller cluster."""
    centres = np.asarray(centers, dtype=np.float64)

    def nearest(batches):
        for pdf in batches:
            x, _ = _matrix(pdf)
            if len(pdf) == 0:
                continue
            d2 = sq_distances(x, centres)
            a = d2.argmin(axis=1)
            yield pd.DataFrame(
                {
                    "meter_id": pdf["meter_id"],
                    "cluster": a.astype(np.int32),
                    "distance": np.sqrt(d2[np.arange(len(a)), a]),
                }
            )

    return points.select("meter_id", "x").mapInPandas(nearest, "meter_id long, cluster int, distance double")


def centroid_table(points: DataFrame, run: Run) -> DataFrame:
    """cluster, n_meters, centroid and within_ss of a fitted run."""
    spark = points.sparkSession
    rows = [
        (c, int(run.sizes[c]), [float(v) for v in run.centers[c]], float(run.within[c]))
        for c in range(len(run.centers))
    ]
    return spark.createDataFrame(
        rows, "cluster int, n_meters long, centroid array<double>, within_ss double"
    )
