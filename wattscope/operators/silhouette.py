"""Mean Euclidean silhouette, exact or from a seeded sample, for one or several labelings.

For each query point the silhouette needs its summed distance to every cluster.
Points are cut into hash blocks; each (query block, reference block) pair is one
group whose task computes the distance block with NumPy and emits only per
(point, labeling, cluster) sums and counts, never the pairs themselves. Spark
then adds the partial sums per point. Distances do not depend on the labeling,
so one pass scores a whole k sweep.

The exact form is quadratic in the number of points. The sampled form scores a
seeded sample (a pure function of the seed and meter_id) against all points, at
linear cost.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-block function ships by value, so executors need NumPy and pandas but
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_SCHEMA = "meter_id long, labeling int, own int, cluster int, sum_d double, n long"
_CHUNK = 256


def _block_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    q = pdf[pdf["is_query"]]
    r = pdf[~pdf["is_query"]]
    if q.empty or r.empty:
        return pd.DataFrame(
            {c: [] for c in ("meter_id", "labeling", "own", "cluster", "sum_d", "n")}
        ).astype({"meter_id": "int64", "labeling": "int32", "own": "int32", "cluster": "int32",
                  "sum_d": "float64", "n": "int64"})
    qx = np.stack(q["x"].to_numpy()).astype(np.float64)
    rx = np.stack(r["x"].to_numpy()).astype(np.float64)
    q_lab = np.stack(q["labels"].to_numpy()).astype(np.int64)
    r_lab = np.stack(r["labels"].to_numpy()).astype(np.int64)
    q_ids = q["meter_id"].to_numpy()
    out = []
    for labeling in range(r_lab.shape[1]):
        clusters, inverse = np.unique(r_lab[:, labeling], return_inverse=True)
        counts = np.bincount(inverse, minlength=len(clusters))
        onehot = np.zeros((len(r_lab), len(clusters)))
        onehot[np.arange(len(r_lab)), inverse] = 1.0
        for start in range(0, len(qx), _CHUNK):
            block = qx[start : start + _CHUNK]
            diff = block[:, None, :] - rx[None, :, :]
            dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            sums = dist @ onehot
            m = len(block)
            out.append(
                pd.DataFrame(
                    {
                        "meter_id": np.repeat(q_ids[start : start + m], len(clusters)),
                        "labeling": np.int32(labeling),
                        "own": np.repeat(q_lab[start : start + m, labeling], len(clusters)).astype(np.int32),
                        "cluster": np.tile(clusters, m).astype(np.int32),
                        "sum_d": sums.reshape(-1),
                        "n": np.tile(counts, m).astype(np.int64),
                    }
                )
            )
    return pd.concat(out, ignore_index=True)


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _pair_sums(points: DataFrame, queries: DataFrame, block_rows: int) -> DataFrame:
    """Summed distance and count from every query point to each reference cluster."""
    n_ref = points.count()
    n_q = queries.count()
    b_ref, b_q = _blocks(n_ref, block_rows), _blocks(n_q, block_rows)
    key = F.xxhash64("meter_id")
    q = queries.select(
        F.pmod(key, F.lit(b_q)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(b_ref - 1))).alias("rb"),
        F.lit(True).alias("is_query"),
        "meter_id",
        "x",
        "labels",
    )
    r = points.select(
        F.explode(F.sequence(F.lit(0), F.lit(b_q - 1))).alias("qb"),
        F.pmod(key, F.lit(b_ref)).alias("rb"),
        F.lit(False).alias("is_query"),
        "meter_id",
        "x",
        "labels",
    )
    partial = q.unionByName(r).groupBy("qb", "rb").applyInPandas(_block_sums, _PARTIAL_SCHEMA)
    return partial.groupBy("meter_id", "labeling", "own", "cluster").agg(
        F.sum("sum_d").alias("sum_d"), F.sum("n").alias("n")
    )


def point_silhouettes(points: DataFrame, queries: DataFrame | None = None, block_rows: int = 2048) -> DataFrame:
    """Per query point and labeling: s = (b - a) / max(a, b), 0 when alone in its cluster.

    ``points`` has meter_id, x (array<double>) and labels (array<int>, one
    cluster per labeling); ``queries`` defaults to all points.
    """
    sums = _pair_sums(points, points if queries is None else queries, block_rows)
    own = F.col("cluster") == F.col("own")
    per_point = sums.groupBy("meter_id", "labeling", "own").agg(
        F.max(F.when(own, F.col("n"))).alias("n_own"),
        F.max(F.when(own, F.col("sum_d"))).alias("sum_own"),
        F.min(F.when(~own, F.col("sum_d") / F.col("n"))).alias("b"),
    )
    a = F.col("sum_own") / (F.col("n_own") - 1)
    b = F.col("b")
    s = (
        F.when((F.col("n_own") <= 1) | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return per_point.select("meter_id", "labeling", s.alias("s"))


def _cluster_counts(points: DataFrame) -> DataFrame:
    return points.select(F.posexplode("labels").alias("labeling", "cluster")).groupBy("labeling").agg(
        F.count_distinct("cluster").alias("n_clusters")
    )


def silhouette(points: DataFrame, block_rows: int = 2048) -> DataFrame:
    """labeling, silhouette (NULL with fewer than two clusters), n_points, n_clusters."""
    scores = point_silhouettes(points, None, block_rows)
    stats = scores.groupBy("labeling").agg(
        F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_points")
    )
    return _cluster_counts(points).join(stats, "labeling", "left").select(
        "labeling",
        F.when(F.col("n_clusters") >= 2, F.col("silhouette")).alias("silhouette"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.col("n_clusters").cast("long").alias("n_clusters"),
    )


def sample_points(points: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """The ``sample_size`` points with the smallest md5 of "<seed>:<meter_id>" (a top-k)."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("meter_id").cast("string")))
    return points.withColumn("_k", key).orderBy("_k", "meter_id").limit(sample_size).drop("_k")


def silhouette_sampled(points: DataFrame, sample_size: int = 2000, seed: int = 42, block_rows: int = 2048) -> DataFrame:
    """n_sampled and the mean silhouette of a seeded sample scored against all points."""
    scores = sampled_by_labeling(points, sample_size, seed, block_rows).where(F.col("labeling") == 0)
    return scores.select(
        F.col("n_sampled"), F.col("silhouette").alias("silhouette_est")
    )


def sampled_by_labeling(
    points: DataFrame, sample_size: int, seed: int = 42, block_rows: int = 2048
) -> DataFrame:
    """Per labeling: n_sampled and the mean silhouette of one seeded sample, at linear cost.

    As in the exact form, the silhouette is NULL with fewer than two clusters.
    """
    sample = sample_points(points, sample_size, seed)
    stats = point_silhouettes(points, sample, block_rows).groupBy("labeling").agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg("s").alias("silhouette")
    )
    return _cluster_counts(points).join(stats, "labeling").select(
        "labeling", "n_sampled", F.when(F.col("n_clusters") >= 2, F.col("silhouette")).alias("silhouette")
    )
