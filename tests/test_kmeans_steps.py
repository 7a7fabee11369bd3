"""K-means beyond small, friendly points: large distances, emptied clusters, and skipped distances."""

import numpy as np
import pytest

from wattscope.operators import kmeans as K
from wattscope.operators.lloyd import Steps
from wattscope.plans import models


def frame(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "meter_id long, x array<double>")


def check_fit(x, run):
    """Centres are their members' means, every point is with its nearest centre, and the sums are theirs."""
    d2 = ((x[:, None] - np.array(run.centers)) ** 2).sum(axis=2)
    label = d2.argmin(axis=1)
    for c, centre in enumerate(run.centers):
        own = x[label == c]
        assert len(own) == run.sizes[c]
        assert np.allclose(own.mean(axis=0), centre, rtol=1e-12, atol=1e-9)
        assert run.within[c] == pytest.approx(((own - own.mean(axis=0)) ** 2).sum(), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("scale", [1e-9, 1e5, 1e12])
def test_sums_hold_distances_of_any_size(spark, scale):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3)) * scale
    x[0] = 1000 * scale
    run = K.kmeans(frame(spark, x), 3, restarts=2)
    assert run.inertia == pytest.approx(sum(run.within)) and len(run.centers) == 3
    check_fit(x / scale, K.Run(3, 0, [[v / scale for v in c] for c in run.centers], run.sizes, [w / scale**2 for w in run.within]))


def test_an_emptied_cluster_moves_to_the_farthest_point(spark):
    x = np.array([[0.0], [1.0], [2.0], [10.0], [11.0], [50.0]])
    run = K.Run(k=3, seed=1, centers=[[1.0], [500.0], [600.0]])  # two centres without a point
    K._lloyd(Steps(frame(spark, x), 1, 50.0), [run], None)
    assert sorted(run.centers) == [[1.0], [10.5], [50.0]] and sorted(run.sizes) == [1, 2, 3]


def test_margins_skip_distances_and_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.r_[rng.normal(0, 1, (150, 4)), rng.normal(2, 1, (150, 4))]
    steps = []
    within = Steps.within
    monkeypatch.setattr(Steps, "within", lambda self, sets: (steps.append(self), within(self, sets))[1])
    runs = K.fit_runs(frame(spark, x), K.make_runs([4], 2))
    monkeypatch.setattr("wattscope.operators.lloyd.MOVING", 10**9)
    plain = K.fit_runs(frame(spark, x), K.make_runs([4], 2))
    assert [(r.centers, r.sizes, r.within) for r in runs] == [(r.centers, r.sizes, r.within) for r in plain]
    assert steps[1].looked == steps[1].full == steps[0].full
    assert steps[0].looked < 0.9 * steps[0].full
    check_fit(x, runs[0])


def test_fitted_segments_and_sweep_keep_their_laws(spark, sf_small):
    points = models.scaled_points(spark, sf_small)
    x = np.array([r["x"] for r in points.collect()])
    rows = models.kmeans_segments(spark, sf_small, k=4, restarts=3).orderBy("cluster").collect()
    check_fit(x, K.Run(4, 0, [r["centroid"] for r in rows], [r["n_meters"] for r in rows], [r["within_ss"] for r in rows]))
    assert len(rows) == min(4, len(np.unique(x, axis=0)))
    sweep = models.k_sweep(spark, sf_small, ks=(2, 3), restarts=3).orderBy("k").collect()
    assert [r["k"] for r in sweep] == [2, 3] and sweep[0]["inertia"] >= sweep[1]["inertia"]
    assert all(-1 <= r["silhouette"] <= 1 for r in sweep)
    assert [r["is_best"] for r in sweep] == [r["silhouette"] == max(s["silhouette"] for s in sweep) for r in sweep]
