"""Models and metrics against brute-force NumPy versions and hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.functions.quantiles import exact_medians
from wattscope.operators import classify as C
from wattscope.operators import kmeans as K
from wattscope.operators import metrics as M
from wattscope.operators import pca as P
from wattscope.operators import prep as PR
from wattscope.operators import silhouette as S


def _points(spark, xs, labels):
    return spark.createDataFrame(
        [(i, [float(v) for v in x], [int(v) for v in lab]) for i, (x, lab) in enumerate(zip(xs, labels))],
        "meter_id long, x array<double>, labels array<int>",
    )


def brute_silhouette(x, lab):
    x = np.asarray(x, float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_line_example(spark):
    pts = _points(spark, [[0], [1], [4], [5]], [[0], [0], [1], [1]])
    row = S.silhouette(pts).first()
    assert math.isclose(row.silhouette, 0.746032, abs_tol=1e-6)
    assert row.n_points == 4 and row.n_clusters == 2


@pytest.mark.parametrize("block_rows", [3, 2048])
def test_silhouette_matches_brute_force_for_several_labelings(spark, block_rows):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 3))
    labs = np.stack([rng.integers(0, 3, 40), rng.integers(0, 5, 40)], axis=1)
    got = {r.labeling: r.silhouette for r in S.silhouette(_points(spark, x, labs), block_rows).collect()}
    for j in range(2):
        assert math.isclose(got[j], brute_silhouette(x, labs[:, j]), abs_tol=1e-9)


def test_silhouette_sample_of_everything_is_exact(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(30, 2))
    lab = rng.integers(0, 3, 30)
    pts = _points(spark, x, lab[:, None])
    row = S.silhouette_sampled(pts, sample_size=1000, block_rows=7).first()
    assert row.n_sampled == 30
    assert math.isclose(row.silhouette_est, brute_silhouette(x, lab), abs_tol=1e-9)


def test_silhouette_single_cluster_is_null(spark):
    row = S.silhouette(_points(spark, [[0], [1]], [[0], [0]])).first()
    assert row.silhouette is None and row.n_clusters == 1


def test_kmeans_fixed_point_and_partition_independence(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 0.3, size=(25, 2)) for c in ((0, 0), (3, 3), (0, 4))])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "meter_id long, x array<double>")
    run = K.kmeans(df, 3, restarts=4, seed=42)
    again = K.kmeans(df.repartition(5), 3, restarts=4, seed=42)
    assert np.allclose(run.centers, again.centers)
    assigned = {r.meter_id: r.cluster for r in K.assign(df, run.centers).collect()}
    centers = np.array(run.centers)
    for i, p in enumerate(x):
        d = ((centers - p) ** 2).sum(1)
        assert d[assigned[i]] <= d.min() + 1e-12
    for c in range(3):
        members = x[[assigned[i] == c for i in range(len(x))]]
        assert np.allclose(members.mean(0), centers[c])
    assert math.isclose(run.inertia, sum(((x - centers[[assigned[i] for i in range(len(x))]]) ** 2).sum(1)))


def test_kmeans_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(i, [float(i % 2)]) for i in range(6)], "meter_id long, x array<double>")
    run = K.kmeans(df, 4, restarts=2)
    assert len(run.centers) == 2


def test_pca_line_example(spark):
    df = spark.createDataFrame([(1, -1.0, -1.0), (2, 0.0, 0.0), (3, 1.0, 1.0)], "meter_id long, a double, b double")
    comps = P.fit_pca(df, k=2, cols=["a", "b"])
    got = {r.meter_id: r.pc1 for r in P.project(df, comps, cols=["a", "b"]).collect()}
    assert math.isclose(got[1], -math.sqrt(2), abs_tol=1e-9) and math.isclose(got[3], math.sqrt(2), abs_tol=1e-9)
    assert math.isclose(comps.ratios[0], 1.0, abs_tol=1e-9) and abs(comps.ratios[1]) < 1e-9


def test_scaler_population_std(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 1.0)], "meter_id long, a double, b double")
    rows = PR.apply_scaler(df, PR.fit_scaler(df, ["a", "b"])).orderBy("meter_id").collect()
    assert [(r.a, r.b) for r in rows] == [(-1.0, 0.0), (1.0, 0.0)]


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_medians(df, ["v"]) == {"v": 2.5}
    many = spark.range(0, 100_001).select((F.col("id") % 1000).cast("double").alias("v"))
    assert exact_medians(many, ["v"])["v"] == float(np.median(np.arange(100_001) % 1000))


def test_split_quotas():
    assert PR.quotas({0: 428, 1: 72}) == {0: 86, 1: 14}


def test_stratified_split_counts_and_seed(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(500)], "meter_id long, label int")
    split = PR.stratified_split(df, seed=42)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n1 = sum(1 for i in range(500) if i % 7 == 0)
    q = PR.quotas({0: 500 - n1, 1: n1})
    assert counts[(0, "test")] == q[0] and counts[(1, "test")] == q[1]
    again = PR.stratified_split(df.repartition(7), seed=42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_class_weights(spark):
    split = spark.createDataFrame(
        [(i, 0, "train") for i in range(342)] + [(1000 + i, 1, "train") for i in range(58)],
        "meter_id long, label int, split string",
    )
    w = {r.label: r.weight for r in PR.class_weights(split).collect()}
    assert math.isclose(w[0], 0.584795, abs_tol=1e-6) and math.isclose(w[1], 3.448276, abs_tol=1e-6)


def test_classifier_gradient_vanishes(spark):
    rng = np.random.default_rng(5)
    n = 120
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.5 * rng.normal(size=n) > 0.8).astype(int)
    cols = ["f0", "f1", "f2"]
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    rows[3] = (3, int(y[3]), None, float(x[3, 1]), float(x[3, 2]))
    df = spark.createDataFrame(rows, "meter_id long, label int, f0 double, f1 double, f2 double")
    model = C.fit(df, cols=cols)
    med = model.medians
    z = np.array([[med[c] if v is None else v for c, v in zip(cols, r[2:])] for r in rows])
    mean = np.array([model.scaler[c][0] for c in cols])
    std = np.array([model.scaler[c][1] for c in cols])
    z = np.hstack([(z - mean) / std, np.ones((n, 1))])
    beta = np.array(model.coefficients + [model.intercept])
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    p = 1 / (1 + np.exp(-z @ beta))
    grad = beta + z.T @ (w * (p - y))
    assert np.abs(grad).max() < 1e-4 * max(1.0, np.abs(beta).max())
    scored = {r.meter_id: r.score for r in C.score(df, model).collect()}
    assert np.allclose([scored[i] for i in range(n)], p, atol=1e-9)


SWEEP_ROWS = [(1, 0.9), (1, 0.6), (1, 0.35), (0, 0.5), (0, 0.3), (0, 0.1)]


def test_threshold_sweep_hand_case(spark):
    scores = spark.createDataFrame(SWEEP_ROWS, "label int, score double")
    got = {r.threshold: r for r in M.threshold_sweep(scores, [0.3, 0.4, 0.5, 0.6, 0.7, 0.95]).collect()}
    assert (got[0.3].tp, got[0.3].fp, got[0.3].fn, got[0.3].tn) == (3, 2, 0, 1)
    assert math.isclose(got[0.3].precision, 0.6) and got[0.3].recall == 1 and math.isclose(got[0.3].f1, 0.75)
    assert got[0.6].precision == 1 and math.isclose(got[0.6].f1, 0.8)
    assert (got[0.95].precision, got[0.95].recall, got[0.95].f1) == (0, 0, 0)


def test_confusion_matrix_includes_zero_cells(spark):
    scores = spark.createDataFrame([(1, 0.9), (1, 0.8)], "label int, score double")
    cells = {(r.label, r.prediction): r.n for r in M.confusion_matrix(scores).collect()}
    assert cells == {(1, 1): 2}
    scores = spark.createDataFrame(SWEEP_ROWS, "label int, score double")
    cells = {(r.label, r.prediction): r.n for r in M.confusion_matrix(scores).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_classification_report_rows(spark):
    scores = spark.createDataFrame(SWEEP_ROWS, "label int, score double")
    rep = {r.row: r for r in M.classification_report(scores).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert math.isclose(rep["accuracy"].f1, 4 / 6) and rep["accuracy"].precision is None
    assert rep["1"].support == 3 and rep["weighted avg"].support == 6


def test_feature_order_is_model_order():
    assert len(FEATURES) == 19 and FEATURES[0] == "active_day_rate" and FEATURES[-1] == "r_winter"


def test_sampled_silhouette_per_labeling_equals_exact_when_sample_covers_all(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(25, 2))
    labs = np.stack([rng.integers(0, 2, 25), rng.integers(0, 4, 25)], axis=1)
    pts = _points(spark, x, labs)
    got = {r.labeling: (r.n_sampled, r.silhouette) for r in S.sampled_by_labeling(pts, 100, block_rows=6).collect()}
    for j in range(2):
        assert got[j][0] == 25 and math.isclose(got[j][1], brute_silhouette(x, labs[:, j]), abs_tol=1e-9)


def test_a_run_does_not_depend_on_the_runs_batched_with_it(spark):
    rng = np.random.default_rng(21)
    x = np.concatenate([rng.normal(c, 0.4, size=(20, 2)) for c in ((0, 0), (4, 0), (0, 4))])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "meter_id long, x array<double>")
    alone = K.fit_runs(df, K.make_runs([3], 3, 42))
    mixed = [r for r in K.fit_runs(df, K.make_runs([2, 5], 2, 42) + K.make_runs([3], 3, 42)) if r.k == 3]
    for a, b in zip(alone, mixed):
        assert a.seed == b.seed and np.allclose(a.centers, b.centers) and a.sizes == b.sizes
