"""Model jobs on the stored tables, checked against NumPy on the same inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.plans import daily, models, reports


@pytest.fixture(scope="module")
def scaled(spark, sf_mid):
    rows = reports.scaled_features(spark, sf_mid).orderBy("meter_id").collect()
    ids = [r.meter_id for r in rows]
    return ids, np.array([[r[c] for c in FEATURES] for r in rows], dtype=float)


def test_scaled_features_laws(scaled):
    _, x = scaled
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    var = x.var(0)
    assert all(math.isclose(v, 1, abs_tol=1e-9) or abs(v) < 1e-12 for v in var)
    assert np.all(x[:, FEATURES.index("r_global")] == 0)


def test_pca_matches_eigen_decomposition(spark, sf_mid, scaled):
    ids, x = scaled
    got = {r.meter_id: (r.pc1, r.pc2) for r in models.pca_projection(spark, sf_mid).collect()}
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    comps = vecs[:, order[:2]]
    for j in range(2):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] *= -1
    want = x @ comps
    for i, m in enumerate(ids):
        assert np.allclose(got[m], want[i], atol=1e-6)
    ratios = [r.explained_variance_ratio for r in models.pca_explained_variance(spark, sf_mid).orderBy("component").collect()]
    assert np.allclose(ratios, vals[order[:2]] / vals.sum(), atol=1e-9)


def test_nearest_centroid_matches_brute_force(spark, sf_mid, scaled):
    ids, x = scaled
    labels = {r.id: r.cluster for r in spark.read.parquet(f"{sf_mid}/meter_labels.parquet").collect()}
    clusters = sorted({labels[m] for m in ids if m in labels})
    centres = np.array([x[[labels.get(m) == c for m in ids]].mean(0) for c in clusters])
    got = {r.meter_id: (r.cluster, r.distance) for r in models.nearest_centroid_assign(spark, sf_mid).collect()}
    for i, m in enumerate(ids):
        d = np.sqrt(((centres - x[i]) ** 2).sum(1))
        assert got[m][0] == clusters[int(np.argmin(d))]
        assert math.isclose(got[m][1], d.min(), abs_tol=1e-9)


def test_segmentation_is_a_fixed_point(spark, sf_mid, scaled):
    ids, x = scaled
    seg = {r.meter_id: r.cluster for r in models.segment_meters(spark, sf_mid, restarts=5, sweep_restarts=2).collect()}
    lab = np.array([seg[m] for m in ids])
    assert set(lab) <= set(range(10))
    centres = {c: x[lab == c].mean(0) for c in set(lab)}
    for i in range(len(ids)):
        d = {c: ((x[i] - v) ** 2).sum() for c, v in centres.items()}
        assert d[lab[i]] <= min(d.values()) + 1e-9


def test_classifier_gradient_on_training_meters(spark, sf_mid):
    table, model = models.fit_residences(spark, sf_mid)
    train = table.where(F.col("split") == "train").orderBy("meter_id").collect()
    y = np.array([r.label for r in train], dtype=float)
    z = []
    for r in train:
        row = []
        for c in FEATURES:
            v = r[c]
            v = model.medians[c] if v is None or not math.isfinite(v) else v
            mean, std = model.scaler[c]
            row.append(0.0 if std == 0 else (v - mean) / std)
        z.append(row + [1.0])
    z = np.array(z)
    beta = np.array(model.coefficients + [model.intercept])
    n = len(y)
    counts = {label: int((y == label).sum()) for label in set(y)}
    w = np.array([n / (2 * counts[label]) for label in y])
    p = 1 / (1 + np.exp(-z @ beta))
    grad = beta + z.T @ (w * (p - y))
    assert np.abs(grad).max() < 1e-4 * max(1.0, np.abs(beta).max())


def test_feature_table_has_one_row_per_metered_id(spark, sf_mid):
    check = reports.feature_row_check(spark, sf_mid).first()
    assert check.ok and check.n_rows == check.n_input_meters
    assert daily.meter_features(spark, sf_mid).count() == check.n_rows


def test_reports_count_the_test_meters(spark, sf_mid):
    scored = {r.meter_id: r for r in models.classify_residences(spark, sf_mid).collect()}
    test = [(r.label, r.score) for r in scored.values() if r.split == "test"]

    def counts(t):
        return tuple(sum(1 for y, s in test if (s >= t) == p and y == c) for p, c in ((True, 1), (True, 0), (False, 1), (False, 0)))

    report = models.model_evaluation(spark, sf_mid).first()
    assert report.n_test == len(test) > 0 and (report.tp, report.fp, report.fn, report.tn) == counts(0.5)
    for r in models.classifier_threshold_sweep(spark, sf_mid).collect():
        assert (r.tp, r.fp, r.fn, r.tn) == counts(r.threshold)
        assert math.isclose(r.precision, r.tp / (r.tp + r.fp) if r.tp + r.fp else 0)
    every = {r.meter_id: r.score for r in models.score_all_meters(spark, sf_mid).collect()}
    assert len(every) == daily.meter_features(spark, sf_mid).count()
    assert all(math.isclose(every[m], r.score, abs_tol=1e-6) for m, r in scored.items())


def test_class_balance_counts_the_split(spark, sf_mid):
    split = reports.stratified_split(spark, sf_mid).collect()
    found = reports.class_balance(spark, sf_mid).collect()
    assert len(found) == 9
    for r in found:
        assert r.n == sum(1 for s in split if r.split in ("all", s.split) and r.label in (None, s.label))
