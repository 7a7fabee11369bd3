"""CSV round trips equal what was written; approximate answers stay inside their stated bounds."""

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.operators import approx as AP
from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import profiles as PF
from wattscope.plans import daily as PD
from wattscope.plans import writes
from wattscope.sources.csv_files import read_csv_by_name, LABEL_SCHEMA
from wattscope.sources.tables import read_assignments, read_readings, read_segment_map


def test_daily_csv_round_trip_is_exact(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="daily-"), "csv")
    back = writes.build_daily_table(spark, odd_dir, out)
    want = PD.daily_table(spark, odd_dir)
    assert back.schema == want.schema or [f.dataType for f in back.schema] == [f.dataType for f in want.schema]
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_label_file_round_trip(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="labels-"), "csv")
    back = writes.export_meter_labels(spark, odd_dir, out)
    want = PF.export_labels(read_assignments(spark, odd_dir), read_segment_map(spark, odd_dir))
    assert [f.dataType.simpleString() for f in back.schema] == ["bigint", "int", "int"]
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    with open([os.path.join(out, p) for p in os.listdir(out) if p.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "id,label,cluster"


def test_csv_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="reordered-")
    with open(os.path.join(folder, "l.csv"), "w") as f:
        f.write("Cluster,ID,label\n3,123456789012,1\n")
    row = read_csv_by_name(spark, folder, LABEL_SCHEMA).first()
    assert (row.id, row.label, row.cluster) == (123456789012, 1, 3)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    readings = read_readings(spark, sf_mid)
    est = AP.approx_distinct_meters(readings).first()
    exact = readings.agg(F.count_distinct("meter_id")).first()[0]
    assert est.n_rows == readings.count()
    assert abs(est.n_meters_est - exact) <= 0.05 * exact


def _rank_ok(values, v, target, slack):
    values = sorted(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return any(abs(r - target) <= slack for r in range(lo, hi + 1))


def test_approx_daily_quantiles_rank_bounds(spark, sf_small):
    daily = D.build_daily(read_readings(spark, sf_small).where(F.col("meter_id").isNotNull()))
    est = {r.meter_id: r for r in AP.approx_daily_quantiles(daily).collect()}
    per_meter = {}
    for r in daily.select("meter_id", "daily_kwh").collect():
        per_meter.setdefault(r.meter_id, []).append(r.daily_kwh)
    for m, values in per_meter.items():
        pos = [v for v in values if v > 0]
        e = est[m]
        assert e.n_days == len(values) and e.n_positive_days == len(pos)
        if pos:
            assert e.th_est in pos and _rank_ok(pos, e.th_est, 0.2 * len(pos), 0.01 * len(pos) + 1)
        else:
            assert e.th_est is None
        assert e.p95_est in values and _rank_ok(values, e.p95_est, 0.95 * len(values), 0.01 * len(values) + 1)


def test_approx_feature_medians_rank_bounds(spark, sf_mid):
    features = FE.build_features(D.build_daily(read_readings(spark, sf_mid).where(F.col("meter_id").isNotNull())))
    est = {r.feature: r for r in AP.approx_feature_medians(features).collect()}
    rows = features.collect()
    assert set(est) == set(FEATURES)
    for c in FEATURES:
        values = [r[c] for r in rows if r[c] is not None and math.isfinite(r[c])]
        assert est[c].n_values == len(values)
        if values:
            assert _rank_ok(values, est[c].median_est, 0.5 * len(values), 0.001 * len(values) + 1)


def test_exact_median_matches_numpy_on_features(spark, sf_mid):
    from wattscope.operators.prep import fit_medians

    features = FE.build_features(D.build_daily(read_readings(spark, sf_mid).where(F.col("meter_id").isNotNull())))
    medians = fit_medians(features)
    rows = features.collect()
    for c in FEATURES:
        values = [r[c] for r in rows if r[c] is not None]
        want = float(np.median(values)) if values else 0.0
        assert math.isclose(medians[c], want, rel_tol=1e-12, abs_tol=1e-12), c
