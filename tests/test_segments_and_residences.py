"""Fresh segmentations, cross-validation and yearly use on the stored tables, checked by their laws."""

import numpy as np
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.operators import classify as C
from wattscope.operators import prep as PR
from wattscope.plans import daily, models, reports, residences, segments


def test_clustered_features_are_nearest_to_their_cluster_mean(spark, sf_mid):
    rows = segments.clustered_meter_features(spark, sf_mid, restarts=3).collect()
    scaled = {r.meter_id: [r[c] for c in FEATURES] for r in reports.scaled_features(spark, sf_mid).collect()}
    assert {r.meter_id for r in rows} == set(scaled) and len(rows) == len(scaled)
    x = np.array([scaled[r.meter_id] for r in rows])
    cluster = np.array([r.cluster for r in rows])
    numbers = sorted(set(cluster.tolist()))
    assert set(numbers) <= set(range(10))
    means = np.array([x[cluster == c].mean(0) for c in numbers])
    away = np.linalg.norm(x[:, None] - means[None], axis=2)
    own = away[np.arange(len(x)), [numbers.index(c) for c in cluster]]
    assert np.all(own <= away.min(1) + 1e-9)


def test_new_segmentation_profile_and_side_tables(spark, sf_mid, tmp_path):
    out = str(tmp_path / "profile")
    rows = segments.profile_new_segmentation(spark, sf_mid, restarts=3, out_dir=out).collect()
    features = daily.meter_features(spark, sf_mid).toPandas()
    clusters = spark.read.parquet(f"{out}/assignments").toPandas()
    both = features.merge(clusters, on="meter_id")
    assert [r.cluster for r in rows] == sorted(both.cluster.unique())
    for r in rows:
        own = both[both.cluster == r.cluster]
        assert r.n_meters == len(own)
        for c in FEATURES:
            want = own[c].astype(float).mean()
            assert (r[c] is None and np.isnan(want)) or np.isclose(r[c], want)
    for name in ("summary", "daily_curve", "intraday", "intraday_by_day_type", "map"):
        assert set(spark.read.parquet(f"{out}/{name}").toPandas().cluster) == {r.cluster for r in rows}
    examples = spark.read.parquet(f"{out}/examples").toPandas()
    assert examples.groupby("cluster").meter_id.nunique().eq(1).all()
    assert examples.groupby("cluster").size().max() <= segments.EXAMPLE_DAYS


def test_cross_validation_scores_unseen_meters(spark, sf_mid, tmp_path):
    out = str(tmp_path / "cv")
    got = residences.cross_validate_residences(spark, sf_mid, out_dir=out).toPandas()
    assert got.meter_id.is_unique
    for _, sizes in got.groupby("label").fold:
        n = sizes.value_counts().reindex(range(5), fill_value=0)
        assert n.max() - n.min() <= 1
    assert spark.read.parquet(f"{out}/by_fold").count() == got.fold.nunique()
    assert spark.read.parquet(f"{out}/threshold_sweep").count() == 5

    # A fold's own labels play no part in its scores.
    labelled = PR.labelled_meters(daily.meter_features(spark, sf_mid), reports.read_label_rows(spark, sf_mid)).drop("cluster")
    folds = spark.createDataFrame(got[["meter_id", "fold"]], "meter_id long, fold int")
    turned = labelled.join(folds, "meter_id").withColumn("label", F.when(F.col("fold") == 0, 1 - F.col("label")).otherwise(F.col("label")))
    again = C.cross_validate(turned, 5).where("fold = 0").toPandas().set_index("meter_id").score
    before = got[got.fold == 0].set_index("meter_id").score
    assert len(before) and np.allclose(again.reindex(before.index), before, atol=1e-6)


def test_one_fold_has_no_model(spark, sf_small):
    got = residences.cross_validate_residences(spark, sf_small, folds=1).collect()
    assert got and all((r.score, r.prediction) == (0.5, 1) for r in got)


def test_use_changes_score_each_year_alone(spark, sf_mid):
    got = residences.residence_use_changes(spark, sf_mid).toPandas()
    days = daily.daily_energy(spark, sf_mid).groupBy("meter_id", F.year("date").alias("year")).count().toPandas()
    assert not got.duplicated(["meter_id", "year"]).any()
    both = got.merge(days, on=["meter_id", "year"], how="outer")
    assert (both["count"] == both.n_days).all()
    last = {}
    for r in got.sort_values(["meter_id", "year"]).itertuples():
        assert r.prediction == int(r.score >= 0.5)
        if r.meter_id in last:
            assert r.previous_prediction == last[r.meter_id] and r.changed == (r.prediction != last[r.meter_id])
        else:
            assert np.isnan(r.previous_prediction) and r.changed is None
        last[r.meter_id] = r.prediction


def test_a_single_year_scores_like_the_whole_feed(spark, sf_mid, tmp_path):
    tables = str(tmp_path / "tables")
    feed = spark.read.parquet(f"{sf_mid}/meter_readings.parquet").where("ts >= timestamp'2024-01-01 00:00:00Z'")
    feed.write.parquet(f"{tables}/meter_readings.parquet")
    spark.read.parquet(f"{sf_mid}/meter_labels.parquet").write.parquet(f"{tables}/meter_labels.parquet")
    got = {r.meter_id: r.score for r in residences.residence_use_changes(spark, tables).collect()}
    want = {r.meter_id: r.score for r in models.score_all_meters(spark, tables).collect()}
    assert got.keys() == want.keys() and all(np.isclose(got[m], want[m]) for m in want)
