"""Readings beyond any meter's reach, and model jobs while nothing is labelled yet."""

import datetime as dt

import pytest

from wattscope.operators import daily
from wattscope.plans import models, residences
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings


def test_huge_and_infinite_readings(spark):
    at = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(1, at, 1e13, at), (1, at, 0.25, at), (2, at, float("inf"), at), (2, at, -1e30, at), (2, at, 3.0, at)]
    days = {r.meter_id: r for r in daily.daily_energy(clean_readings(spark.createDataFrame(rows, READINGS_SCHEMA))).collect()}
    assert days[1].daily_kwh == 5e12 + 0.125 and days[1].daily_max_kw == 1e13
    assert (days[2].daily_kwh, days[2].daily_mean_kw, days[2].daily_max_kw, days[2].n_steps) == (1.5, 3.0, 3.0, 3)


@pytest.fixture(scope="module")
def unlabelled(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unlabelled"))
    for name in ("meter_readings", "segment_labels", "meter_labels"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.limit(0) if name == "meter_labels" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_model_jobs_without_labels(spark, unlabelled):
    assert models.classify_residences(spark, unlabelled).count() == 0
    scores = models.score_all_meters(spark, unlabelled).collect()
    assert scores and {r.score for r in scores} == {0.5}
    assert models.model_evaluation(spark, unlabelled).count() == 1
    assert residences.residence_use_changes(spark, unlabelled).where("changed").count() == 0
    nearest = models.nearest_centroid_assign(spark, unlabelled).collect()
    assert len(nearest) == len(scores) and {(r.cluster, r.distance) for r in nearest} == {(None, None)}
    assert [tuple(r) for r in models.silhouette_sampled(spark, unlabelled).collect()] == [(0, None)]
