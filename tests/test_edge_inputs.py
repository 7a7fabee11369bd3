"""Inputs at the edges: six-decimal readings, clean and all-bad deliveries, unusual but valid lines, one meter."""

import datetime as dt

import pytest

from wattscope.config import FEATURES
from wattscope.functions.stats import exact_avg
from wattscope.operators import approx, daily, kmeans, pca, silhouette, store
from wattscope.plans import ingest
from wattscope.sources.delivery import read_delivery_files
from wattscope.sources.tables import READINGS_SCHEMA, read_readings
from wattscope.streaming import readings as streams


def test_six_decimal_energy(spark):
    t = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(1, t, 0.000001), (1, t + dt.timedelta(minutes=30), 0.000002)]
    readings = spark.createDataFrame(rows, "meter_id long, ts timestamp, power_kw double")
    one, two = (daily.daily_partials(readings.where(f"power_kw {c} 0.0000015")) for c in "<>")
    merged = daily.finish_daily(daily.merge_partials(one.unionByName(two))).first()
    assert merged.daily_kwh == daily.daily_energy(readings).first().daily_kwh == 1.5e-6
    means = spark.createDataFrame([(1.5e-6,), (2.5e-6,), (1.5e-6,)], "e double").agg(exact_avg("e")).first()
    assert means[0] == pytest.approx(5.5e-6 / 3, rel=1e-12)


def test_deliveries(spark, tmp_path):
    head = "ID;horodate;valeur\n"
    good = "00000000000000000000012;2024-03-01T10:00:00+01;1.5\n12;2024-03-01T10:30:00.123456789Z;2\n12;2024-03-01T10:30-0130;3"
    for folder, text in (("clean", head + good), ("bad", head + "x;y;z")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "relevé du 3+4.csv").write_text(text, encoding="utf-8")
        lines = read_delivery_files(spark, str(tmp_path / folder))
        readings = ingest.ingest_lines(lines, str(tmp_path / f"{folder}-out")).orderBy("line_no").collect()
        bad = ingest.read_quarantine(spark, str(tmp_path / f"{folder}-out")).collect()
        assert {r.file_name for r in [*readings, *bad]} == {"relevé du 3+4.csv"}
        assert (len(readings), len(bad)) == ((3, 0) if folder == "clean" else (0, 1))
        if readings:
            at = [r.ts.astimezone(dt.timezone.utc) if r.ts.tzinfo else r.ts for r in readings]
            assert [(r.meter_id, r.power_kw) for r in readings] == [(12, 1.5), (12, 2.0), (12, 3.0)]
            assert [(t.hour, t.minute, t.microsecond) for t in at] == [(9, 0, 0), (10, 30, 123456), (12, 0, 0)]


def test_kmeans_has_no_silent_limit_and_no_order(spark):
    rows = [(i, [float((i * 37) % 101) / 7, float((i * 53) % 97) / 11]) for i in range(400)]
    points = spark.createDataFrame(rows, "meter_id long, x array<double>")
    runs = [kmeans.kmeans(points.repartition(n), 5, 3) for n in (1, 7, 40)]
    assert all(r.converged for r in runs)
    assert runs[0].centers == runs[1].centers == runs[2].centers
    with pytest.raises(RuntimeError):
        kmeans.kmeans(points, 5, 3, max_iter=1)


def test_one_meter_has_no_components(spark):
    scaled = spark.createDataFrame([(1, 0.0, 0.0)], "meter_id long, a double, b double")
    found = pca.fit_pca(scaled, 2, ["a", "b"])
    assert found.ratios == [0.0, 0.0] and pca.project(scaled, found, ["a", "b"]).first()[1:] == (0.0, 0.0)


def test_medians_of_no_meter_have_all_features(spark):
    none = spark.createDataFrame([], ", ".join(f"{c} double" for c in FEATURES))
    found = approx.approx_feature_medians(none).collect()
    assert sorted(r.feature for r in found) == sorted(FEATURES)
    assert all(r.n_values == 0 and r.median_est is None for r in found)


def test_sampled_silhouette_needs_two_clusters(spark):
    points = spark.createDataFrame([(i, [float(i)], [0, i % 2]) for i in range(6)], "meter_id long, x array<double>, labels array<int>")
    one, two = silhouette.sampled_by_labeling(points, 4).orderBy("labeling").collect()
    assert (one.n_sampled, one.silhouette) == (4, None) and two.silhouette is not None


def test_arrival_ranges_reach_the_scan(spark, sf_small):
    readings = read_readings(spark, sf_small)
    batches = store.arrival_batches(readings, 3)
    assert sum(b.count() for b in batches) == readings.where("received_at is not null").count()
    plan = batches[1]._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan


def test_untouched_partitions_keep_their_files(spark, tmp_path):
    day = [dt.datetime(2024, 1, d, 10, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = spark.createDataFrame([(m, d, 1.0, d) for m in range(40) for d in day], READINGS_SCHEMA)
    kept = store.ReadingStore(spark, str(tmp_path / "store"), buckets=4)
    kept.merge(rows, "first")
    before = {p.relative_to(tmp_path) for p in tmp_path.rglob("*.parquet")}
    kept.merge(spark.createDataFrame([(1, day[0], 2.0, day[1])], READINGS_SCHEMA), "second")
    after = {p.relative_to(tmp_path) for p in tmp_path.rglob("*.parquet")}
    assert len({p.parent for p in before - after}) == 1
    assert kept.read().count() == 80 and kept.read().where("power_kw = 2").count() == 1


def test_streams_without_usable_readings(spark, tmp_path):
    assignments = spark.createDataFrame([(1, 0)], "meter_id long, cluster int")
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    landing = tmp_path / "landing"
    landing.mkdir()
    for state, rows in (("empty", 0), ("no id", 1)):
        if rows:
            spark.createDataFrame([(None, t, 1.0, t)], READINGS_SCHEMA).write.parquet(str(landing / "a"))
        out = [str(tmp_path / f"{state}-{k}") for k in range(5)]
        assert streams.stream_daily_energy(spark, str(landing), out[0]).count() == 0
        assert tuple(streams.stream_dataset_profile(spark, str(landing), out[1]).first()) == (rows, 0)
        assert streams.stream_active_days(spark, str(landing), out[2]).count() == 0
        assert streams.stream_meter_features(spark, str(landing), out[3]).count() == 0
        assert streams.stream_cluster_intraday(spark, str(landing), assignments, out[4]).count() == 0
    spark.createDataFrame([(1, t, 1.0, t)], READINGS_SCHEMA).write.parquet(str(landing / "b"))
    assert streams.stream_meter_features(spark, str(landing), out[3]).count() == 1
