"""Streaming jobs resume from their checkpoints without loss or double counting."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import quality as Q
from wattscope.operators import store
from wattscope.operators.store import DailyStore
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings, read_readings
from wattscope.streaming import ingest as SI
from wattscope.streaming import readings as SR

UTC = dt.timezone.utc


def _land(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={i:04d}"))


@pytest.fixture(scope="module")
def feed(spark, sf_small):
    rows = read_readings(spark, sf_small)
    cut1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cut2 = dt.datetime(2024, 9, 1, tzinfo=UTC)
    r = F.col("received_at")
    return rows, [rows.where(r < cut1), rows.where((r >= cut1) & (r < cut2)), rows.where(r >= cut2)]


def _sorted(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_daily_energy_resumes(spark, feed):
    rows, parts = feed
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _land(parts[0], landing, 0)
    _land(parts[1], landing, 1)
    first = SR.stream_daily_energy(spark, landing, out)
    assert _sorted(first) == _sorted(D.daily_energy(clean_readings(parts[0].unionByName(parts[1]))))
    _land(parts[2], landing, 2)
    SR.stream_daily_energy(spark, landing, out)
    again = SR.stream_daily_energy(spark, landing, out)
    assert _sorted(again) == _sorted(D.daily_energy(clean_readings(rows)))


def test_profile_and_features_resume(spark, feed):
    rows, parts = feed
    landing = tempfile.mkdtemp(prefix="land-")
    out_p, out_f = tempfile.mkdtemp(prefix="out-p-"), tempfile.mkdtemp(prefix="out-f-")
    _land(parts[0], landing, 0)
    SR.stream_dataset_profile(spark, landing, out_p)
    SR.stream_meter_features(spark, landing, out_f)
    _land(parts[1], landing, 1)
    _land(parts[2], landing, 2)
    prof = SR.stream_dataset_profile(spark, landing, out_p)
    assert _sorted(prof) == _sorted(Q.dataset_profile(rows))
    feats = SR.stream_meter_features(spark, landing, out_f)
    want = FE.build_features(D.build_daily(clean_readings(rows)))
    assert _sorted(feats) == _sorted(want)


def test_file_ingest_takes_each_file_once(spark):
    landing, out = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="out-")
    # Made-up delivery files for the test.
    with open(os.path.join(landing, "d1.csv"), "w", newline="") as f:
        f.write("ID;horodate;valeur\n1;2024-01-01T00:00:00Z;1.0\n1;2024-01-01T00:30:00Z;bad\n")
    first = SI.stream_ingest(spark, landing, out)
    assert first.count() == 1
    with open(os.path.join(landing, "d1_resent.csv"), "w", newline="") as f:
        f.write("ID;horodate;valeur\n1;2024-01-01T00:00:00Z;1.0\n")
    SI.stream_ingest(spark, landing, out)
    again = SI.stream_ingest(spark, landing, out)
    assert sorted(r.file_name for r in again.collect()) == ["d1.csv", "d1_resent.csv"]
    assert SI.streamed_quarantine(spark, out).count() == 1


def test_many_small_files_share_a_batch(spark):
    landing, out = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="out-")
    heads = ("ID;horodate;valeur", "valeur;id;Horodate", "ID;time;valeur")
    # Made-up delivery files for the test: fields in two orders, and a header that can't be read.
    for i in range(120):
        row = "0.5;7;2024-01-01T00:00:00Z" if i % 3 == 1 else "7;2024-01-01T00:00:00Z;0.5"
        with open(os.path.join(landing, f"d{i:03d}.csv"), "w", newline="") as f:
            f.write(f"{heads[i % 3]}\r\n{row}\r\n\r\n")
    got = SI.stream_ingest(spark, landing, out).collect()
    assert sorted(r.file_name for r in got) == [f"d{i:03d}.csv" for i in range(120) if i % 3 < 2]
    assert {(r.line_no, r.meter_id, r.power_kw) for r in got} == {(2, 7, 0.5)}
    assert SI.streamed_quarantine(spark, out).count() == 80
    assert [d for d in os.listdir(os.path.join(out, "parsed")) if d.startswith("batch_id=")] == ["batch_id=0"]


def test_schema_of_reading_stream_is_fixed(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    stream = SR.reading_stream(spark, folder)
    assert stream.isStreaming and stream.schema.simpleString() == spark.createDataFrame([], READINGS_SCHEMA).schema.simpleString()


def test_replayed_batch_counts_once(spark, feed):
    rows, parts = feed
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for i, p in enumerate(parts):
        _land(p, landing, i)
    want = _sorted(SR.stream_daily_energy(spark, landing, out))
    assert want == _sorted(D.daily_energy(clean_readings(rows)))
    for name in ("2", ".2.crc"):  # as if stopped before the last commit
        os.remove(os.path.join(out, "_checkpoint", "commits", name))
    assert _sorted(SR.stream_daily_energy(spark, landing, out)) == want


def test_repeats_across_batches(spark, feed):
    rows, parts = feed
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    seen = None
    for i, p in enumerate(parts):
        _land(p, landing, i)
        seen = p if seen is None else seen.unionByName(p)
        got = SR.stream_repeated_readings(spark, landing, out)
        assert _sorted_with_nulls(got) == _sorted_with_nulls(Q.repeated_readings(clean_readings(seen)))


def _sorted_with_nulls(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeats_leave_earlier_batches_as_written(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    written = set()
    for i in range(3):
        at = dt.datetime(2024, 3, 1 + i, tzinfo=UTC)
        first = dt.datetime(2024, 3, 1, tzinfo=UTC)
        _land(spark.createDataFrame([(1, at, 1.0, at), (1, first, float(i), at)], READINGS_SCHEMA), landing, i)
        got = SR.stream_repeated_readings(spark, landing, out).collect()
        assert [(r.ts.day, r.n_rows, r.n_values, r.last_power_kw) for r in got] == [(1, i + 2, max(i + 1, 2), max(float(i), 1.0))]
        now = {os.path.join(d, f) for d, _, files in os.walk(out) for f in files if f.endswith(".parquet")}
        assert written <= now
        written = now


def test_only_batches_with_the_same_meter_and_day_are_looked_up(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for i, day in enumerate((1, 5, 5)):
        at = dt.datetime(2024, 3, day, tzinfo=UTC)
        _land(spark.createDataFrame([(1, at, float(i), at)], READINGS_SCHEMA), landing, i)
        got = SR.stream_repeated_readings(spark, landing, out).collect()
        first = os.path.join(out, "seen", "batch_id=0")
        for name in os.listdir(first):
            with open(os.path.join(first, name), "w") as f:
                f.write("made up for the test: a file that no later batch needs")
    assert [(r.ts.day, r.n_rows, r.n_values, r.last_power_kw) for r in got] == [(5, 2, 2, 2.0)]


def test_repeats_with_odd_rows_in_every_batch(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    t, nan = [dt.datetime(2024, 3, day, tzinfo=UTC) for day in range(1, 5)], float("nan")
    batches = [
        [(None, t[0], 1.0, t[0])],
        [(1, t[0], nan, t[0]), (2, t[1], 1.0, t[1]), (None, t[0], 1.0, t[0])],
        [(3, t[3], 1.0, t[3]), (3, t[3], 1.0, t[3])],
        [(1, t[0], None, t[2]), (2, t[1], 1.0, t[1]), (2, t[1], 1.0, t[1]), (2, t[2], None, t[2])],
        [(None, t[0], None, t[3]), (1, t[0], 4.0, t[3]), (3, t[3], nan, t[3])],
    ]
    seen = []
    for i, rows in enumerate(batches):
        _land(spark.createDataFrame(rows, READINGS_SCHEMA), landing, i)
        seen += rows
        want = Q.repeated_readings(clean_readings(spark.createDataFrame(seen, READINGS_SCHEMA)))
        assert _sorted_with_nulls(SR.stream_repeated_readings(spark, landing, out)) == _sorted_with_nulls(want)


def test_a_batch_is_read_once_for_the_daily_store(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(frames):
        for pdf in frames:
            rows.add(len(pdf))
            yield pdf

    store = DailyStore(spark, tempfile.mkdtemp(prefix="daily-"))
    for i in range(2):
        at = dt.datetime(2024, 3, 1 + i, tzinfo=UTC)
        feed = spark.createDataFrame([(m, at, 1.0, at) for m in range(50)], READINGS_SCHEMA)
        store.apply(feed.mapInPandas(counted, READINGS_SCHEMA), f"batch-{i}")
    assert rows.value == 100
    assert store.read().count() == 100


def test_a_batch_is_read_once_for_the_features(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for pdf in frames:
            read.add(len(pdf))
            yield pdf

    def clean(rows):
        return clean_readings(rows).mapInPandas(counted, READINGS_SCHEMA)

    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = []
    for i in range(2):
        at = dt.datetime(2024, 3, 1 + i, tzinfo=UTC)
        new = [(m, at, 1.0 + m, at) for m in range(i, 20)] + [(3, at, None, at), (3, at, None, at), (None, at, 1.0, at)]
        _land(spark.createDataFrame(new, READINGS_SCHEMA), landing, i)
        rows += new
    with monkeypatch.context() as patched:
        patched.setattr(SR, "clean_readings", clean)
        patched.setattr(store, "clean_readings", clean)
        got = SR.stream_meter_features(spark, landing, out)
    assert read.value == len([r for r in rows if r[0] is not None])
    want = FE.build_features(D.build_daily(clean_readings(spark.createDataFrame(rows, READINGS_SCHEMA))))
    assert _sorted_with_nulls(got) == _sorted_with_nulls(want)
