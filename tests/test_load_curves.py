"""Load curves and delivery reconciliation against small cases worked out by hand or in plain Python."""

import datetime as dt
import math
import random

from wattscope.operators.load_curves import complete_load_curves
from wattscope.operators.reconcile import reconcile
from wattscope.plans import ingest, writes
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings

UTC = dt.timezone.utc
HALF_HOUR = dt.timedelta(minutes=30)


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def _expected(rows, max_gap):
    latest = {}
    for meter, ts, kw, received in rows:
        if meter is None:
            continue
        kw = None if kw is not None and math.isnan(kw) else kw
        key = (received, kw is not None, kw or 0.0)
        if (meter, ts) not in latest or key > latest[meter, ts][0]:
            latest[meter, ts] = (key, kw)
    out = {}
    for meter in {m for m, _ in latest}:
        measured = {t: kw for (m, t), (_, kw) in latest.items() if m == meter and kw is not None}
        for day in {t.date() for m, t in latest if m == meter}:
            for i in range(48):
                slot = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + i * HALF_HOUR
                earlier = max((t for t in measured if t <= slot), default=None)
                later = min((t for t in measured if t >= slot), default=None)
                if slot in measured:
                    out[meter, slot] = (measured[slot], "measured")
                elif earlier and later and later - earlier <= max_gap:
                    share = (slot - earlier) / (later - earlier)
                    out[meter, slot] = (measured[earlier] + (measured[later] - measured[earlier]) * share, "interpolated")
                else:
                    out[meter, slot] = (None, "missing")
    return out


def test_load_curves_match_plain_python(spark):
    rng = random.Random(5)
    rows = []
    for meter in (0, 7, None):
        for step in range(48 * 5):
            ts = _at(1) + step * HALF_HOUR
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                kw = rng.choice([None, math.nan, 0.0, -0.5, round(rng.random(), 3)])
                rows.append((meter, ts, kw, _at(10 + rng.randrange(3))))
    rows.append((8, _at(2, 12), None, _at(3)))  # a day without any value
    want = _expected(rows, dt.timedelta(hours=2))
    for parts in (1, 7):
        rng.shuffle(rows)
        feed = spark.createDataFrame(rows + rows[:20], READINGS_SCHEMA).repartition(parts)
        got = complete_load_curves(clean_readings(feed)).collect()
        assert len(got) == len(want)
        for r in got:
            kw, source = want[r.meter_id, r.slot_start.replace(tzinfo=UTC) if r.slot_start.tzinfo is None else r.slot_start]
            assert r.source == source
            assert r.power_kw == kw or math.isclose(r.power_kw, kw, abs_tol=1e-12)


def test_gap_across_midnight_is_filled_up_to_the_limit(spark):
    feed = spark.createDataFrame(
        [(1, _at(1, 23), 1.0, _at(2)), (1, _at(2, 1), 3.0, _at(3)), (1, _at(2, 4), 9.0, _at(3))], READINGS_SCHEMA
    )
    got = {r.slot_start.strftime("%d %H:%M"): (r.power_kw, r.source) for r in complete_load_curves(feed).collect()}
    assert len(got) == 96
    assert got["02 00:00"] == (2.0, "interpolated")
    assert got["02 02:00"] == (None, "missing")


def test_slots_stay_sorted_and_are_never_held_in_a_table(spark):
    feed = spark.createDataFrame([(1, _at(1), 1.0, _at(2))], READINGS_SCHEMA)
    plan = complete_load_curves(feed)._jdf.queryExecution().executedPlan().toString()
    nodes = [line.strip(" :+-*()0123456789").split("(")[0].split(" ")[0] for line in plan.splitlines()]
    assert nodes.count("Window") == 1
    assert nodes.count("Sort") == 2  # once per exchange
    assert not [n for n in nodes if "HashAggregate" in n]


def test_no_readings_no_slots(spark):
    assert complete_load_curves(spark.createDataFrame([], READINGS_SCHEMA)).count() == 0


def test_reconcile_statuses(spark):
    t, other = _at(1), _at(2)
    feed = spark.createDataFrame(
        [(0, t, 1.0, t), (0, t, 2.0, t), (0, t, 2.0, t), (5, t, None, t), (None, t, 4.0, t)], READINGS_SCHEMA
    )
    lines = spark.createDataFrame(
        [("a", 2, 0, t, 2.0), ("a", 3, 0, t, 7.0), ("a", 4, 5, t, None), ("b", 2, 5, other, 1.0), ("b", 3, 0, t, 2.0)],
        "file_name string, line_no long, meter_id long, ts timestamp, power_kw double",
    )
    got = {(r.file_name, r.line_no): (r.n_loaded, r.status) for r in reconcile(lines, clean_readings(feed)).collect()}
    assert got == {
        ("a", 2): (3, "equal"),
        ("a", 3): (3, "different"),
        ("a", 4): (1, "equal"),
        ("b", 2): (0, "absent"),
        ("b", 3): (3, "equal"),
    }


def test_reconcile_exchanges_the_feed_once_and_keeps_odd_lines(spark):
    t, schema = _at(1), "file_name string, line_no long, meter_id long, ts timestamp, power_kw double"
    feed = spark.createDataFrame([(1, t, 0.0, t), (1, t, None, t), (None, t, 1.0, t)], READINGS_SCHEMA)
    lines = spark.createDataFrame(
        [("a", 2, 1, t, -0.0), ("a", 2, 1, t, -0.0), ("a", 3, None, t, 1.0), ("a", 4, 1, None, 0.0), ("a", 5, 1, t, None)],
        schema,
    )
    checked = reconcile(lines, feed)
    assert sorted((r.line_no, r.n_loaded, r.status) for r in checked.collect()) == [
        (2, 2, "equal"), (2, 2, "equal"), (3, 0, "absent"), (4, 0, "absent"), (5, 2, "equal")
    ]
    plan = checked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
    assert reconcile(lines.limit(0), feed).count() == 0
    assert {r.status for r in reconcile(lines, feed.limit(0)).collect()} == {"absent"}


def test_every_delivered_line_is_reconciled(spark, sf_small):
    got = ingest.reconcile_deliveries(spark, sf_small)
    assert got.count() == ingest.ingest_reading_files(spark, sf_small).count()


def test_daily_table_as_parquet_equals_csv(spark, sf_small, tmp_path):
    for _ in range(2):  # the second write replaces the first
        got = writes.daily_table_roundtrip_parquet(spark, sf_small, str(tmp_path / "daily"))
    want = writes.build_daily_table(spark, sf_small)
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
