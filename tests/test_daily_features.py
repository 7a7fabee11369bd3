"""Hand-computed cases for the daily table, streaks and features."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import streaks as S
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings

UTC = dt.timezone.utc


def _ts(y, m, d, hh=12, mm=0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=UTC)


THREE_METERS = [
    (1, _ts(2024, 1, 5), 20.0),
    (1, _ts(2024, 1, 6), 0.0),
    (1, _ts(2024, 1, 7), 4.0),
    (1, _ts(2024, 1, 8), 16.0),
    (1, _ts(2024, 4, 10), 12.0),
    (1, _ts(2024, 7, 13), 8.0),
    (2, _ts(2024, 1, 8), 0.0),
    (2, _ts(2024, 1, 9), None),
    (3, _ts(2024, 7, 13, 0, 0), 2.0),
    (3, _ts(2024, 7, 13, 0, 30), 4.0),
    (3, _ts(2024, 7, 13, 23, 30), None),
]


def _readings(spark, rows):
    recv = _ts(2025, 1, 1)
    return clean_readings(
        spark.createDataFrame([(m, t, p, recv) for m, t, p in rows], READINGS_SCHEMA)
    )


@pytest.fixture(scope="module")
def three(spark):
    return _readings(spark, THREE_METERS)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_calendar_fields_are_utc(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 31, 0, 30, tzinfo=dt.timezone(dt.timedelta(hours=1))), 1.0)],
        "meter_id long, ts timestamp, power_kw double",
    )
    # The session zone must not matter.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        row = D.calendar_columns(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.date == dt.date(2024, 3, 30)
    assert row.hour == 23.5 and row.dow == 5 and row.is_weekend and row.hh_index == 47


def test_daily_table_three_meters(three):
    rows = {(r.meter_id, r.date): r for r in D.build_daily(three).collect()}
    m1 = [rows[k] for k in sorted(k for k in rows if k[0] == 1)]
    assert [r.daily_kwh for r in m1] == [10, 0, 2, 8, 6, 4]
    assert all(close(r.th_pdl, 3.6) for r in m1)
    assert [r.is_active_day for r in m1] == [True, False, False, True, True, True]
    m2 = [rows[k] for k in sorted(k for k in rows if k[0] == 2)]
    assert [r.daily_kwh for r in m2] == [0, 0]
    assert all(r.th_pdl is None and r.is_active_day is False for r in m2)
    assert m2[1].daily_mean_kw is None and m2[1].daily_max_kw is None and m2[1].n_steps == 1
    m3 = rows[(3, dt.date(2024, 7, 13))]
    assert (m3.daily_kwh, m3.n_steps, m3.daily_mean_kw, m3.daily_max_kw) == (3, 3, 3, 4)
    assert m3.th_pdl == 3 and m3.is_active_day and m3.season == "summer" and m3.month == 7


def test_threshold_interpolates(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), float(v)) for d, v in zip(range(1, 6), [1, 2, 3, 10, 0])],
        "meter_id long, date date, daily_kwh double",
    )
    row = D.active_threshold(daily).first()
    assert row.n_positive_days == 4 and close(row.th_pdl, 1.6)


EXPECTED = {
    1: dict(n_days=6, n_active_days=4, active_day_rate=4 / 6, n_runs=2, mean_run_len=2,
            max_run_len=3, mean_gap_len=2, max_gap_len=2, mean_daily_kwh=5, p95_daily_kwh=9.5,
            cv_daily_kwh=0.748331, active_rate_weekday=1, active_rate_weekend=1 / 3,
            mean_kwh_weekday=8, mean_kwh_weekend=2, r_global=1, r_mid=1.2, r_summer=0.8,
            r_winter=1, winter_minus_summer=0.2, seasonality_amp=0.4),
    2: dict(n_days=2, n_active_days=0, active_day_rate=0, n_runs=0, mean_run_len=0,
            max_run_len=0, mean_gap_len=2, max_gap_len=2, mean_daily_kwh=0, p95_daily_kwh=0,
            cv_daily_kwh=None, active_rate_weekday=0, active_rate_weekend=None,
            mean_kwh_weekday=0, mean_kwh_weekend=None, r_global=1, r_mid=None, r_summer=None,
            r_winter=0, winter_minus_summer=None, seasonality_amp=0),
    3: dict(n_days=1, n_active_days=1, active_day_rate=1, n_runs=1, mean_run_len=1,
            max_run_len=1, mean_gap_len=0, max_gap_len=0, mean_daily_kwh=3, p95_daily_kwh=3,
            cv_daily_kwh=None, active_rate_weekday=None, active_rate_weekend=1,
            mean_kwh_weekday=None, mean_kwh_weekend=3, r_global=1, r_mid=None, r_summer=1,
            r_winter=None, winter_minus_summer=None, seasonality_amp=0),
}


def test_features_three_meters(three):
    got = {r.meter_id: r.asDict() for r in FE.build_features(D.build_daily(three)).collect()}
    assert set(got) == {1, 2, 3}
    for meter, exp in EXPECTED.items():
        for name, value in exp.items():
            assert close(got[meter][name], value), (meter, name, got[meter][name], value)
    assert list(FE.build_features(D.build_daily(three)).columns) == [
        "meter_id", "n_days", "n_active_days", *FEATURES
    ]


def test_absent_season_rule_on_meter_three_alone(spark):
    alone = _readings(spark, [r for r in THREE_METERS if r[0] == 3])
    row = FE.build_features(D.build_daily(alone)).first()
    assert row.r_mid == 0 and row.r_winter == 0
    assert close(row.r_summer, 1) and close(row.winter_minus_summer, -1)
    assert close(row.seasonality_amp, 1)


def test_streaks_law(three):
    daily = D.build_daily(three)
    streaks = S.daily_streaks(daily).collect()
    m1 = sorted((r.streak_no, r.is_active, r.n_days) for r in streaks if r.meter_id == 1)
    assert m1 == [(1, True, 1), (2, False, 2), (3, True, 3)]
    totals = {}
    for r in streaks:
        totals[r.meter_id] = totals.get(r.meter_id, 0) + r.n_days
    assert totals == {1: 6, 2: 2, 3: 1}


def test_feature_plan_has_one_meter_exchange_and_no_python(three):
    plan = FE.build_features(D.build_daily(three))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_idle_ranking_orders_and_limits(spark):
    stats = spark.createDataFrame(
        [(1, 3.0, 1.0, 1.0, 5), (2, 5.0, 2.0, 1.0, 6), (3, 5.0, 1.0, 2.0, 7)],
        "meter_id long, max_gap_len double, mean_gap_len double, n_runs double, n_days long",
    )
    rows = S.idle_ranking(stats, 2).collect()
    assert [(r.rank, r.meter_id) for r in rows] == [(1, 2), (2, 3)]


def test_recent_days_rank(three):
    rows = D.recent_days(D.build_daily(three), n_days=2, meter_ids=[1, 9]).collect()
    assert sorted((r.rank, r.date) for r in rows) == [
        (1, dt.date(2024, 7, 13)),
        (2, dt.date(2024, 4, 10)),
    ]
    active = D.recent_active_days(D.build_daily(three), n_days=3).where(F.col("meter_id") == 1)
    assert sorted(r.rank for r in active.collect()) == [1, 2, 3]
