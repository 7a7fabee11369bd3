"""Laws of the daily roll-up, flags and streaks on generated readings."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import streaks as S
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings

UTC = dt.timezone.utc
START = dt.datetime(2023, 11, 25, tzinfo=UTC)

reading = st.tuples(
    st.sampled_from([1, 2, 3, 0]),
    st.integers(min_value=0, max_value=48 * 90 - 1),
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.decimals(min_value=-1, max_value=60, places=3).map(float),
        st.just(0.0),
    ),
)


def _frame(spark, rows):
    recv = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data = [(m, START + dt.timedelta(minutes=30 * slot), p, recv) for m, slot, p in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=120))
def test_rollup_conserves_energy(spark, rows):
    readings = clean_readings(_frame(spark, rows))
    daily = D.daily_energy(readings)
    got = daily.agg(F.sum(F.col("daily_kwh").cast("decimal(30,6)"))).first()[0] or Decimal(0)
    total = sum(Decimal(str(round(p, 6))) for _, _, p in rows if p is not None and p == p)
    assert got == total * Decimal("0.5")
    assert daily.agg(F.sum("n_steps")).first()[0] == len(rows)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=120))
def test_streak_lengths_sum_to_day_counts(spark, rows):
    daily = D.build_daily(clean_readings(_frame(spark, rows)))
    streaks = S.daily_streaks(daily)
    per_meter = streaks.groupBy("meter_id").agg(
        F.sum("n_days").alias("days"), F.sum(F.when(F.col("is_active"), F.col("n_days"))).alias("active")
    )
    feats = FE.build_features(daily, materialize=False).join(per_meter, "meter_id")
    for r in feats.collect():
        assert r.days == r.n_days
        assert (r.active or 0) == r.n_active_days
        assert math.isclose(r.n_runs * r.mean_run_len, r.active or 0, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=80), parts=st.integers(min_value=1, max_value=7))
def test_results_survive_repartitioning(spark, rows, parts):
    base = clean_readings(_frame(spark, rows))
    one = FE.build_features(D.build_daily(base), materialize=False)
    many = FE.build_features(D.build_daily(base.repartition(parts)), materialize=False)
    a, b = sorted(one.collect()), sorted(many.collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=1e-12, abs_tol=1e-12)
            else:
                assert va == vb
