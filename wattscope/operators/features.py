"""The per-meter feature table: activity, level, weekly, seasonal and streak features.

All 19 features come from ONE aggregate over the daily rows after one ordered
window per meter (see ``streaks``), so the daily rows are exchanged by meter once
and the whole feature table is planned without a join. The only cross-meter
step is the rule for a season that no meter has a day in: a one-row presence
aggregate over the checkpointed per-meter table, applied as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.config import FEATURES, RATIO_EPS
from wattscope.functions.calendar import is_weekend
from wattscope.functions.stats import exact_avg
from wattscope.operators.streaks import mark_streaks, run_gap_aggregates
from wattscope.session import shared_dir

FEATURE_TABLE_COLUMNS = ("meter_id", "n_days", "n_active_days", *FEATURES)

def _e() -> Column:
    return F.col("daily_kwh")


def _a() -> Column:
    return F.col("is_active_day")


def _activity_aggregates() -> list[Column]:
    e, a = _e(), _a()
    return [
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(a).alias("n_active_days"),
        F.avg(a.cast("double")).alias("active_day_rate"),
        exact_avg(e).alias("mean_daily_kwh"),
        F.percentile(e, F.lit(0.95)).alias("p95_daily_kwh"),
        F.try_divide(F.stddev_samp(e), exact_avg(e)).alias("cv_daily_kwh"),
    ]


def _week_aggregates() -> list[Column]:
    e, a = _e(), _a()
    wkend = is_weekend("date")
    return [
        F.avg(F.when(~wkend, a.cast("double"))).alias("active_rate_weekday"),
        F.avg(F.when(wkend, a.cast("double"))).alias("active_rate_weekend"),
        exact_avg(F.when(~wkend, e)).alias("mean_kwh_weekday"),
        exact_avg(F.when(wkend, e)).alias("mean_kwh_weekend"),
    ]


def _season_aggregates() -> list[Column]:
    e = _e()
    s = F.col("season")
    return [
        exact_avg(F.when(s == "winter", e)).alias("winter_kwh"),
        exact_avg(F.when(s == "summer", e)).alias("summer_kwh"),
        exact_avg(F.when(s == "mid", e)).alias("mid_kwh"),
        exact_avg(e).alias("mean_daily_kwh_global"),
    ]


def activity_stats(daily: DataFrame) -> DataFrame:
    """Day counts, active-day rate and mean, 95th percentile and variation of daily energy."""
    return daily.groupBy("meter_id").agg(*_activity_aggregates())


def week_pattern(daily: DataFrame) -> DataFrame:
    """Activity rate and mean daily energy on weekdays and on weekends, NULL without such days."""
    return daily.groupBy("meter_id").agg(*_week_aggregates())


def seasonal_means(daily: DataFrame) -> DataFrame:
    """Mean daily energy per season (NULL without days in it) and over all days."""
    return daily.groupBy("meter_id").agg(*_season_aggregates())


def _with_ratios(per_meter: DataFrame) -> DataFrame:
    """Seasonal ratios, contrast and amplitude from the season means.

    A season that no meter has a day in gets ratio 0 for every meter; a season only
    some meters lack stays NULL for them. Presence is one row of three flags,
    brought to the driver and applied as literals.
    """
    presence = per_meter.agg(
        F.bool_or(F.col("winter_kwh").isNotNull()).alias("winter"),
        F.bool_or(F.col("summer_kwh").isNotNull()).alias("summer"),
        F.bool_or(F.col("mid_kwh").isNotNull()).alias("mid"),
    ).first()
    den = F.col("mean_daily_kwh_global") + F.lit(RATIO_EPS)

    def r(season: str) -> Column:
        if presence is not None and presence[season]:
            return F.try_divide(F.col(f"{season}_kwh"), den)
        return F.lit(0.0)

    seasonal = ["r_mid", "r_summer", "r_winter"]
    return (
        per_meter.withColumn("r_global", F.lit(1.0))
        .withColumn("r_mid", r("mid"))
        .withColumn("r_summer", r("summer"))
        .withColumn("r_winter", r("winter"))
        .withColumn("winter_minus_summer", F.col("r_winter") - F.col("r_summer"))
        .withColumn(
            "seasonality_amp",
            F.greatest(*[F.col(c) for c in seasonal]) - F.least(*[F.col(c) for c in seasonal]),
        )
    )


def seasonal_ratios(daily: DataFrame) -> DataFrame:
    """r_global, r_mid, r_summer, r_winter, winter_minus_summer and seasonality_amp per meter."""
    shared_dir(daily.sparkSession)
    means = seasonal_means(daily).checkpoint(eager=True)
    return _with_ratios(means).select(
        "meter_id",
        "r_global",
        "r_mid",
        "r_summer",
        "r_winter",
        "winter_minus_summer",
        "seasonality_amp",
    )


def build_features(daily: DataFrame, materialize: bool = True) -> DataFrame:
    """The per-meter feature table: n_days, n_active_days and the 19 features in model order.

    With ``materialize`` the per-meter aggregate is checkpointed to the shared
    folder first, so the one-row season presence check reads that small table
    instead of rolling the readings up a second time.
    """
    per_meter = per_meter_aggregates(daily)
    if materialize:
        shared_dir(daily.sparkSession)
        per_meter = per_meter.checkpoint(eager=True)
    return finish_features(per_meter)


def per_meter_aggregates(daily: DataFrame) -> DataFrame:
    """Every per-meter statistic the features need, before the seasonal ratios."""
    return (
        mark_streaks(daily)
        .groupBy("meter_id")
        .agg(
            *_activity_aggregates(),
            *run_gap_aggregates(),
            *_week_aggregates(),
            *_season_aggregates(),
        )
    )


def finish_features(per_meter: DataFrame) -> DataFrame:
    """The feature table from per-meter aggregates of all meters (ratios need them all)."""
    return _with_ratios(per_meter).select(*FEATURE_TABLE_COLUMNS)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur on more than one row."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key that must identify one row repeats."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {keys} repeats, e.g. {dup[0].asDict()}")
