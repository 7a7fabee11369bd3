"""Jobs over the reading feed: calendar fields, daily table, thresholds, streaks, features.

Each job takes the Spark session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import streaks as S
from wattscope.sources.tables import clean_power, read_clean_readings, read_readings


def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table over the whole feed (lazy)."""
    return D.build_daily(read_clean_readings(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.calendar_columns(clean_power(read_readings(spark, tables_dir)))


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_energy(read_clean_readings(spark, tables_dir))


def active_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.active_threshold(D.daily_energy(read_clean_readings(spark, tables_dir)))


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_table(spark, tables_dir).select(
        "meter_id", "date", "daily_kwh", "th_pdl", "is_active_day", "month", "season"
    )


def meter_recent_days(
    spark: SparkSession, tables_dir: str, n_days: int = 200, meter_ids: list[int] | None = None
) -> DataFrame:
    return D.recent_days(daily_table(spark, tables_dir), n_days, meter_ids)


def meter_active_history(
    spark: SparkSession, tables_dir: str, n_days: int = 200, meter_ids: list[int] | None = None
) -> DataFrame:
    return D.recent_active_days(daily_table(spark, tables_dir), n_days, meter_ids)


def daily_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_streaks(daily_table(spark, tables_dir))


def run_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.run_gap_stats(daily_table(spark, tables_dir))


def idle_meters_ranking(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top k meters by longest inactive streak: one streak aggregate, then a top-k."""
    stats = (
        S.mark_streaks(daily_table(spark, tables_dir))
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("n_days"), *S.run_gap_aggregates())
    )
    return S.idle_ranking(stats, k)


def activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.activity_stats(daily_table(spark, tables_dir))


def week_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.week_pattern(daily_table(spark, tables_dir))


def seasonal_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.seasonal_means(daily_table(spark, tables_dir))


def seasonal_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.seasonal_ratios(daily_table(spark, tables_dir))


def seasonal_ratios_period(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Seasonal ratios over readings with ts in [start, end) only; the ts range reaches the scan."""
    readings = read_clean_readings(spark, tables_dir).where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    return FE.seasonal_ratios(D.build_daily(readings))


def meter_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-meter feature table over the whole feed (lazy)."""
    return FE.build_features(daily_table(spark, tables_dir))
