"""From readings to the daily table: calendar fields, daily energy, thresholds and flags.

Plan shape: readings are rolled up by (meter_id, date) with a partial aggregate
before the exchange, so at most one row per meter-day and task crosses the
network, however many readings a meter has (the catch-all meter included). The
per-meter threshold then runs over the compact daily rows, which are bounded by
the number of days in the time span for every meter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattscope.config import ACTIVE_QUANTILE, STEP_MINUTES
from wattscope.functions.calendar import (
    is_weekend,
    season_of_month,
    slot_index,
    utc_date,
    utc_hour,
    weekday,
)
from wattscope.functions.stats import exact, step_hours

DAILY_COLUMNS = (
    "meter_id",
    "date",
    "daily_kwh",
    "daily_mean_kw",
    "daily_max_kw",
    "n_steps",
    "th_pdl",
    "is_active_day",
    "month",
    "season",
)

# Mergeable state of one meter-day: exact power sum, value count, max and row count.
PARTIAL_COLUMNS = ("meter_id", "date", "sum_kw", "n_values", "daily_max_kw", "n_steps")


def calendar_columns(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Every reading with its UTC date, fractional hour, weekday (Monday 0), weekend flag and slot."""
    return readings.select(
        "meter_id",
        "ts",
        "power_kw",
        utc_date("ts").alias("date"),
        utc_hour("ts").alias("hour"),
        weekday(utc_date("ts")).alias("dow"),
        is_weekend(utc_date("ts")).alias("is_weekend"),
        slot_index("ts", step_minutes).alias("hh_index"),
    )


def daily_partials(readings: DataFrame) -> DataFrame:
    """Mergeable per-(meter, UTC day) sums of clean readings.

    ``sum_kw`` is an exact decimal sum of power rounded to 6 places, so partials of
    any split of the readings merge to exactly the same day.
    """
    return (
        readings.withColumn("date", utc_date("ts"))
        .groupBy("meter_id", "date")
        .agg(
            F.sum(exact("power_kw")).alias("sum_kw"),
            F.count("power_kw").alias("n_values"),
            F.max("power_kw").alias("daily_max_kw"),
            F.count(F.lit(1)).alias("n_steps"),
        )
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows of the same meter-day (e.g. from several batches)."""
    return partials.groupBy("meter_id", "date").agg(
        F.sum("sum_kw").cast("decimal(34,6)").alias("sum_kw"),  # the type of a single batch's sum
        F.sum("n_values").alias("n_values"),
        F.max("daily_max_kw").alias("daily_max_kw"),
        F.sum("n_steps").alias("n_steps"),
    )


def daily_energy_columns(step_minutes: int = STEP_MINUTES) -> list[Column]:
    """Daily energy, mean and max power from the partial columns."""
    return [
        F.coalesce((F.col("sum_kw") * step_hours(step_minutes)).cast("double"), F.lit(0.0)).alias(
            "daily_kwh"
        ),
        F.try_divide(F.col("sum_kw").cast("double"), F.col("n_values").cast("double")).alias(
            "daily_mean_kw"
        ),
        F.col("daily_max_kw"),
        F.col("n_steps").cast("long").alias("n_steps"),
    ]


def finish_daily(partials: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    return partials.select("meter_id", "date", *daily_energy_columns(step_minutes))


def daily_energy(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """One row per meter and UTC day with a reading: energy, mean and max power, step count.

    Expects clean readings (no NULL meter id, NaN as NULL). NULL values count in
    ``n_steps`` only; a day of NULL values has energy 0 and NULL mean and max.
    """
    return finish_daily(daily_partials(readings), step_minutes)


def threshold_expr(quantile: float = ACTIVE_QUANTILE) -> Column:
    """Exact, linearly interpolated quantile of the strictly positive daily energies."""
    e = F.col("daily_kwh")
    return F.percentile(F.when(e > 0, e), F.lit(quantile))


def active_threshold(daily: DataFrame, quantile: float = ACTIVE_QUANTILE) -> DataFrame:
    """Per meter: number of positive days and the activity threshold th_pdl (NULL if none)."""
    return daily.groupBy("meter_id").agg(
        F.count_if(F.col("daily_kwh") > 0).alias("n_positive_days"),
        threshold_expr(quantile).alias("th_pdl"),
    )


def flag_days(daily: DataFrame, quantile: float = ACTIVE_QUANTILE) -> DataFrame:
    """Add th_pdl, is_active_day, month and season to daily rows.

    The threshold is a window over the meter, so it reuses the meter partitioning
    of the daily rows instead of aggregating and joining back.
    """
    by_meter = Window.partitionBy("meter_id")
    return (
        daily.withColumn("th_pdl", threshold_expr(quantile).over(by_meter))
        .withColumn(
            "is_active_day", F.coalesce(F.col("daily_kwh") >= F.col("th_pdl"), F.lit(False))
        )
        .withColumn("month", F.month("date"))
        .withColumn("season", season_of_month("month"))
    )


def build_daily(
    readings: DataFrame,
    quantile: float = ACTIVE_QUANTILE,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """The daily table of clean readings: energy, threshold, active flag, month and season."""
    return flag_days(daily_energy(readings, step_minutes), quantile).select(*DAILY_COLUMNS)


def recent_days(daily: DataFrame, n_days: int = 200, meter_ids: list[int] | None = None) -> DataFrame:
    """Each chosen meter's ``n_days`` latest observed days, rank 1 for the latest.

    The meter filter is a plain predicate, so it is pushed below the roll-up to the
    scan; the top-n per meter is planned as a group limit before the window.
    """
    if meter_ids is not None:
        daily = daily.where(F.col("meter_id").isin(list(meter_ids)))
    w = Window.partitionBy("meter_id").orderBy(F.col("date").desc())
    return (
        daily.select("meter_id", "date", "daily_kwh", "is_active_day")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n_days)
    )


def recent_active_days(
    daily: DataFrame, n_days: int = 200, meter_ids: list[int] | None = None
) -> DataFrame:
    """Active days among each chosen meter's latest ``n_days`` observed days, rank kept."""
    return (
        recent_days(daily, n_days, meter_ids)
        .where(F.col("is_active_day"))
        .select("meter_id", "date", "daily_kwh", "rank")
    )
