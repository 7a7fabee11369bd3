"""Active runs and inactive gaps in each meter's date-ordered days.

Streaks count observed days: a date without readings neither breaks a streak nor
counts as one. All columns come from one ordered window per meter (gaps and
islands with lag / lead and a running max), so the daily rows are sorted once
inside their meter partition and never regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_streaks(daily: DataFrame) -> DataFrame:
    """Add streak_no, is_streak_end, streak_start and streak_len to daily rows.

    ``streak_len`` and ``streak_start`` are complete on the last row of a streak
    (``is_streak_end``), which carries the streak's length and first date.
    """
    w = Window.partitionBy("meter_id").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = F.col("is_active_day")
    prev = F.lag(a).over(w)
    nxt = F.lead(a).over(w)
    return (
        daily.withColumn("_rn", F.row_number().over(w))
        .withColumn("_start", prev.isNull() | (prev != a))
        .withColumn("is_streak_end", nxt.isNull() | (nxt != a))
        .withColumn("streak_no", F.sum(F.col("_start").cast("int")).over(running))
        .withColumn("_start_rn", F.max(F.when(F.col("_start"), F.col("_rn"))).over(running))
        .withColumn("streak_start", F.max(F.when(F.col("_start"), F.col("date"))).over(running))
        .withColumn("streak_len", (F.col("_rn") - F.col("_start_rn") + 1).cast("long"))
        .drop("_rn", "_start", "_start_rn")
    )


def daily_streaks(daily: DataFrame) -> DataFrame:
    """One row per maximal streak of equal is_active_day, numbered from the earliest."""
    return (
        mark_streaks(daily)
        .where(F.col("is_streak_end"))
        .select(
            "meter_id",
            F.col("streak_no").cast("int").alias("streak_no"),
            F.col("is_active_day").alias("is_active"),
            F.col("streak_start").alias("start_date"),
            F.col("date").alias("end_date"),
            F.col("streak_len").alias("n_days"),
        )
    )


def run_gap_aggregates() -> list:
    """Aggregates over marked daily rows giving the five run and gap features."""
    end = F.col("is_streak_end")
    a = F.col("is_active_day")
    run_len = F.when(end & a, F.col("streak_len").cast("double"))
    gap_len = F.when(end & ~a, F.col("streak_len").cast("double"))
    return [
        F.count_if(end & a).cast("double").alias("n_runs"),
        F.coalesce(F.avg(run_len), F.lit(0.0)).alias("mean_run_len"),
        F.coalesce(F.max(run_len), F.lit(0.0)).alias("max_run_len"),
        F.coalesce(F.avg(gap_len), F.lit(0.0)).alias("mean_gap_len"),
        F.coalesce(F.max(gap_len), F.lit(0.0)).alias("max_gap_len"),
    ]


def run_gap_stats(daily: DataFrame) -> DataFrame:
    """Per meter: number of active runs and mean and longest run and gap lengths."""
    return mark_streaks(daily).groupBy("meter_id").agg(*run_gap_aggregates())


def idle_ranking(stats: DataFrame, k: int = 20) -> DataFrame:
    """The k meters with the longest inactive streak, ties by meter id.

    A top-k report: each task keeps its k best rows before the single final merge,
    so only k rows per task reach the last stage.
    """
    order = [F.col("max_gap_len").desc(), F.col("meter_id").asc()]
    top = stats.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "meter_id",
        "max_gap_len",
        "mean_gap_len",
        "n_runs",
        "n_days",
    )
