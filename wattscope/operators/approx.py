"""Approximate counts and quantiles with stated error bounds, for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.config import ACTIVE_QUANTILE, FEATURES
from wattscope.functions.stats import finite_or_null


def approx_distinct_meters(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL meter ids.

    With a relative standard deviation of 1% the estimate is within 5% far beyond
    three standard deviations; sketches merge per task, so row order is irrelevant.
    """
    return readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("meter_id", rsd).cast("double").alias("n_meters_est"),
    )


def approx_daily_quantiles(
    daily: DataFrame, quantile: float = ACTIVE_QUANTILE, accuracy: int = 1000
) -> DataFrame:
    """Per meter: day counts and approximate threshold and 95th percentile (actual values).

    ``percentile_approx`` keeps rank error below n / accuracy, well inside 1% of
    the days, and returns a value of the data rather than an interpolation.
    """
    e = F.col("daily_kwh")
    return daily.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(e > 0).alias("n_positive_days"),
        F.percentile_approx(F.when(e > 0, e), quantile, accuracy).alias("th_est"),
        F.percentile_approx(e, 0.95, accuracy).alias("p95_est"),
    )


def approx_feature_medians(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feature: non-NULL count and an approximate median with rank error below n / accuracy.

    Every feature has its row, with a NULL median where no meter has a value.
    """
    clean = features.select(*[finite_or_null(c).cast("double").alias(c) for c in FEATURES])
    wide = clean.agg(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.count(c).alias("n_values"),
                F.percentile_approx(c, 0.5, accuracy).alias("median_est"),
            ).alias(c)
            for c in FEATURES
        ]
    )
    return wide.select(F.inline(F.array(*FEATURES)))
