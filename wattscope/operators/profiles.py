"""Segment profiles: what the meters of each cluster look like.

Profiles take any (meter_id, cluster) assignment table, so they describe a fresh
k-means fit or an earlier label file alike. Reading-level curves are first
reduced per (meter, slot) with exact decimal sums and counts, so no mean of
means is taken and a hot meter is collapsed before it meets the assignments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscope.config import FEATURES, STEP_MINUTES, SUMMARY_FEATURES
from wattscope.functions.calendar import (
    clock_label,
    day_type,
    is_weekend,
    slot_index,
    utc_date,
)
from wattscope.functions.stats import exact, exact_avg
from wattscope.operators.features import assert_unique
from wattscope.operators.joins import broadcast_if_small, lookup_join


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(
        F.count_distinct("meter_id").alias("n_meters")
    )


def _feature_means(features: DataFrame, assignments: DataFrame, names) -> DataFrame:
    return (
        features.join(assignments, "meter_id", "inner")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n_meters"),
            *[F.avg(c).alias(c) for c in names],
        )
    )


def cluster_profile(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean of every unscaled feature per cluster, NULL values skipped, by cluster."""
    return _feature_means(features, assignments, FEATURES).orderBy("cluster")


def cluster_summary(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Meter count and the means of the five features used to read a segment."""
    return _feature_means(features, assignments, SUMMARY_FEATURES)


def cluster_daily_curve(daily: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean daily energy per cluster and date over the days of assigned meters."""
    return (
        daily.select("meter_id", "date", "daily_kwh")
        .join(assignments, "meter_id", "inner")
        .groupBy("cluster", "date")
        .agg(exact_avg("daily_kwh").alias("mean_daily_kwh"), F.count(F.lit(1)).alias("n_meters"))
    )


def _slot_partials(readings: DataFrame, keys, step_minutes: int) -> DataFrame:
    return (
        readings.withColumn("hh_index", slot_index("ts", step_minutes))
        .withColumn("is_weekend", is_weekend(utc_date("ts")))
        .groupBy("meter_id", *keys)
        .agg(
            F.sum(exact("power_kw")).alias("sum_kw"),
            F.count("power_kw").alias("n_values"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def cluster_slot_sums(
    readings: DataFrame, assignments: DataFrame, keys, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Exact power sums, value counts and row counts per cluster and slot key (mergeable)."""
    return _sum_by_cluster(_slot_partials(readings, keys, step_minutes).join(assignments, "meter_id", "inner"), keys)


def _sum_by_cluster(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy("cluster", *keys).agg(
        F.sum("sum_kw").alias("sum_kw"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_readings").alias("n_readings"),
    )


def finish_curve(sums: DataFrame, keys, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Merge cluster slot sums (of any number of batches) into mean power and a clock label."""
    return (
        _sum_by_cluster(sums, keys)
        .withColumn(
            "mean_kw",
            F.try_divide(F.col("sum_kw").cast("double"), F.col("n_values").cast("double")),
        )
        .withColumn("clock", clock_label("hh_index", step_minutes))
    )


def intraday_curve(sums: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Mean power per cluster and slot from ``cluster_slot_sums``."""
    return finish_curve(sums, ["hh_index"], step_minutes).select("cluster", "hh_index", "clock", "mean_kw", "n_readings")


def intraday_curve_by_day_type(sums: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """As ``intraday_curve``, separately for weekdays and weekends."""
    return (
        finish_curve(sums, ["is_weekend", "hh_index"], step_minutes)
        .withColumn("day_type", day_type("is_weekend"))
        .select("cluster", "day_type", "hh_index", "clock", "mean_kw", "n_readings")
    )


def cluster_intraday(
    readings: DataFrame, assignments: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Reading-weighted mean power per cluster and half-hour slot, with a clock label."""
    return intraday_curve(cluster_slot_sums(readings, assignments, ["hh_index"], step_minutes), step_minutes)


def cluster_intraday_by_day_type(
    readings: DataFrame, assignments: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """As ``cluster_intraday``, separately for weekdays and weekends."""
    sums = cluster_slot_sums(readings, assignments, ["is_weekend", "hh_index"], step_minutes)
    return intraday_curve_by_day_type(sums, step_minutes)


def cluster_examples(readings: DataFrame, assignments: DataFrame, seed: int = 42) -> DataFrame:
    """One example meter per cluster among assigned meters with readings.

    The pick is the candidate with the smallest md5 of "<seed>:<meter_id>": a pure
    function of the seed and the candidate set, whatever the partitioning.
    """
    metered = readings.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("meter_id").cast("string")))
    return (
        assignments.join(metered, "meter_id", "left_semi")
        .groupBy("cluster")
        .agg(F.min_by("meter_id", F.struct(key, F.col("meter_id"))).alias("meter_id"))
    )


def daily_with_cluster(daily: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every daily row with its meter's cluster (NULL if none); fails if a meter has two."""
    assert_unique(assignments, ["meter_id"], "cluster assignments")
    return daily.select("meter_id", "date", "daily_kwh", "is_active_day").join(
        assignments.select("meter_id", "cluster"), "meter_id", "left"
    )


def readings_with_cluster(
    readings: DataFrame, assignments: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Every reading with its slot and its meter's cluster (NULL if none)."""
    rows = readings.select(
        "meter_id", "ts", "power_kw", slot_index("ts", step_minutes).alias("hh_index")
    )
    return lookup_join(rows, assignments.select("meter_id", "cluster"), "meter_id", "left")


def export_labels(assignments: DataFrame, segment_map: DataFrame) -> DataFrame:
    """The label file rows: id, binary label from the cluster map (NULL if unmapped), cluster.

    The map has one row per cluster: it is checked unique, broadcast only after a
    size check, and joined on the cluster, so an unmapped cluster keeps a NULL label.
    """
    assert_unique(segment_map, ["cluster"], "cluster-to-label map")
    return (
        assignments.select("meter_id", "cluster")
        .distinct()
        .join(broadcast_if_small(segment_map.select("cluster", "label")), "cluster", "left")
        .select(
            F.col("meter_id").cast("long").alias("id"),
            F.col("label").cast("int").alias("label"),
            F.col("cluster").cast("int").alias("cluster"),
        )
    )


def labels_preview(labels: DataFrame, n: int = 5) -> DataFrame:
    """The n label rows with the smallest id (ties by cluster), numbered from 1."""
    top = labels.orderBy("id", "cluster").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("id", "cluster")).alias("position"),
        "id",
        "label",
        "cluster",
    )
