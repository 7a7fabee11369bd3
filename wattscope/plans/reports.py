"""Jobs for data quality, key checks, segment profiles and the label file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.config import FEATURES
from wattscope.operators import approx as AP
from wattscope.operators import load_curves as LC
from wattscope.operators import prep as PR
from wattscope.operators import profiles as PF
from wattscope.operators import quality as Q
from wattscope.plans.daily import daily_table, meter_features
from wattscope.sources.tables import (
    read_assignments,
    read_clean_readings,
    read_label_rows,
    read_readings,
    read_segment_map,
    read_table,
)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dataset_profile(read_readings(spark, tables_dir))


def reading_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reading_quality_profile(read_readings(spark, tables_dir))


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_readings(read_clean_readings(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.key_violations(
        read_table(spark, tables_dir, "meter_labels"), read_segment_map(spark, tables_dir)
    )


def feature_row_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feature_row_check(meter_features(spark, tables_dir), read_readings(spark, tables_dir))


def cluster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cluster_coverage(daily_table(spark, tables_dir), read_assignments(spark, tables_dir))


def features_labels_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = meter_features(spark, tables_dir)
    labels = read_label_rows(spark, tables_dir)
    return features.join(
        labels.select(F.col("id").alias("meter_id"), "label", "cluster"), "meter_id", "inner"
    ).select("meter_id", "label", "cluster", *FEATURES)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_sizes(read_assignments(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_profile(meter_features(spark, tables_dir), read_assignments(spark, tables_dir))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_summary(meter_features(spark, tables_dir), read_assignments(spark, tables_dir))


def cluster_daily_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_daily_curve(daily_table(spark, tables_dir), read_assignments(spark, tables_dir))


def cluster_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_intraday(
        read_clean_readings(spark, tables_dir), read_assignments(spark, tables_dir)
    )


def cluster_intraday_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.cluster_intraday_by_day_type(
        read_clean_readings(spark, tables_dir), read_assignments(spark, tables_dir)
    )


def cluster_examples(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return PF.cluster_examples(
        read_clean_readings(spark, tables_dir), read_assignments(spark, tables_dir), seed
    )


def daily_with_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.daily_with_cluster(daily_table(spark, tables_dir), read_assignments(spark, tables_dir))


def readings_with_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.readings_with_cluster(
        read_clean_readings(spark, tables_dir), read_assignments(spark, tables_dir)
    )


def meter_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-file rows from the stored assignments and the cluster-to-label map."""
    return PF.export_labels(read_assignments(spark, tables_dir), read_segment_map(spark, tables_dir))


def labels_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.labels_preview(meter_label_rows(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.scaled_features(meter_features(spark, tables_dir))


def imputed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.imputed_features(meter_features(spark, tables_dir))


def labelled_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    labelled = PR.labelled_meters(meter_features(spark, tables_dir), read_label_rows(spark, tables_dir))
    return PR.stratified_split(labelled, seed=seed)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_split(spark, tables_dir)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.class_balance(labelled_split(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.class_weights(labelled_split(spark, tables_dir))


def approx_distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_distinct_meters(read_readings(spark, tables_dir))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_daily_quantiles(daily_table(spark, tables_dir))


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_feature_medians(meter_features(spark, tables_dir))


def meter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.meter_coverage(daily_table(spark, tables_dir))


def complete_load_curves(
    spark: SparkSession, tables_dir: str, max_gap: dt.timedelta = dt.timedelta(hours=2)
) -> DataFrame:
    return LC.complete_load_curves(read_clean_readings(spark, tables_dir), max_gap)


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.arrival_delay_profile(read_clean_readings(spark, tables_dir))
