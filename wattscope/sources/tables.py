"""Readers for the Parquet tables a deployment keeps side by side in one folder.

``meter_readings`` is the typed reading feed, ``reading_lines`` the raw delivered
files one line per row, ``meter_labels`` a label file from an earlier segmentation
and ``segment_labels`` the cluster-to-label map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.functions.stats import TOO_LARGE

READINGS_SCHEMA = "meter_id long, ts timestamp, power_kw double, received_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def clean_power(df: DataFrame) -> DataFrame:
    """NaN becomes NULL, as it means "no value" and would compare true in Spark; so do infinite and impossibly large values."""
    p = F.col("power_kw")
    return df.withColumn("power_kw", F.when(~F.isnan(p) & (F.abs(p) < TOO_LARGE), p))


def clean_readings(df: DataFrame) -> DataFrame:
    """Readings with a meter id and NaN shown as NULL; repeats and re-sends are kept."""
    return clean_power(df.where(F.col("meter_id").isNotNull()))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw reading feed, every row."""
    return read_table(spark, tables_dir, "meter_readings")


def read_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading feed without NULL meter ids and with NaN power as NULL."""
    return clean_readings(read_readings(spark, tables_dir))


def read_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the label file, exact repeats counted once."""
    return read_table(spark, tables_dir, "meter_labels").select("id", "label", "cluster").distinct()


def read_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (meter_id, cluster) pairs of the label file, standing for a segmentation's output."""
    return (
        read_table(spark, tables_dir, "meter_labels")
        .select(F.col("id").alias("meter_id"), "cluster")
        .distinct()
    )


def read_segment_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster-to-label map: cluster, label, segment."""
    return read_table(spark, tables_dir, "segment_labels")
