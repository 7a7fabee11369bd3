"""Jobs that write their result and return what was read back from storage.

Each run writes to a fresh folder under the shared folder, so a rerun after a
failure never sees half of an earlier run, and the returned DataFrame reads the
stored files (its lineage starts at the write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattscope.operators import features as FE
from wattscope.operators.profiles import export_labels
from wattscope.plans.daily import daily_table
from wattscope.session import new_run_dir
from wattscope.sources.csv_files import (
    DAILY_SCHEMA,
    read_daily_csv,
    read_label_file,
    write_daily_csv,
    write_label_file,
)
from wattscope.sources.tables import read_assignments, read_segment_map


def build_daily_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table as CSV with a header and read it back with the explicit schema."""
    out = out_dir or f"{new_run_dir(spark, 'daily')}/daily_csv"
    write_daily_csv(daily_table(spark, tables_dir), out)
    return read_daily_csv(spark, out)


def daily_table_roundtrip_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table as Parquet, replacing an earlier one there, and read it back."""
    out = out_dir or f"{new_run_dir(spark, 'daily')}/daily_parquet"
    daily_table(spark, tables_dir).select(*DAILY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(out)
    return spark.read.schema(DAILY_SCHEMA).parquet(out)


def build_meter_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-meter feature table (Parquet) after checking one row per meter."""
    out = out_dir or f"{new_run_dir(spark, 'features')}/features"
    features = FE.build_features(daily_table(spark, tables_dir))
    FE.assert_unique(features, ["meter_id"], "feature table")
    features.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_meter_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the label file from the stored assignments and the cluster map; read it back."""
    out = out_dir or f"{new_run_dir(spark, 'labels')}/labels_csv"
    write_label_file(
        export_labels(read_assignments(spark, tables_dir), read_segment_map(spark, tables_dir)), out
    )
    return read_label_file(spark, out)
