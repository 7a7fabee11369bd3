"""Batch ingest of delivered files and the merge of late and re-sent readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.operators import store
from wattscope.operators.reconcile import reconcile
from wattscope.session import new_run_dir
from wattscope.sources.delivery import QUARANTINE_COLUMNS, TYPED_COLUMNS, parse_all
from wattscope.sources.tables import read_clean_readings, read_readings, read_table

CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse delivered lines once; write typed readings and quarantined lines under ``out_dir``.

    One write of the parsed lines, partitioned by status, gives both tables
    (``status=readings`` and ``status=quarantine``) in a single pass. The write
    overwrites, so a rerun after a stop gives the same tables: no line is lost
    or written twice.
    """
    spark = lines.sparkSession
    parse_all(lines).write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/parsed")
    return _parsed(spark, out_dir, "readings").select(*TYPED_COLUMNS)


def _parsed(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Written lines of one status; a status that no line has is an empty table."""
    schema = (
        "file_name string, line_no long, line string, reason string, meter_id long, "
        "ts timestamp, power_kw double, status string"
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/parsed").where(F.col("status") == status)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _parsed(spark, out_dir, "quarantine").select(*QUARANTINE_COLUMNS)


def ingest_reading_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_lines(
        read_table(spark, tables_dir, "reading_lines"), out_dir or new_run_dir(spark, "ingest")
    )


def reconcile_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each delivered reading reached the feed, and with the delivered value."""
    return reconcile(ingest_reading_files(spark, tables_dir, out_dir), read_clean_readings(spark, tables_dir))


def upsert_readings(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = CUTOFF,
    n_batches: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Store rows received before ``cutoff``, then merge the later rows in arrival-time batches."""
    readings = read_readings(spark, tables_dir)
    table = store.ReadingStore(spark, out_dir or f"{new_run_dir(spark, 'readings-store')}")
    table.merge(readings.where(F.col("received_at") < F.lit(cutoff)), "initial")
    for i, batch in enumerate(store.arrival_batches(readings.where(F.col("received_at") >= F.lit(cutoff)), n_batches)):
        table.merge(batch, f"batch-{i:05d}")
    return table.read()


def refresh_daily_table(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = CUTOFF,
    n_batches: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the daily table from rows before ``cutoff``, then refresh it batch by batch."""
    readings = read_readings(spark, tables_dir)
    daily = store.DailyStore(spark, out_dir or f"{new_run_dir(spark, 'daily-store')}")
    daily.apply(readings.where(F.col("received_at") < F.lit(cutoff)), "initial")
    for i, batch in enumerate(store.arrival_batches(readings.where(F.col("received_at") >= F.lit(cutoff)), n_batches)):
        daily.apply(batch, f"batch-{i:05d}")
    return daily.read()
