"""Streaming jobs over the reading feed.

Input is a folder that receives Parquet files of readings (schema of
``meter_readings``) as they arrive. Each job processes what is available and
returns the current result read from its output tables; run it again when more
files have landed and it resumes from its checkpoint.

No state is kept in Spark's state store and no row is dropped as late. Totals that
merge (daily sums, counts, load curves) are written per batch and merged on reading;
thresholds, flags and features, which need a meter's whole history, live in
stores partitioned by meter bucket so that a batch rewrites only the buckets of
the meters it touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.operators import daily as D
from wattscope.operators import profiles as PF
from wattscope.operators import quality as Q
from wattscope.operators.store import DailyStore, FeatureStore
from wattscope.session import path_exists
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings
from wattscope.streaming.runner import (
    for_each_batch,
    read_batches,
    run_available,
    write_batch,
)


def reading_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def _written(spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All written batches; before the first one, what ``build`` makes of no readings."""
    if path_exists(spark, path):
        return read_batches(spark, path)
    return build(spark.createDataFrame([], READINGS_SCHEMA)).withColumn("batch_id", F.lit(0))


def stream_daily_energy(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Daily energy per meter and UTC day, kept current as readings (late ones too) arrive.

    Each batch adds its exact sums per meter-day, and the result merges them. A day's readings
    mostly arrive together, so the sums hold little more than one row per meter-day.
    """
    sums = f"{out_dir}/daily_sums"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(D.daily_partials(clean_readings(batch)), sums, batch_id)

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint"
    )
    return D.finish_daily(D.merge_partials(_written(spark, sums, D.daily_partials)))


def _rows_per_meter(readings: DataFrame) -> DataFrame:
    return readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n"))


def stream_dataset_profile(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running row count and exact distinct meters, from each batch's row count per meter."""
    counts = f"{out_dir}/rows_per_meter"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_rows_per_meter(batch), counts, batch_id)

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint"
    )
    return _written(spark, counts, _rows_per_meter).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"), F.count_distinct("meter_id").alias("n_meters")
    )


def stream_active_days(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Activity flags per meter-day; each batch recomputes every day of the meters it touched."""
    store = DailyStore(spark, f"{out_dir}/daily")

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id:08d}")

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(for_each_batch(sink)),
        f"{out_dir}/_checkpoint",
    )
    return store.read().select("meter_id", "date", "daily_kwh", "th_pdl", "is_active_day", "month", "season")


def stream_meter_features(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The feature table, updated for every meter a batch touched.

    Stored per meter are the aggregates before the seasonal ratios; the ratios,
    whose zero-fill rule depends on which seasons exist anywhere, are applied
    when the table is read, so a season first seen in a late batch updates
    every meter.
    """
    daily = DailyStore(spark, f"{out_dir}/daily")
    features = FeatureStore(spark, f"{out_dir}/features")

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:08d}"
        # The readings are read once: their sums per meter and day also tell the meters.
        sums = D.daily_partials(clean_readings(batch)).persist()
        meters = sums.select("meter_id").distinct().persist()
        try:
            daily.apply(batch, name, sums)
            features.refresh(daily.read_meters(meters), meters, name)
        finally:
            meters.unpersist()
            sums.unpersist()

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(for_each_batch(sink)),
        f"{out_dir}/_checkpoint",
    )
    return features.read()


def stream_cluster_intraday(
    spark: SparkSession, source_dir: str, assignments: DataFrame, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Each cluster's half-hourly load curve from exact per-batch sums and counts.

    A batch is reduced per (meter, slot) before it meets the assignments, so a
    hot meter is collapsed first; the curve is the sum of all batches' sums.
    """
    sums_path = f"{out_dir}/cluster_slot_sums"

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = PF.cluster_slot_sums(clean_readings(batch), assignments, ["hh_index"])
        write_batch(partial, sums_path, batch_id)

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(for_each_batch(sink)),
        f"{out_dir}/_checkpoint",
    )
    sums = _written(spark, sums_path, lambda none: PF.cluster_slot_sums(none, assignments, ["hh_index"]))
    return PF.finish_curve(sums.drop("batch_id"), ["hh_index"]).select(
        "cluster", "hh_index", "clock", "mean_kw", "n_readings"
    )


def stream_repeated_readings(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Readings delivered more than once, kept current however far apart their rows arrive.

    Batches are added and never rewritten: ``seen`` has every reading as it came, as any later one
    may repeat it, ``meter_days`` the days of each meter in a batch, by which earlier readings are
    looked up, and ``repeated`` the value counts of repeated pairs, which the result merges.
    """
    seen, days, repeated = f"{out_dir}/seen", f"{out_dir}/meter_days", f"{out_dir}/repeated"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_readings(batch), seen, batch_id)
        readings, at = read_batches(spark, seen, READINGS_SCHEMA), F.col("batch_id")
        new, earlier = readings.where(at == batch_id), readings.where(at < batch_id)
        write_batch(Q.meter_days(new), days, batch_id)
        by_day = read_batches(spark, days, "meter_id long, day int")
        counts = Q.newly_repeated(new, earlier, by_day.where(at == batch_id), by_day.where(at < batch_id))
        write_batch(counts, repeated, batch_id)

    run_available(
        reading_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(for_each_batch(sink)),
        f"{out_dir}/_checkpoint",
    )
    return Q.repeats(Q.merge_value_counts(_written(spark, repeated, Q.value_counts)))
