"""Continuous ingest of delivered reading files as they land.

Files are read whole (one row per file), so a file's header and lines are always
in the same micro-batch; each batch goes through the same parser as the batch
ingest and is written under its batch id, typed rows and quarantined lines side
by side. The checkpoint records which files were taken, so a restart neither
loses nor repeats a file; a file delivered again under another name is a new
file and yields its rows again.

Batches are cut by the size of their files. Delivered files are small and many, and
each batch has a fixed cost, so batches of a fixed number of files would take longer
for the same amount of data the smaller its files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.sources.delivery import QUARANTINE_COLUMNS, TYPED_COLUMNS, parse_files, source_path
from wattscope.streaming.runner import for_each_batch, read_batches, run_available, write_batch


BYTES_PER_BATCH = 256 * 1024 * 1024


def file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed files as (path, content), in batches of about BYTES_PER_BATCH or of ``files_per_batch`` files."""
    if files_per_batch is None:
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.text(landing_dir, wholetext=True)
        .select(source_path().alias("path"), F.col("value").alias("content"))
    )


def stream_ingest(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed readings of every file landed so far; quarantined lines go to ``out_dir/parsed``."""
    parsed_path = f"{out_dir}/parsed"

    def sink(files: DataFrame, batch_id: int) -> None:
        write_batch(parse_files(files), parsed_path, batch_id, ["status"])

    run_available(
        file_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(for_each_batch(sink)),
        f"{out_dir}/_checkpoint",
    )
    return read_batches(spark, parsed_path).where(F.col("status") == "readings").select(*TYPED_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    parsed = read_batches(spark, f"{out_dir}/parsed")
    return parsed.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
