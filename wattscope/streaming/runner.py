"""Running a streaming query to the end of its available input, and batch-keyed change tables.

Every stream here keeps its progress in a checkpoint folder and writes each
micro-batch under ``batch_id=<n>``, overwriting that partition. A restart
replays at most the last unfinished batch, which then overwrites its own
partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available(writer, checkpoint: str, timeout_s: float | None = None):
    """Start a stream writer, process everything available now, and wait for it to stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=<n>``, replacing that batch's earlier attempt."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All written micro-batches, with their batch_id."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def for_each_batch(fn: Callable[[DataFrame, int], None]):
    """A foreachBatch handler that skips empty micro-batches."""

    def handle(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            fn(df, batch_id)

    return handle
