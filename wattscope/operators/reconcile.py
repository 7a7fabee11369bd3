"""Delivered lines against the reading feed they should have reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile(delivered: DataFrame, readings: DataFrame) -> DataFrame:
    """Per delivered line: how many feed rows share its meter and time, and whether one has its value.

    ``status`` is 'absent' (no such row), 'equal' (one has the delivered value; NULL equals
    NULL) or 'different'. Lines and feed rows are exchanged together, once, by meter and time, and
    each line looks at the rows beside it, so a catch-all id with many rows per time multiplies no line.
    """
    lines = delivered.select("file_name", "line_no", "meter_id", "ts", "power_kw", F.lit(False).alias("loaded"))
    feed = readings.where(F.col("meter_id").isNotNull() & F.col("ts").isNotNull()).select(
        "meter_id", "ts", "power_kw", F.lit(True).alias("loaded")
    )
    same_time = Window.partitionBy("meter_id", "ts")
    same_value = Window.partitionBy("meter_id", "ts", "power_kw")
    return (
        lines.unionByName(feed, allowMissingColumns=True)
        .withColumn("equal", F.bool_or("loaded").over(same_value))
        .withColumn("n_loaded", F.count_if("loaded").over(same_time))
        .where(~F.col("loaded"))
        .select(
            "file_name",
            "line_no",
            "meter_id",
            "ts",
            F.col("power_kw").alias("delivered_kw"),
            "n_loaded",
            F.when(F.col("n_loaded") == 0, F.lit("absent"))
            .when(F.col("equal"), F.lit("equal"))
            .otherwise(F.lit("different"))
            .alias("status"),
        )
    )
