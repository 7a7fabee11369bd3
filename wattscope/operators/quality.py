"""Data-quality reports and the key checks the joins rely on.

Per-meter reports are computed from per-(meter, ts) or per-meter partial
aggregates, so a meter with a huge share of the rows (the catch-all id) is
collapsed inside each task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscope.functions.calendar import utc_day_number
from wattscope.session import shared_dir

_US_PER_DAY = 86_400_000_000
# Meter-days of two longs each that every task may hold; more are joined by an exchange.
BROADCAST_DAYS = 1_000_000


def dataset_profile(readings: DataFrame) -> DataFrame:
    """Rows (repeats and NULL ids included) and exact distinct non-NULL meter ids."""
    return readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("meter_id").alias("n_meters"),
    )


def reading_quality_profile(readings: DataFrame, late_days: int = 2) -> DataFrame:
    """Per meter (NULL id as its own group): missing, NaN, negative, zero, repeated and late rows.

    Expects the raw feed (NaN kept). A row is late when it was received more than
    ``late_days`` days after the end of its reading's UTC day.
    """
    p = F.col("power_kw")
    day_end_us = (utc_day_number("ts").cast("long") + F.lit(1 + late_days)) * F.lit(_US_PER_DAY)
    per_ts = readings.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull()).alias("n_null"),
        F.count_if(F.isnan(p)).alias("n_nan"),
        F.count_if(p < 0).alias("n_negative"),
        F.count_if(p == 0).alias("n_zero"),
        F.count_if(F.unix_micros("received_at") > day_end_us).alias("n_late"),
    )
    n = F.col("n")
    return per_ts.groupBy("meter_id").agg(
        F.sum(n).alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_nan").alias("n_nan"),
        F.sum("n_negative").alias("n_negative"),
        F.sum("n_zero").alias("n_zero"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("n_repeated_ts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n_late").alias("n_late"),
    )


def value_counts(readings: DataFrame) -> DataFrame:
    """Rows and arrival times per (meter_id, ts, power_kw), NULL being one value."""
    return readings.groupBy("meter_id", "ts", "power_kw").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_r"),
        F.max("received_at").alias("last_r"),
    )


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """Combine ``value_counts`` of several batches."""
    return counts.groupBy("meter_id", "ts", "power_kw").agg(
        F.sum("n").alias("n"), F.min("first_r").alias("first_r"), F.max("last_r").alias("last_r")
    )


def repeats(counts: DataFrame) -> DataFrame:
    """The (meter_id, ts) pairs of ``value_counts`` that occur on more than one row."""
    return (
        counts.groupBy("meter_id", "ts")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("first_r").alias("first_received"),
            F.max("last_r").alias("last_received"),
            F.max(F.struct(F.col("last_r"), F.col("power_kw"))).alias("_last"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "meter_id",
            "ts",
            "n_rows",
            "n_values",
            "first_received",
            "last_received",
            F.col("_last.power_kw").alias("last_power_kw"),
        )
    )


def meter_days(readings: DataFrame) -> DataFrame:
    """The distinct (meter_id, day) of readings, day being the UTC day number."""
    return readings.select("meter_id", utc_day_number("ts").alias("day")).distinct()


def newly_repeated(new: DataFrame, earlier: DataFrame, new_days: DataFrame, earlier_days: DataFrame) -> DataFrame:
    """``value_counts`` to add to those of all repeated pairs when ``new`` readings follow ``earlier`` ones.

    These are the new readings of every pair that now is on more than one row, and the earlier one
    of a pair that was on a single row. ``new_days`` and ``earlier_days`` are the ``meter_days`` of both,
    the earlier ones per ``batch_id``. They tell which batches have a day of a meter again, so only
    those are read, and only the new readings are exchanged as a whole.
    """
    meter_day = ["meter_id", "day"]
    span = new_days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span is None or span["first"] is None:
        return value_counts(new)
    shared_dir(new.sparkSession)
    # Stored meter-days compress so well that their files pass for small when their rows are not: no broadcast.
    again = (
        earlier_days.where(F.col("day").between(span["first"], span["last"]))
        .join(new_days.select(*meter_day).hint("merge"), meter_day, "left_semi")
        .checkpoint(eager=True)
    )
    found = again.agg(
        F.count_distinct(*meter_day).alias("n_days"), F.collect_set("batch_id").alias("batches")
    ).first()
    shared = again.select(*meter_day).distinct()
    if found["n_days"] <= BROADCAST_DAYS:
        shared = F.broadcast(shared)
    columns = ["meter_id", "ts", "power_kw", "received_at"]
    old = (
        earlier.where(F.col("batch_id").isin(found["batches"]))
        .withColumn("day", utc_day_number("ts"))
        .join(shared, meter_day, "left_semi")
        .select(*columns, F.lit(True).alias("old"))
    )
    pair = Window.partitionBy("meter_id", "ts")
    rows = (
        new.select(*columns, F.lit(False).alias("old"))
        .unionByName(old)
        .withColumn("n_rows", F.count(F.lit(1)).over(pair))
        .withColumn("n_old", F.count_if("old").over(pair))
    )
    n_rows, n_old = F.col("n_rows"), F.col("n_old")
    return value_counts(rows.where((n_rows > 1) & (n_rows > n_old) & (~F.col("old") | (n_old == 1))))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """(meter_id, ts) pairs delivered more than once, with how values and arrival times differ.

    ``last_power_kw`` is the largest non-NULL value among the rows with the latest
    ``received_at``: the max of (received_at, power_kw) structs, where NULL sorts low.

    The first level groups by value too (NULL is one group), so the second counts
    distinct values as groups. Both reduce rows in each task before their exchange,
    so a catch-all id with many rows per time is spread over its values.
    """
    return repeats(value_counts(readings))


def key_violations(meter_labels: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Key values that repeat where joins assume uniqueness: label ids and map clusters."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.struct(*df.columns)).alias("n_distinct_rows"),
            )
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                "n_rows",
                "n_distinct_rows",
            )
        )

    return repeated(meter_labels, "meter_labels", "id").unionByName(
        repeated(segment_map, "segment_labels", "cluster")
    )


def feature_row_check(features: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: feature rows, distinct meters among them, distinct input meters, and ok."""
    f = features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("meter_id").alias("n_meters")
    ).first()
    n_input = readings.agg(F.count_distinct("meter_id")).first()[0]
    n_rows, n_meters = int(f["n_rows"]), int(f["n_meters"])
    ok = n_rows == n_meters == int(n_input)
    return features.sparkSession.createDataFrame(
        [(n_rows, n_meters, int(n_input), ok)],
        "n_rows long, n_meters long, n_input_meters long, ok boolean",
    )


def cluster_coverage(daily: DataFrame, assignments: DataFrame) -> DataFrame:
    """Days and readings whose meter has no cluster, or more than one.

    A day's ``n_steps`` is its number of readings, so one pass over the daily rows counts
    both. Only the counts per meter meet the assignments.
    """
    clusters = assignments.groupBy("meter_id").agg(
        F.count_distinct("cluster").alias("n_clusters")
    )
    per_meter = daily.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("day"), F.sum("n_steps").alias("reading")
    )
    nc = F.col("n_clusters")

    def level(name: str):
        def total(rows, alias: str):
            return F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias(alias)

        return F.struct(
            F.lit(name).alias("level"),
            total(F.col(name), "n_rows"),
            total(F.when(nc.isNull(), F.col(name)), "n_without_cluster"),
            total(F.when(nc > 1, F.col(name)), "n_multiple"),
        )

    counted = per_meter.join(clusters, "meter_id", "left").agg(F.array(level("day"), level("reading")).alias("levels"))
    return counted.select(F.inline("levels"))


def meter_coverage(daily: DataFrame, steps_per_day: int = 48) -> DataFrame:
    """Per meter: observed span, days with readings against calendar days, partial and zero days.

    Meters report only on some days of their active period; this measures how much
    of it is observed before features are trusted.
    """
    span = F.datediff(F.max("date"), F.min("date")) + F.lit(1)
    return daily.groupBy("meter_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        span.cast("long").alias("span_days"),
        (F.count(F.lit(1)) / span).alias("coverage"),
        F.count_if(F.col("n_steps") < steps_per_day).alias("n_partial_days"),
        F.count_if(F.col("daily_kwh") == 0).alias("n_zero_days"),
    )


def arrival_delay_profile(readings: DataFrame) -> DataFrame:
    """Rows and meter-days by whole days between the end of a reading's UTC day and its arrival.

    The spread of delays tells how far back a refresh of the daily table must
    reach. Meter-days are counted once per delay they were received at.
    """
    day_end = (utc_day_number("ts").cast("long") + F.lit(1)) * F.lit(_US_PER_DAY)
    delay = F.floor((F.unix_micros("received_at") - day_end) / F.lit(_US_PER_DAY)).cast("int")
    per_day = (
        readings.select("meter_id", utc_day_number("ts").alias("day"), delay.alias("delay_days"))
        .groupBy("delay_days", "meter_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("delay_days").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_meter_days")
    )
