"""Complete load curves: every slot of every observed day, with short gaps filled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.config import STEP_MINUTES
from wattscope.functions.stats import exact_avg
from wattscope.operators.store import READING_COLUMNS, reduce_latest

_US_PER_DAY = 86_400_000_000
_US_PER_MINUTE = 60_000_000
_US = dt.timedelta(microseconds=1)


def complete_load_curves(
    readings: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=2), step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """One row per slot of each UTC day on which a meter has a reading.

    The last delivered version of each (meter_id, ts) counts. A slot with values is
    'measured' (their mean). Any other slot lies on the line between its meter's nearest
    measured slots if those start at most ``max_gap`` apart ('interpolated'), else it has
    no value ('missing').

    Rows are dealt by meter and slot until each slot has its value, so a meter with many rows
    per slot is spread. After that one sort per meter serves all: each observed slot knows its
    neighbours and fills the unobserved part of its day up to the next one.
    """
    step = step_minutes * _US_PER_MINUTE
    at = F.unix_micros("ts")
    # The maximum of a struct is taken from sorted rows, and these are sorted by slot already;
    # a hash table with an entry per slot would need several times the memory.
    lowest, highest = F.min("power_kw"), F.max(F.struct("power_kw"))["power_kw"]
    rows = readings.select(*READING_COLUMNS, (at - F.pmod(at, F.lit(step))).alias("slot"))
    slots = (
        reduce_latest(rows.repartition("meter_id", "slot"))
        .groupBy("meter_id", "slot")
        .agg(F.when(lowest == highest, lowest).otherwise(exact_avg("power_kw")).alias("kw"))
        .withColumn("own", F.when(F.col("kw").isNotNull(), F.struct("slot", "kw")))
    )

    def beside(function: str, column: str) -> Column:
        return F.expr(f"{function}({column}) IGNORE NULLS OVER (PARTITION BY meter_id ORDER BY slot)")

    observed = slots.select(
        "meter_id",
        F.col("slot").alias("seen"),
        "own",
        beside("lag", "slot").alias("slot_before"),
        beside("lead", "slot").alias("slot_after"),
        beside("lag", "own").alias("before"),
        beside("lead", "own").alias("after"),
    )
    # Slots before a day's first observed one belong to that one, all others to the last observed before them.
    day_start = F.col("seen") - F.pmod("seen", F.lit(_US_PER_DAY))
    day_end = day_start + F.lit(_US_PER_DAY - step)
    first = F.when(F.col("slot_before") >= day_start, F.col("seen")).otherwise(day_start)
    last = F.least(F.col("slot_after") - F.lit(step), day_end)
    grid = observed.select("*", F.explode(F.sequence(first, last, F.lit(step))).alias("slot"))
    slot, seen, own = F.col("slot"), F.col("seen"), F.col("own")
    near = grid.select(
        "meter_id",
        "slot",
        F.when(slot == seen, F.col("own.kw")).alias("kw"),
        F.when(slot > seen, F.coalesce(own, F.col("before"))).otherwise(F.col("before")).alias("a"),
        F.when(slot < seen, F.coalesce(own, F.col("after"))).otherwise(F.col("after")).alias("b"),
    )
    span = F.col("b.slot") - F.col("a.slot")
    share = F.try_divide((F.col("slot") - F.col("a.slot")).cast("double"), span.cast("double"))
    fillable = span <= F.lit(max_gap // _US)
    return near.select(
        "meter_id",
        F.timestamp_micros("slot").alias("slot_start"),
        F.when(F.col("kw").isNotNull(), F.col("kw"))
        .when(fillable, F.col("a.kw") + (F.col("b.kw") - F.col("a.kw")) * share)
        .alias("power_kw"),
        F.when(F.col("kw").isNotNull(), F.lit("measured"))
        .when(fillable, F.lit("interpolated"))
        .otherwise(F.lit("missing"))
        .alias("source"),
    )
