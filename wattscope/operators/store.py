"""Stored tables that absorb late and re-sent readings batch by batch.

The stores are Parquet tables partitioned so that a batch only rewrites the
partitions it touches: the readings store by UTC day of the reading and meter
bucket (late rows touch a bounded window of days, and only their meters'
buckets), the daily and feature stores by meter bucket (a new day can move every
flag of its meter, so whole meters are recomputed). Bucket counts are sized from
the data, about five million rows per partition.

Each batch commits in three logged steps under the store folder:

1. the merged rows of the touched partitions are written to ``_staging/<batch>``;
2. a ``_pending/<batch>`` marker is written;
3. the staged partitions replace the table's (dynamic partition overwrite) and a
   ``_done/<batch>`` marker is written; the call that staged the copy then drops it.

A restart skips batches marked done and redoes step 3 from the staged copy for
a pending one, so a stop at any point neither loses nor repeats a batch. The
first batch, with nothing stored yet, is written straight to the table; its name
goes to ``_first`` beforehand and the table counts as present only once that
batch is marked done, so a stop inside it rebuilds it from scratch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.functions.calendar import utc_date
from wattscope.operators.daily import (
    DAILY_COLUMNS,
    build_daily,
    daily_energy_columns,
    daily_partials,
    flag_days,
    merge_partials,
)
from wattscope.operators.features import finish_features, per_meter_aggregates
from wattscope.session import path_exists, read_marker, remove_own_dir, write_marker
from wattscope.sources.tables import READINGS_SCHEMA, clean_readings

READING_COLUMNS = ("meter_id", "ts", "power_kw", "received_at")


def arrival_batches(readings: DataFrame, n: int) -> list[DataFrame]:
    """Split rows into ``n`` consecutive received_at ranges (arrival order).

    The ranges compare timestamps, so they reach the scan and a batch reads only its own row groups.
    """
    at = F.col("received_at")
    bounds = readings.agg(F.min(at).alias("lo"), F.max(at).alias("hi")).select(
        F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"]) + 1
    step = max(1, -(-(hi - lo) // n))
    ends = [*range(lo, hi, step), hi]
    return [
        readings.where((at >= F.timestamp_micros(F.lit(a))) & (at < F.timestamp_micros(F.lit(b))))
        for a, b in zip(ends[:-1], ends[1:], strict=True)
    ]


# Target rows per stored partition (about 100 MB of Parquet for these rows).
ROWS_PER_PARTITION = 5_000_000


class _PartitionedStore:
    """A Parquet table rewritten partition by partition through a staged, logged commit.

    ``partitions`` name the partition columns. Tables partitioned by a meter
    bucket size the bucket count from the first batch (rows / ROWS_PER_PARTITION,
    at least min_buckets) and keep it in ``_layout``, so every later
    batch and every restart uses the same layout.
    """

    partitions: tuple[str, ...] = ()
    min_buckets = 1

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/table"
        self._buckets = buckets

    def _exists(self) -> bool:
        """True once the first batch is committed (its name is in ``_first``, its marker in ``_done``)."""
        first = read_marker(self.spark, f"{self.root}/_first")
        return bool(first) and path_exists(self.spark, f"{self.root}/_done/{first}")

    def buckets(self, rows: DataFrame | None = None, per_bucket_rows: int | None = None) -> int:
        """The bucket count: given, stored in ``_layout``, or sized from ``rows``."""
        if self._buckets is None:
            stored = read_marker(self.spark, f"{self.root}/_layout")
            if stored:
                self._buckets = int(stored)
            else:
                if per_bucket_rows is not None:
                    target = per_bucket_rows
                else:
                    target = rows.count() if rows is not None else 0
                want = -(-target // ROWS_PER_PARTITION) if target else 1
                self._buckets = max(self.min_buckets, want)
                write_marker(self.spark, f"{self.root}/_layout", str(self._buckets))
        return self._buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("meter_id"), F.lit(self.buckets())).cast("int")

    def _partition(self) -> Column:
        return F.concat_ws("/", *[F.col(c).cast("string") for c in self.partitions])

    def _touched(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` belong to."""
        return [r[0] for r in rows.select(self._partition()).distinct().collect()]

    def _current(self, touched: list[str]) -> DataFrame | None:
        """Stored rows of exactly these partitions; the filter prunes all other folders."""
        if not touched or not self._exists():
            return None
        return self.spark.read.parquet(self.table).where(self._partition().isin(touched))

    def _commit(self, name: str, build) -> None:
        done = f"{self.root}/_done/{name}"
        if path_exists(self.spark, done):
            return
        staging = f"{self.root}/_staging/{name}"
        pending = f"{self.root}/_pending/{name}"
        if not path_exists(self.spark, pending):
            first = not self._exists()
            merged = build()
            if merged is None:
                write_marker(self.spark, done, "empty")
                return
            # Rebalance on the partition columns into at least the cluster's
            # parallelism: every output partition is written by one task (one
            # file), tasks write in parallel, and adaptive execution still
            # splits a partition that is too big.
            width = max(self.spark.sparkContext.defaultParallelism, 1)
            balanced = merged.hint("rebalance", width, *self.partitions)
            if first:
                # Nothing is stored yet, so the first batch goes straight to the
                # table. Until its done marker exists the table counts as absent,
                # and a restart rebuilds this batch from scratch.
                write_marker(self.spark, f"{self.root}/_first", name)
                balanced.write.mode("overwrite").partitionBy(*self.partitions).parquet(self.table)
                write_marker(self.spark, done, self.table)
                return
            balanced.write.mode("overwrite").partitionBy(*self.partitions).parquet(staging)
            write_marker(self.spark, pending, staging)
            staged_here = True
        else:
            staged_here = False
        staged = self.spark.read.parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions)
            .parquet(self.table)
        )
        write_marker(self.spark, done, staging)
        if staged_here:
            # The staged copy was written by this call and is now in the table;
            # dropping it keeps the store from growing by a copy per batch. A copy
            # left by an interrupted earlier run is kept.
            remove_own_dir(self.spark, staging)


class ReadingStore(_PartitionedStore):
    """One row per (meter_id, ts): the latest received_at wins, then the largest non-NULL value.

    Partitioned by UTC day of the reading and meter bucket: late rows of a few
    meters on a few days rewrite only those (day, bucket) folders. Buckets are
    sized from the first batch's rows per day.
    """

    partitions = ("day", "bucket")

    def merge(self, batch: DataFrame, name: str) -> None:
        def build():
            rows = clean_readings(batch.select(*READING_COLUMNS)).withColumn("day", utc_date("ts"))
            if not self._exists():
                per_day = rows.groupBy("day").count().collect()
                if not per_day:
                    return None
                if self._buckets is None:
                    total = sum(int(r["count"]) for r in per_day)
                    self.buckets(per_bucket_rows=-(-total // len(per_day)))
                return reduce_latest(rows.withColumn("bucket", self._bucket()))
            rows = rows.withColumn("bucket", self._bucket())
            current = self._current(self._touched(rows))
            if current is None:
                return None
            return reduce_latest(rows.unionByName(current.select(*READING_COLUMNS, "day", "bucket")))

        self._commit(name, build)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], "meter_id long, ts timestamp, power_kw double, received_at timestamp")
        return self.spark.read.parquet(self.table).select(*READING_COLUMNS)


def reduce_latest(rows: DataFrame) -> DataFrame:
    """Per (meter_id, ts): greatest received_at; among those, the largest non-NULL power_kw.

    The max of (received_at, power_kw) structs does both, since NULL orders lowest. Other columns
    are part of the key, and rows leave sorted by meter and these.
    """
    keep = [c for c in rows.columns if c not in ("meter_id", "ts", "received_at", "power_kw")]
    return rows.groupBy("meter_id", *keep, "ts").agg(
        F.max(F.struct("received_at", "power_kw")).alias("_w")
    ).select("meter_id", "ts", F.col("_w.power_kw").alias("power_kw"), F.col("_w.received_at").alias("received_at"), *keep)


class DailyStore(_PartitionedStore):
    """The daily table with its mergeable sums, recomputed per touched meter.

    Partitioned by meter bucket (sized from the first batch's daily rows), so a
    batch rewrites only the buckets of the meters it touched.
    """

    partitions = ("bucket",)
    min_buckets = 8

    def apply(self, batch: DataFrame, name: str, sums: DataFrame | None = None) -> None:
        """Merge a batch of readings. ``sums`` are its ``daily_partials``, if the caller keeps them for other steps."""
        # Several steps need the batch's sums, which are far fewer than its readings.
        own = sums is None
        if own:
            sums = daily_partials(clean_readings(batch)).persist()

        def build():
            new = sums
            if self._exists():
                new = new.withColumn("bucket", self._bucket())
                current = self._current(self._touched(new))
                if current is None:
                    return None
            else:
                if new.isEmpty():
                    return None
                if self._buckets is None:
                    self.buckets(new)
                new = new.withColumn("bucket", self._bucket())
                current = None
            meters = new.select("meter_id").distinct()
            cols = ["meter_id", "date", "sum_kw", "n_values", "daily_max_kw", "n_steps"]
            if current is None:
                touched_rows, untouched = new.select(*cols), None
            else:
                old = current.join(meters, "meter_id", "left_semi").select(*cols)
                touched_rows = new.select(*cols).unionByName(old)
                untouched = current.join(meters, "meter_id", "left_anti")
            merged = merge_partials(touched_rows)
            days = flag_days(
                merged.select("meter_id", "date", *daily_energy_columns(), "sum_kw", "n_values")
            ).withColumn("bucket", self._bucket())
            out = days.select(*DAILY_COLUMNS, "sum_kw", "n_values", "bucket")
            return out if untouched is None else out.unionByName(untouched.select(*out.columns))

        try:
            self._commit(name, build)
        finally:
            if own:
                sums.unpersist()

    def read(self) -> DataFrame:
        if not self._exists():
            return build_daily(self.spark.createDataFrame([], READINGS_SCHEMA))
        return self.spark.read.parquet(self.table).select(*DAILY_COLUMNS)

    def read_meters(self, meters: DataFrame) -> DataFrame:
        """Daily rows of the given meters, reading only their buckets."""
        if not self._exists():
            return self.read()
        buckets = [r.bucket for r in meters.select(self._bucket().alias("bucket")).distinct().collect()]
        rows = self.spark.read.parquet(self.table).where(F.col("bucket").isin(buckets))
        return rows.join(meters, "meter_id", "left_semi").select(*DAILY_COLUMNS)


class FeatureStore(_PartitionedStore):
    """Per-meter aggregates (before seasonal ratios), replaced for the meters a batch touched."""

    partitions = ("bucket",)
    min_buckets = 8

    def refresh(self, daily_rows: DataFrame, meters: DataFrame, name: str) -> None:
        aggregates = per_meter_aggregates(daily_rows).persist()

        def build():
            fresh = aggregates
            if not self._exists() and fresh.isEmpty():
                return None
            if self._buckets is None:
                self.buckets(fresh)
            fresh = fresh.withColumn("bucket", self._bucket())
            touched = self._touched(fresh)
            if not touched:
                return None
            current = self._current(touched)
            if current is None:
                return fresh
            kept = current.join(meters, "meter_id", "left_anti")
            return fresh.unionByName(kept.select(*fresh.columns))

        try:
            self._commit(name, build)
        finally:
            aggregates.unpersist()

    def read(self) -> DataFrame:
        if not self._exists():
            return finish_features(per_meter_aggregates(build_daily(self.spark.createDataFrame([], READINGS_SCHEMA))))
        return finish_features(self.spark.read.parquet(self.table).drop("bucket"))

