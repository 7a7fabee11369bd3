"""Hot keys and heavy ties: the skew-safe join and the exact median keep exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattscope.functions.quantiles import exact_medians
from wattscope.operators.joins import broadcast_if_small, lookup_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 0 holds half of all rows, like a catch-all id.
    rows = spark.range(0, 20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 97 + 1).alias("meter_id"),
        F.col("id").alias("row"),
    )
    lookup = spark.range(0, 60).select(F.col("id").alias("meter_id"), (F.col("id") * 10).alias("cluster"))
    return rows, lookup


def test_hot_key_is_split_in_one_scan(spark, skewed):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(*skewed, "meter_id", "left")
        assert len(joined.collect()) == 20_000
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan and plan.count("Range (0, 20000") == 1


def test_lookup_join_equals_plain_join(skewed):
    rows, lookup = skewed
    got = lookup_join(rows, lookup, "meter_id", "left")
    want = rows.join(lookup, "meter_id", "left")
    assert got.count() == want.count() == rows.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_lookup_join_refuses_repeated_keys(spark, skewed):
    rows, lookup = skewed
    with pytest.raises(ValueError):
        lookup_join(rows, lookup.unionByName(lookup.limit(1)), "meter_id")


def test_broadcast_only_below_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in broadcast_if_small(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, 100)._jdf.queryExecution().logical().toString().lower()


@pytest.mark.parametrize("n", [9, 10, 200_001])
def test_exact_median_with_heavy_ties(spark, n):
    ids = np.arange(n)
    values = np.where(ids % 5 < 3, 0.0, (ids % 997) / 7.0)
    df = spark.range(0, n).select(
        F.when(F.col("id") % 5 < 3, F.lit(0.0)).otherwise((F.col("id") % 997) / 7.0).alias("v"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id").cast("double")).alias("w"),
    )
    got = exact_medians(df, ["v", "w"])
    assert got["v"] == float(np.median(values))
    w = ids[ids % 3 != 0].astype(float)
    assert got["w"] == float(np.median(w))
