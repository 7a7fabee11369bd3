"""Preparing the feature table for models: scaling, imputation and the labelled split.

Only model-sized numbers reach the driver (a mean, deviation, bound or median
per feature, class counts); they come back as literals in column expressions,
so applying a fitted step is a projection inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattscope.config import FEATURES, SEED, TEST_FRACTION
from wattscope.functions.quantiles import exact_medians
from wattscope.functions.stats import finite_or_null

# Deviation below this share of a feature's largest magnitude is rounding noise.
STD_NOISE = 1e-12


def filled(features: DataFrame, cols=FEATURES, value: float = 0.0) -> DataFrame:
    """NULL, NaN and infinite feature values replaced by ``value``."""
    return features.select(
        "meter_id", *[F.coalesce(finite_or_null(c), F.lit(value)).alias(c) for c in cols]
    )


def fit_scaler(df: DataFrame, cols=FEATURES) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column; a std that is 0 or rounding noise becomes 0."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
        *[F.max(F.abs(c)).alias(f"a_{c}") for c in cols],
    ).first()
    out = {}
    for c in cols:
        mean = row[f"m_{c}"] or 0.0
        std = row[f"s_{c}"] or 0.0
        scale = row[f"a_{c}"] or 0.0
        if not std > STD_NOISE * scale or std == 0.0:
            std = 0.0
        out[c] = (mean, std)
    return out


def scale_expr(c: str, mean: float, std: float) -> Column:
    if std == 0.0:
        return F.lit(0.0).alias(c)
    return ((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c)


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], keep=("meter_id",)) -> DataFrame:
    return df.select(*keep, *[scale_expr(c, *params[c]) for c in params])


def scaled_features(features: DataFrame, cols=FEATURES) -> DataFrame:
    """Missing values as 0, then zero mean and unit population variance per feature."""
    base = filled(features, cols)
    return apply_scaler(base, fit_scaler(base, cols))


def fit_medians(df: DataFrame, cols=FEATURES) -> dict[str, float]:
    """Exact median per feature over the rows given (0 when a feature has no value)."""
    clean = df.select(*[finite_or_null(c).alias(c) for c in cols])
    medians = exact_medians(clean, list(cols))
    return {c: (0.0 if medians[c] is None else medians[c]) for c in cols}


def impute(df: DataFrame, medians: dict[str, float], keep=("meter_id",)) -> DataFrame:
    return df.select(
        *keep,
        *[F.coalesce(finite_or_null(c), F.lit(m)).alias(c) for c, m in medians.items()],
    )


def imputed_features(features: DataFrame, reference: DataFrame | None = None, cols=FEATURES) -> DataFrame:
    """Every meter's features with NULL (and NaN, infinity) replaced by the reference median."""
    medians = fit_medians(features if reference is None else reference, cols)
    return impute(features, medians)


def labelled_meters(features: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Meters with features and a non-NULL label: inner join on meter_id = id."""
    labels = (
        label_rows.select(F.col("id").alias("meter_id"), "label", "cluster")
        .distinct()
        .where(F.col("label").isNotNull())
    )
    return features.join(labels, "meter_id", "inner")


def quotas(counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per label: ceil(f * n) in total, floor shares, the rest by largest remainder."""
    n = sum(counts.values())
    t = math.ceil(round(test_fraction * n, 9))
    exact = {k: t * v / n for k, v in counts.items()} if n else {}
    q = {k: math.floor(x) for k, x in exact.items()}
    rest = t - sum(q.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - q[k]), k))
    for k in order[:rest]:
        q[k] += 1
    return q


def split_key(seed: int = SEED) -> Column:
    """A seeded, partition-independent sort key per meter."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("meter_id").cast("string")))


def ranked_within_label(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """(meter_id, label, rank): meters of each label numbered from 1 in a seeded md5 order.

    Ranking a whole label in one window would put every meter of a class in one task, so the
    rank is taken within hash-prefix buckets and offset by the counts of the
    earlier buckets (a table of at most labels x buckets rows).
    """
    base = labelled.select("meter_id", "label").withColumn("_key", split_key(seed))
    # 4096 buckets from the first three hex digits of the key.
    base = base.withColumn("_bucket", F.conv(F.substring("_key", 1, 3), 16, 10).cast("int"))
    bucket_counts = base.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = bucket_counts.withColumn(
        "_offset",
        F.sum("_n").over(
            Window.partitionBy("label")
            .orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("label", "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("label", "_bucket").orderBy("_key", "meter_id")
    )
    return base.join(F.broadcast(offsets), ["label", "_bucket"], "inner").select(
        "meter_id", "label", (F.col("_offset") + rank_in_bucket).alias("rank")
    )


def stratified_split(
    labelled: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign 'train' / 'test' with exact per-label test quotas."""
    label_counts = {
        int(r.label): int(r["count"]) for r in labelled.groupBy("label").count().collect()
    }
    quota = F.lit(None).cast("long")
    for label, k in quotas(label_counts, test_fraction).items():
        quota = F.when(F.col("label") == label, F.lit(k)).otherwise(quota)
    return ranked_within_label(labelled, seed).select(
        "meter_id",
        "label",
        F.when(F.col("rank") <= quota, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def stratified_folds(labelled: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Deal the meters of each label to folds 0 .. folds - 1; fold sizes differ by at most one."""
    return ranked_within_label(labelled, seed).select(
        "meter_id", "label", F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int").alias("fold")
    )


def class_balance(split: DataFrame) -> DataFrame:
    """Meters per split ('all', 'train', 'test') and label (0, 1, NULL = all): always nine rows."""
    counts = (
        split.select("label", "split")
        .withColumn("split", F.array(F.lit("all"), F.col("split")))
        .select("label", F.explode("split").alias("split"))
        .cube("split", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("split").isNotNull())
    )
    spark = split.sparkSession
    grid = spark.createDataFrame(
        [(s, lab) for s in ("all", "train", "test") for lab in (0, 1, None)],
        "split string, label int",
    )
    return grid.join(counts, grid["split"].eqNullSafe(counts["split"]) & grid["label"].eqNullSafe(counts["label"]), "left").select(
        grid["split"], grid["label"], F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n")
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights from the training rows: n_train_total / (2 * n_train of the label)."""
    train = split.where(F.col("split") == "train")
    per_label = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    total = per_label.agg(F.sum("n_train")).first()[0] or 0
    return per_label.select(
        F.col("label").cast("int").alias("label"),
        "n_train",
        (F.lit(float(total)) / (F.lit(2.0) * F.col("n_train"))).alias("weight"),
    )
