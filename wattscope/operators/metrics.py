"""Binary classification metrics over a (label, score) table.

Scores are thresholded inclusively (score >= threshold is class 1). Every report
is one aggregate with per-task partial counts, so only a handful of numbers per
task crosses the network however many rows are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.config import THRESHOLD, THRESHOLDS


def _prf(tp: Column, fp: Column, fn: Column) -> list[Column]:
    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return [
        safe(tp, tp + fp).alias("precision"),
        safe(tp, tp + fn).alias("recall"),
        safe(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def _counts(threshold: Column) -> list[Column]:
    y = F.col("label") == 1
    pred = F.col("score") >= threshold
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & pred).alias("tp"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(~y & ~pred).alias("tn"),
    ]


def _threshold_counts(scores: DataFrame, thresholds) -> DataFrame:
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    counted = (
        scores.select("label", "score", F.explode(grid).alias("threshold"))
        .groupBy("threshold")
        .agg(*_counts(F.col("threshold")))
    )
    spark = scores.sparkSession
    wanted = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return wanted.join(counted, "threshold", "left").na.fill(0, ["n", "tp", "fp", "fn", "tn"])


def threshold_sweep(scores: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """TP, FP, FN, TN, precision, recall and F1 at each threshold, in one scan.

    Each row is paired with the short threshold list as an array column and
    exploded before a grouped count, so the scores are read once.
    """
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return _threshold_counts(scores, thresholds).select(
        "threshold", "tp", "fp", "fn", "tn", *_prf(tp, fp, fn)
    )


def binary_metrics(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row: threshold, TP, FP, FN, TN, precision, recall and F1 of class 1."""
    return threshold_sweep(scores, [threshold])


def metrics_by(scores: DataFrame, key: str, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, precision, recall and F1 of class 1 for each value of ``key``."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return scores.groupBy(key).agg(*_counts(F.lit(threshold))).select(
        key, "n", "tp", "fp", "fn", "tn", *_prf(tp, fp, fn)
    )


def model_evaluation(
    scores: DataFrame, model_name: str = "logistic_regression", threshold: float = THRESHOLD
) -> DataFrame:
    """``binary_metrics`` of held-out rows under a model name, with the row count."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return _threshold_counts(scores, [threshold]).select(
        F.lit(model_name).alias("model_name"),
        "threshold",
        F.col("n").alias("n_test"),
        "tp",
        "fp",
        "fn",
        "tn",
        *_prf(tp, fp, fn),
    )


def predictions(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return scores.withColumn("prediction", (F.col("score") >= F.lit(threshold)).cast("int"))


def confusion_matrix(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts of (label, prediction) over the sorted union of observed classes, zeros included."""
    pred = predictions(scores, threshold)
    cells = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    classes = cells.select(F.explode(F.array(F.col("label").cast("int"), "prediction")).alias("c"))
    every = classes.agg(F.array_sort(F.collect_set("c")).alias("classes"))
    grid = every.select("classes", F.explode("classes").alias("label")).select(
        "label", F.explode("classes").alias("prediction")
    )
    return grid.join(cells, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def classification_report(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    One aggregate gives every count; the five report rows are projections of it.
    """
    pred = predictions(scores, threshold)
    y, p = F.col("label"), F.col("prediction")
    totals = pred.agg(
        *[F.count_if(y == c).alias(f"sup{c}") for c in (0, 1)],
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if((y != c) & (p == c)).alias(f"fp{c}") for c in (0, 1)],
        *[F.count_if((y == c) & (p != c)).alias(f"fn{c}") for c in (0, 1)],
        F.count(F.lit(1)).alias("n"),
    )
    cols = {}
    for c in (0, 1):
        prf = _prf(F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}"))
        cols.update({f"{m}{c}": e for m, e in zip(("precision", "recall", "f1"), prf)})
    scored = totals.select("*", *[e.alias(k) for k, e in cols.items()])
    n = F.col("n").cast("double")
    s0, s1 = F.col("sup0").cast("double"), F.col("sup1").cast("double")

    def row(name, prec, rec, f1, support):
        return scored.select(
            F.lit(name).alias("row"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(metric):
        return F.coalesce(
            F.try_divide(F.col(f"{metric}0") * s0 + F.col(f"{metric}1") * s1, n), F.lit(0.0)
        )

    def macro(metric):
        return (F.col(f"{metric}0") + F.col(f"{metric}1")) / F.lit(2.0)

    none = F.lit(None).cast("double")
    accuracy = F.coalesce(F.try_divide((F.col("tp0") + F.col("tp1")).cast("double"), n), F.lit(0.0))
    return (
        row("0", F.col("precision0"), F.col("recall0"), F.col("f10"), F.col("sup0"))
        .unionByName(row("1", F.col("precision1"), F.col("recall1"), F.col("f11"), F.col("sup1")))
        .unionByName(row("accuracy", none, none, accuracy, F.col("n")))
        .unionByName(row("macro avg", macro("precision"), macro("recall"), macro("f1"), F.col("n")))
        .unionByName(
            row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), F.col("n"))
        )
    )
