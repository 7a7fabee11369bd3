"""Residence classifier: impute, standardise and a balanced, penalised logistic regression.

The objective is 1/2 ||beta||^2 + sum_i w_i * logloss_i with the intercept inside
beta (penalised like any coefficient) and balanced weights
w_i = n_train / (2 * n_train(label_i)). MLlib minimises
(1 / sum w) * sum w_i loss_i + regParam / 2 * ||beta||^2, so regParam = 1 / sum w
gives the same minimiser. MLlib does not penalise its own intercept and pins the
coefficient of a constant column to 0, so the intercept is an appended feature
and half the rows (chosen by a hash) are negated with their label flipped: the
loss of (-x, 1 - y) equals that of (x, y), and the bias column then takes both
signs. Fitting happens on training rows only; scoring is a projection with the
fitted numbers as literals.

The labels usually come from a segmentation of the same features, so metrics on
them measure agreement with that segmentation, not ground truth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.config import FEATURES, SEED, THRESHOLD
from wattscope.operators.prep import apply_scaler, fit_medians, fit_scaler, impute


@dataclass
class ResidenceModel:
    features: tuple[str, ...]
    medians: dict[str, float]
    scaler: dict[str, tuple[float, float]]
    coefficients: list[float]
    intercept: float

    def report(self, spark) -> DataFrame:
        rows = [
            (c, i + 1, self.medians[c], self.scaler[c][0], self.scaler[c][1], self.coefficients[i])
            for i, c in enumerate(self.features)
        ]
        rows.append(("intercept", len(self.features) + 1, None, None, None, self.intercept))
        return spark.createDataFrame(
            rows,
            "feature string, position int, median double, mean double, std double, coefficient double",
        )


def _standardised(df: DataFrame, model_medians, model_scaler, keep) -> DataFrame:
    return apply_scaler(impute(df, model_medians, keep=keep), model_scaler, keep=keep)


def fit(train: DataFrame, cols=FEATURES, seed: int = SEED, tol: float = 1e-10) -> ResidenceModel:
    """Fit on training rows with meter_id, label and the feature columns; without rows, every score is 0.5."""
    keep = ("meter_id", "label")
    if train.isEmpty():
        return ResidenceModel(tuple(cols), dict.fromkeys(cols, 0.0), dict.fromkeys(cols, (0.0, 1.0)), [0.0] * len(cols), 0.0)
    medians = fit_medians(train, cols)
    imputed = impute(train, medians, keep=keep)
    scaler = fit_scaler(imputed, cols)
    z = apply_scaler(imputed, scaler, keep=keep)
    counts = {int(r.label): int(r["count"]) for r in z.groupBy("label").count().collect()}
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, cnt in counts.items():
        weight = F.when(F.col("label") == label, F.lit(n / (2.0 * cnt))).otherwise(weight)
    total_weight = float(n) / 2.0 * len(counts)

    flip = None
    for salt in range(8):
        cand = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("meter_id")), F.lit(2)) == 1
        n_flip = z.where(cand).count()
        if 0 < n_flip < n or n < 2:
            flip = cand
            break
    if flip is None:
        flip = F.col("meter_id") == z.agg(F.min("meter_id")).first()[0]
    sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
    rows = z.select(
        *[(F.col(c) * sign).alias(c) for c in cols],
        sign.alias("_bias"),
        F.when(flip, F.lit(1) - F.col("label"), ).otherwise(F.col("label")).cast("double").alias("_y"),
        weight.alias("_w"),
    )
    vec = VectorAssembler(inputCols=[*cols, "_bias"], outputCol="_x").transform(rows)
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        weightCol="_w",
        fitIntercept=False,
        standardization=False,
        regParam=1.0 / total_weight,
        elasticNetParam=0.0,
        maxIter=10_000,
        tol=tol,
    )
    model = lr.fit(vec)
    beta = [float(v) for v in model.coefficients.toArray()]
    return ResidenceModel(tuple(cols), medians, scaler, beta[:-1], beta[-1])


def score(df: DataFrame, model: ResidenceModel, keep=("meter_id",), threshold: float = THRESHOLD) -> DataFrame:
    """keep columns, score = probability of label 1, prediction = score >= threshold."""
    z = _standardised(df, model.medians, model.scaler, keep)
    margin = F.lit(model.intercept)
    for c, b in zip(model.features, model.coefficients):
        margin = margin + F.col(c) * F.lit(b)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return z.select(*keep, p.alias("score")).withColumn(
        "prediction", (F.col("score") >= F.lit(threshold)).cast("int")
    )


def cross_validate(labelled: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Score every row (meter_id, label, fold, features) by a model fitted on all other folds.

    Without a row in any other fold the score is 0.5.
    """
    keep = ("meter_id", "label", "fold")

    def scored(fold: int) -> DataFrame:
        own, others = labelled.where(F.col("fold") == fold), labelled.where(F.col("fold") != fold)
        if others.isEmpty():
            return own.select(*keep, F.lit(0.5).alias("score"), F.lit(1).alias("prediction"))
        return score(own, fit(others, seed=seed), keep=keep)

    return reduce(DataFrame.unionByName, [scored(fold) for fold in range(folds)])
