"""Two-component principal component map of the scaled features.

MLlib's PCA aggregates the 19 x 19 covariance across the cluster and decomposes
it on the driver (model-sized). Component signs are fixed so the largest-magnitude
loading is positive, and projection is a plain linear expression per component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscope.config import FEATURES


@dataclass
class Components:
    loadings: list[list[float]]  # one list of len(features) per component
    ratios: list[float]


def fit_pca(scaled: DataFrame, k: int = 2, cols=FEATURES) -> Components:
    """The first k components; fewer than two meters have no variance, so all numbers are 0."""
    if scaled.limit(2).count() < 2:
        return Components([[0.0] * len(cols)] * k, [0.0] * k)
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(scaled.select(*cols))
    model = PCA(k=k, inputCol="_v", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()
    loadings = []
    for j in range(pc.shape[1]):
        col = [float(v) for v in pc[:, j]]
        biggest = max(range(len(col)), key=lambda i: abs(col[i]))
        if col[biggest] < 0:
            col = [-v for v in col]
        loadings.append(col)
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    ratios = [0.0 if v != v else v for v in ratios]
    return Components(loadings, ratios)


def project(scaled: DataFrame, comps: Components, cols=FEATURES) -> DataFrame:
    """meter_id and pc1, pc2, ... as dot products of the scaled vector with each component."""
    exprs = []
    for j, load in enumerate(comps.loadings):
        terms = [F.col(c) * F.lit(w) for c, w in zip(cols, load)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        exprs.append(total.alias(f"pc{j + 1}"))
    return scaled.select("meter_id", *exprs)


def explained_variance(spark, comps: Components) -> DataFrame:
    return spark.createDataFrame(
        [(j + 1, r) for j, r in enumerate(comps.ratios)],
        "component int, explained_variance_ratio double",
    )
