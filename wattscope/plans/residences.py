"""The residence classifier put to use: judged on every labelled meter, and applied year by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattscope.config import SEED, THRESHOLDS
from wattscope.operators import classify as C
from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import metrics as M
from wattscope.operators import prep as PR
from wattscope.plans.daily import meter_features
from wattscope.plans.models import fit_residences
from wattscope.session import new_run_dir
from wattscope.sources.tables import read_clean_readings, read_label_rows

FOLDS = 5


def cross_validate_residences(
    spark: SparkSession, tables_dir: str, folds: int = FOLDS, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Every labelled meter scored by a model fitted on the other folds.

    Written under ``out_dir``: the scores, precision / recall / F1 of label 1 per fold, and the
    same over all meters at 0.30 to 0.70. Returns the stored scores.
    """
    out = out_dir or new_run_dir(spark, "cross-validation")
    labelled = PR.labelled_meters(meter_features(spark, tables_dir), read_label_rows(spark, tables_dir))
    labelled = labelled.drop("cluster").distinct()
    table = labelled.join(PR.stratified_folds(labelled, folds, seed), ["meter_id", "label"]).checkpoint()
    C.cross_validate(table, folds, seed).write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    M.metrics_by(scored, "fold").write.mode("overwrite").parquet(f"{out}/by_fold")
    M.threshold_sweep(scored, THRESHOLDS).write.mode("overwrite").parquet(f"{out}/threshold_sweep")
    return scored


def residence_use_changes(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each meter's predicted use per UTC calendar year, and whether it differs from the year before.

    The feed is rolled up once and stored by year. The model is fitted on the whole span; each
    year's features come from that year's days alone. Years follow one another in a loop, as the
    rule for absent seasons looks at all meters of a year; their number is that of the calendar.
    """
    path = f"{new_run_dir(spark, 'use-changes')}/daily"
    energy = D.daily_energy(read_clean_readings(spark, tables_dir)).withColumn("year", F.year("date"))
    energy.write.mode("overwrite").partitionBy("year").parquet(path)
    stored = spark.read.schema(energy.schema).parquet(path)
    years = sorted(r.year for r in stored.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame(
            [],
            "meter_id long, year int, n_days long, score double, prediction int, previous_prediction int, changed boolean",
        )

    def features(days: DataFrame) -> DataFrame:
        return FE.build_features(D.flag_days(days.drop("year")))

    _, model = fit_residences(spark, tables_dir, seed, features(stored))
    scored = [
        C.score(features(stored.where(F.col("year") == year)), model, keep=("meter_id", "n_days")).withColumn("year", F.lit(year))
        for year in years
    ]
    before = F.lag("prediction").over(Window.partitionBy("meter_id").orderBy("year"))
    return (
        reduce(DataFrame.unionByName, scored)
        .withColumn("previous_prediction", before)
        .select(
            "meter_id",
            "year",
            "n_days",
            "score",
            "prediction",
            "previous_prediction",
            (F.col("prediction") != F.col("previous_prediction")).alias("changed"),
        )
    )
