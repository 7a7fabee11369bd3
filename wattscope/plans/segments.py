"""Fresh segmentations: the feature table with its clusters, and a full description of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.config import FINAL_K, FINAL_RESTARTS, SEED
from wattscope.operators import daily as D
from wattscope.operators import features as FE
from wattscope.operators import kmeans as K
from wattscope.operators import pca as P
from wattscope.operators import prep as PR
from wattscope.operators import profiles as PF
from wattscope.operators import quality as Q
from wattscope.plans.daily import meter_features
from wattscope.plans.writes import daily_table_roundtrip_parquet
from wattscope.session import new_run_dir
from wattscope.sources.tables import read_clean_readings

EXAMPLE_DAYS = 250


def _segment(features: DataFrame, path: str, k: int, restarts: int, seed: int) -> DataFrame:
    """Fit k clusters on the standardised features; write each meter's cluster and read it back."""
    FE.assert_unique(features, ["meter_id"], "feature table")
    points = K.points_frame(PR.scaled_features(features))
    run = K.kmeans(points, k, restarts, seed)
    K.assign(points, run.centers).select("meter_id", "cluster").write.mode("overwrite").parquet(path)
    return features.sparkSession.read.parquet(path)


def clustered_meter_features(
    spark: SparkSession, tables_dir: str, k: int = FINAL_K, restarts: int = FINAL_RESTARTS, seed: int = SEED
) -> DataFrame:
    """The per-meter feature table with each meter's cluster from a fresh fit."""
    features = meter_features(spark, tables_dir)
    clusters = _segment(features, f"{new_run_dir(spark, 'segments')}/assignments", k, restarts, seed)
    return features.join(clusters, "meter_id")


def _require_clusters(daily: DataFrame, assignments: DataFrame) -> None:
    for level in Q.cluster_coverage(daily, assignments).collect():
        if level.n_without_cluster or level.n_multiple:
            raise ValueError(f"{level.level} rows without exactly one cluster: {level.asDict()}")


def profile_new_segmentation(
    spark: SparkSession,
    tables_dir: str,
    k: int = FINAL_K,
    restarts: int = FINAL_RESTARTS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Segment all meters afresh and describe the clusters; returns their feature means.

    Written under ``out_dir``, all from the same fit: assignments, profile, summary,
    daily_curve, intraday, intraday_by_day_type, map, explained_variance, and examples (one
    meter per cluster with its latest observed days). Fails if a day or reading has no cluster.
    """
    out = out_dir or new_run_dir(spark, "segment-profile")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    daily = daily_table_roundtrip_parquet(spark, tables_dir, f"{out}/daily")
    features = FE.build_features(daily)
    assignments = _segment(features, f"{out}/assignments", k, restarts, seed)
    _require_clusters(daily, assignments)

    write(PF.cluster_summary(features, assignments), "summary")
    write(PF.cluster_daily_curve(daily, assignments), "daily_curve")
    readings = read_clean_readings(spark, tables_dir)
    keys = ["is_weekend", "hh_index"]
    sums = write(PF.cluster_slot_sums(readings, assignments, keys), "slot_sums")  # one scan for both curves
    write(PF.intraday_curve(sums), "intraday")
    write(PF.intraday_curve_by_day_type(sums), "intraday_by_day_type")

    scaled = PR.scaled_features(features)
    components = P.fit_pca(scaled)
    write(P.project(scaled, components).join(assignments, "meter_id", "left"), "map")
    write(P.explained_variance(spark, components), "explained_variance")

    examples = PF.cluster_examples(daily, assignments, seed)
    chosen = [r.meter_id for r in examples.select("meter_id").collect()]  # one per cluster
    write(D.recent_days(daily, EXAMPLE_DAYS, chosen).join(F.broadcast(examples), "meter_id"), "examples")
    return write(PF.cluster_profile(features, assignments).coalesce(1), "profile").orderBy("cluster")
