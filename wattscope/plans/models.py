"""Jobs that fit models: k-means segmentation, silhouette, PCA map and the residence classifier.

Fitted results that later steps read (assignments, label files, scores) are
written to a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.config import (
    FEATURES,
    FINAL_K,
    FINAL_RESTARTS,
    SEED,
    SUMMARY_FEATURES,
    SWEEP_KS,
    SWEEP_RESTARTS,
    THRESHOLD,
    THRESHOLDS,
)
from wattscope.operators import classify as C
from wattscope.operators import kmeans as K
from wattscope.operators import metrics as M
from wattscope.operators import pca as P
from wattscope.operators import prep as PR
from wattscope.operators import silhouette as S
from wattscope.operators.profiles import export_labels
from wattscope.plans.daily import meter_features
from wattscope.session import new_run_dir, shared_dir
from wattscope.sources.csv_files import write_label_file
from wattscope.sources.tables import read_assignments, read_label_rows, read_segment_map


def scaled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.points_frame(PR.scaled_features(meter_features(spark, tables_dir)))


def kmeans_segments(
    spark: SparkSession, tables_dir: str, k: int = FINAL_K, restarts: int = FINAL_RESTARTS, seed: int = SEED
) -> DataFrame:
    points = scaled_points(spark, tables_dir)
    run = K.kmeans(points, k, restarts, seed)
    return K.centroid_table(points, run)


def _sweep(
    points: DataFrame,
    ks,
    restarts: int,
    seed: int,
    silhouette_sample: int | None = None,
    extra_runs: list | None = None,
):
    """Best run per k and its mean silhouette: exact, or from a seeded sample when asked.

    The exact silhouette is quadratic in the number of meters; ``silhouette_sample``
    scores that many seeded meters against all meters instead, at linear cost.
    ``extra_runs`` (of other k) advance in the same passes and are returned in ``best``.
    """
    runs = K.fit_runs(points, K.make_runs(ks, restarts, seed) + list(extra_runs or []))
    best = K.best_runs(runs)
    ks = [k for k in ks if k in best]
    scored = K.assign_many(points, [best[k].centers for k in ks])
    if silhouette_sample is None:
        rows = S.silhouette(scored).collect()
    else:
        rows = S.sampled_by_labeling(scored, silhouette_sample, seed).collect()
    sil = {int(r.labeling): r.silhouette for r in rows}
    return ks, best, sil, scored


def k_sweep(
    spark: SparkSession,
    tables_dir: str,
    ks=SWEEP_KS,
    restarts: int = SWEEP_RESTARTS,
    seed: int = SEED,
    silhouette_sample: int | None = None,
) -> DataFrame:
    """Per k: inertia of the best restart, its mean silhouette and the best-k flag.

    Each k's assignments are written under the shared folder for inspection.
    """
    points = scaled_points(spark, tables_dir)
    ks, best, sil, scored = _sweep(points, list(ks), restarts, seed, silhouette_sample)
    out_dir = new_run_dir(spark, "k-sweep")
    scored.select(
        "meter_id", F.posexplode("labels").alias("_j", "cluster")
    ).withColumn("k", F.element_at(F.array(*[F.lit(k) for k in ks]), F.col("_j") + 1)).drop(
        "_j"
    ).write.mode("overwrite").partitionBy("k").parquet(f"{out_dir}/assignments")
    valid = [(k, sil.get(j)) for j, k in enumerate(ks)]
    ranked = sorted((s for s in valid if s[1] is not None), key=lambda t: (-t[1], t[0]))
    best_k = ranked[0][0] if ranked else None
    rows = [(k, best[k].inertia, s, k == best_k) for k, s in valid]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, is_best boolean")


def segment_meters(
    spark: SparkSession,
    tables_dir: str,
    k: int = FINAL_K,
    restarts: int = FINAL_RESTARTS,
    sweep_ks=SWEEP_KS,
    sweep_restarts: int = SWEEP_RESTARTS,
    seed: int = SEED,
    silhouette_sample: int | None = None,
) -> DataFrame:
    """Sweep k for the silhouette report, fit the final k, write assignments and label file.

    When the final k is not one of the sweep's, its restarts advance in the same
    passes as the sweep's (each run keeps its own seed, so results are unchanged).
    """
    points = scaled_points(spark, tables_dir)
    out_dir = new_run_dir(spark, "segments")
    together = k not in set(sweep_ks)
    final_runs = K.make_runs([k], restarts, seed) if together else None
    ks, best, sil, _ = _sweep(
        points, list(sweep_ks), sweep_restarts, seed, silhouette_sample, final_runs
    )
    spark.createDataFrame(
        [(kk, best[kk].inertia, sil.get(j)) for j, kk in enumerate(ks)],
        "k int, inertia double, silhouette double",
    ).write.mode("overwrite").parquet(f"{out_dir}/sweep")
    run = best[k] if together and k in best else K.kmeans(points, k, restarts, seed)
    assignments = K.assign(points, run.centers).select("meter_id", "cluster")
    assignments.write.mode("overwrite").parquet(f"{out_dir}/assignments")
    stored = spark.read.parquet(f"{out_dir}/assignments")
    write_label_file(export_labels(stored, read_segment_map(spark, tables_dir)), f"{out_dir}/labels")
    return stored


def nearest_centroid_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every meter to the nearest centre of the stored clusters (mean scaled vectors)."""
    points = scaled_points(spark, tables_dir)
    centres = (
        points.join(read_assignments(spark, tables_dir), "meter_id")
        .groupBy("cluster")
        .agg(
            *[F.avg(F.col("x")[i]).alias(f"c{i}") for i in range(len(FEATURES))],
        )
        .orderBy("cluster")
        .collect()
    )
    if not centres:  # nothing is labelled yet
        return points.select("meter_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    numbers = [int(r.cluster) for r in centres]
    vectors = [[float(r[f"c{i}"]) for i in range(len(FEATURES))] for r in centres]
    a = K.assign(points, vectors)
    mapping = F.element_at(F.array(*[F.lit(n) for n in numbers]), F.col("cluster") + 1)
    return a.select("meter_id", mapping.alias("cluster"), "distance")


def _stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_points(spark, tables_dir).join(read_assignments(spark, tables_dir), "meter_id").select(
        "meter_id", "x", F.array("cluster").alias("labels")
    )


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = S.silhouette(_stored_points(spark, tables_dir))
    return scores.agg(  # one row, also when no assigned meter has features
        F.max("silhouette").alias("silhouette"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("n_points", "n_clusters")],
    )


def silhouette_sampled(
    spark: SparkSession, tables_dir: str, sample_size: int = 2000, seed: int = SEED
) -> DataFrame:
    scores = S.silhouette_sampled(_stored_points(spark, tables_dir), sample_size, seed)
    return scores.agg(  # one row, also when no assigned meter has features
        F.coalesce(F.max("n_sampled"), F.lit(0)).cast("long").alias("n_sampled"), F.max("silhouette_est").alias("silhouette_est")
    )


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = PR.scaled_features(meter_features(spark, tables_dir))
    comps = P.fit_pca(scaled)
    return P.project(scaled, comps).join(read_assignments(spark, tables_dir), "meter_id", "left")


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = P.fit_pca(PR.scaled_features(meter_features(spark, tables_dir)))
    return P.explained_variance(spark, comps)


def _labelled(spark: SparkSession, tables_dir: str, features: DataFrame, seed: int = SEED):
    labelled = PR.labelled_meters(features, read_label_rows(spark, tables_dir))
    split = PR.stratified_split(labelled, seed=seed)
    table = labelled.drop("cluster").join(split.drop("label"), "meter_id")
    return table


def fit_residences(spark: SparkSession, tables_dir: str, seed: int = SEED, features: DataFrame | None = None):
    """The labelled table with its split, checkpointed once, and the model fitted on its training rows."""
    shared_dir(spark)
    if features is None:
        features = meter_features(spark, tables_dir)
    table = _labelled(spark, tables_dir, features, seed).checkpoint(eager=True)
    model = C.fit(table.where(F.col("split") == "train"), seed=seed)
    return table, model


def classify_residences(
    spark: SparkSession, tables_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Fit on the training meters, score every labelled meter, and write the run's reports.

    Written under ``out_dir``: the scores, precision / recall / F1 of label 1 on
    the test meters at 0.5, and the same at 0.30 to 0.70. Returns the stored scores.
    """
    out = out_dir or new_run_dir(spark, "classifier")
    table, model = fit_residences(spark, tables_dir, seed)
    C.score(table, model, keep=("meter_id", "label", "split")).select(
        "meter_id", "label", "split", "score", "prediction"
    ).write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    test = scored.where(F.col("split") == "test").select("label", "score")
    M.model_evaluation(test).write.mode("overwrite").parquet(f"{out}/evaluation")
    M.threshold_sweep(test, THRESHOLDS).write.mode("overwrite").parquet(f"{out}/threshold_sweep")
    return scored


def classifier_coefficients(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    _, model = fit_residences(spark, tables_dir, seed)
    return model.report(spark)


def score_all_meters(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Score every meter with the classifier and write the scores under the shared folder."""
    shared_dir(spark)
    features = meter_features(spark, tables_dir).checkpoint()  # one roll-up serves fitting and scoring
    _, model = fit_residences(spark, tables_dir, seed, features)
    out = f"{new_run_dir(spark, 'scores')}/scores"
    C.score(features, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _test_scores(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    scored = classify_residences(spark, tables_dir, seed)
    return scored.where(F.col("split") == "test").select("label", "score")


def model_evaluation(
    spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression", threshold: float = THRESHOLD
) -> DataFrame:
    return M.model_evaluation(_test_scores(spark, tables_dir), model_name, threshold)


def classifier_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 of the trained classifier's test rows at several thresholds."""
    return M.threshold_sweep(_test_scores(spark, tables_dir), thresholds)


def interpret_segments(
    spark: SparkSession, tables_dir: str, k: int = FINAL_K, restarts: int = FINAL_RESTARTS, seed: int = SEED
) -> DataFrame:
    """Read a new segmentation through the earlier label file.

    Each new cluster gets the majority label of its meters in the label file
    (NULL when none of them is labelled), alongside its size and the five
    features used to describe segments, so the reading can be checked by eye.
    """
    features = meter_features(spark, tables_dir)
    points = K.points_frame(PR.scaled_features(features))
    run = K.kmeans(points, k, restarts, seed)
    assignments = K.assign(points, run.centers).select("meter_id", "cluster")
    labels = read_label_rows(spark, tables_dir).where(F.col("label").isNotNull()).select(
        F.col("id").alias("meter_id"), "label"
    ).distinct()
    profile = features.join(assignments, "meter_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_meters"), *[F.avg(c).alias(c) for c in SUMMARY_FEATURES]
    )
    votes = assignments.join(labels, "meter_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.avg(F.col("label").cast("double")).alias("share_secondary"),
    )
    label = F.when(F.col("share_secondary") > 0.5, F.lit(1)).when(
        F.col("share_secondary").isNotNull(), F.lit(0)
    )
    return (
        profile.join(votes, "cluster", "left")
        .withColumn("n_labelled", F.coalesce("n_labelled", F.lit(0)).cast("long"))
        .withColumn("label", label.cast("int"))
        .withColumn(
            "segment",
            F.when(F.col("label") == 1, F.lit("secondary_or_atypical")).when(
                F.col("label") == 0, F.lit("primary_residence")
            ),
        )
        .select("cluster", "n_meters", "n_labelled", "share_secondary", "label", "segment", *SUMMARY_FEATURES)
    )
