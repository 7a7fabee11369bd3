"""Queries whose exact output is open, checked by the properties they promise."""

import datetime as dt

from pyspark.sql import functions as F

from wattscope.operators import profiles as PF
from wattscope.plans import models
from wattscope.sources.tables import READINGS_SCHEMA, read_label_rows


def test_cluster_examples_are_seeded_and_reach_every_candidate(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(m, t, 1.0, t) for m in range(1, 13)], READINGS_SCHEMA
    )
    assignments = spark.createDataFrame([(m, m % 3) for m in range(1, 13)] + [(99, 0)], "meter_id long, cluster int")
    first = {r.cluster: r.meter_id for r in PF.cluster_examples(readings, assignments, seed=7).collect()}
    again = {r.cluster: r.meter_id for r in PF.cluster_examples(readings.repartition(4), assignments, seed=7).collect()}
    assert first == again and set(first) == {0, 1, 2}
    assert 99 not in first.values()
    picked = {}
    for seed in range(60):
        for r in PF.cluster_examples(readings, assignments, seed=seed).collect():
            picked.setdefault(r.cluster, set()).add(r.meter_id)
    for c in range(3):
        assert picked[c] == {m for m in range(1, 13) if m % 3 == c}


def test_interpret_segments_is_the_majority_of_the_label_file(spark, sf_mid):
    out = models.interpret_segments(spark, sf_mid, restarts=3)
    seg = models.K.assign(
        models.scaled_points(spark, sf_mid),
        models.K.kmeans(models.scaled_points(spark, sf_mid), 10, 3).centers,
    ).select("meter_id", "cluster")
    labels = read_label_rows(spark, sf_mid).where(F.col("label").isNotNull()).select(
        F.col("id").alias("meter_id"), "label"
    ).distinct()
    votes = {}
    for r in seg.join(labels, "meter_id").collect():
        votes.setdefault(r.cluster, []).append(r.label)
    for r in out.collect():
        v = votes.get(r.cluster)
        if not v:
            assert r.label is None and r.n_labelled == 0
        else:
            share = sum(v) / len(v)
            assert r.n_labelled == len(v) and abs(r.share_secondary - share) < 1e-12
            assert r.label == (1 if share > 0.5 else 0)
