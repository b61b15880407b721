"""Property checks for the model jobs, whose exact output has no SQL statement."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from sparktally.operators import ml
from sparktally.plans import vectors


def test_kmeans_clusters_cover_points_and_are_stable(spark, sf01):
    points = vectors.car_vectors(spark, sf01)
    clusters = vectors.kmeans_car_clusters(spark, sf01).collect()
    again = vectors.kmeans_car_clusters(spark, sf01).collect()
    assert sorted(map(tuple, clusters)) == sorted(map(tuple, again))
    assert sum(r.size for r in clusters) == points.count()
    names = sorted(n for r in clusters for n in r.members)
    assert names == sorted(r.name for r in points.collect())
    assert all(r.members == sorted(r.members) and r.size == len(r.members) for r in clusters)
    assert {r.cluster for r in clusters} <= {0, 1, 2, 3}


def test_kmeans_points_are_nearest_their_cluster_mean(spark, sf01):
    assigned = vectors.kmeans_assign(spark, sf01).join(vectors.car_vectors(spark, sf01), ["line_id", "name"])
    dims = 6
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.get("features", d)).alias(f"m{d}") for d in range(dims)]
    ).orderBy("cluster").collect()
    ids = [r.cluster for r in means]
    centers = [[r[f"m{d}"] for d in range(dims)] for r in means]
    check = assigned.select("cluster", ml.nearest_centroid(F.col("features"), centers).alias("nearest"))
    mismatched = check.where(F.col("cluster") != F.element_at(F.array(*[F.lit(i) for i in ids]), F.col("nearest") + 1))
    assert mismatched.count() == 0
    fitted = {(r.cluster, r.dim): r.value for r in vectors.kmeans_centroids(spark, sf01).collect()}
    for cluster, center in zip(ids, centers):
        for d in range(dims):
            assert math.isclose(fitted[(cluster, d)], center[d], rel_tol=1e-6, abs_tol=1e-9)


def test_kmeans_centroids_shape(spark, sf01):
    rows = vectors.kmeans_centroids(spark, sf01).collect()
    clusters = {r.cluster for r in rows}
    assert 1 <= len(clusters) <= 4
    assert all(sum(1 for r in rows if r.cluster == c) == 6 for c in clusters)


def test_cluster_lines_parse_back(spark, sf01):
    clusters = {r.cluster: list(r.members) for r in vectors.kmeans_car_clusters(spark, sf01).collect()}
    lines = [r.line for r in vectors.cluster_output_lines(spark, sf01).collect()]
    parsed = {}
    for line in lines:
        m = re.fullmatch(r"\((\d+),\[(.*)\]\)", line)
        parsed[int(m.group(1))] = m.group(2).split(", ")
    assert parsed == clusters


def test_forest_predicts_every_test_line_and_fits_training(spark, sf01):
    samples = vectors.sample_vectors(spark, sf01)
    test_ids = sorted(r.line_id for r in samples.where("split = 'test'").collect())
    preds = vectors.forest_predictions(spark, sf01).collect()
    assert sorted(r.line_id for r in preds) == test_ids
    assert {r.prediction for r in preds} <= {0.0, 1.0}
    _, fit = vectors._fit_forest(spark, sf01)
    train = samples.where("split = 'train'")
    scored = ml.predict_majority(fit, train)
    agree = scored.where(F.col("prediction") == F.col("label")).count() / train.count()
    assert agree >= 0.85


def test_forest_summary(spark, sf01):
    rows = vectors.forest_model_summary(spark, sf01).orderBy("tree").collect()
    assert [r.tree for r in rows] == [0, 1, 2]
    assert all(0 <= r.depth <= 5 and 1 <= r.nodes <= 63 and r.nodes % 2 == 1 for r in rows)


def test_prediction_lines_read_back_exactly(spark, sf01):
    lines = [r.line for r in vectors.prediction_output_lines(spark, sf01).collect()]
    feats = {tuple(r.features) for r in vectors.sample_vectors(spark, sf01).where("split = 'test'").collect()}
    assert len(lines) == vectors.sample_vectors(spark, sf01).where("split = 'test'").count()
    for line in lines:
        m = re.fullmatch(r"\(([01]\.0),\[(.*)\]\)", line)
        assert m, line
        values = tuple(float(x) for x in m.group(2).split(","))
        assert values in feats
        assert all("." in x or "E" in x for x in m.group(2).split(","))


def test_forest_generalises_to_held_out_lines(spark, sf01):
    labelled = vectors.sample_vectors(spark, sf01).where("split = 'train'")
    held = F.pmod(F.xxhash64("line_id"), F.lit(5)) == 0
    fit = ml.fit_forest(
        labelled.where(~held), vectors.FOREST_TREES, vectors.FOREST_DEPTH, vectors.FOREST_BINS, vectors.FOREST_SEED
    )
    scored = ml.predict_majority(fit, labelled.where(held))
    total = scored.count()
    right = scored.where(F.col("prediction") == F.col("label")).count()
    assert total > 0 and right / total >= 0.8


def test_majority_vote_matches_the_trees(spark, sf01):
    _, fit = vectors._fit_forest(spark, sf01)
    test = vectors.sample_vectors(spark, sf01).where("split = 'test'")
    voted = {r.line_id: r.prediction for r in ml.predict_majority(fit, test).collect()}
    scored = test.withColumn("v", ml.as_vector("features", fit.model.numFeatures))
    votes: dict[int, list[float]] = {}
    for tree in fit.model.trees:
        tree = tree.copy().setFeaturesCol("v").setPredictionCol("p").setRawPredictionCol("r").setProbabilityCol("q")
        for r in tree.transform(scored).select("line_id", "p").collect():
            votes.setdefault(r.line_id, []).append(r.p)
    expected = {k: 1.0 if sum(v) * 2 > len(v) else 0.0 for k, v in votes.items()}
    assert voted == expected
