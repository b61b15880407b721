"""Vector jobs: car clustering with k-means and the sample classifier forest.

Functions take ``(spark, tables_folder)``; ``*_job`` functions also write the
model outputs and the text export lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import ml
from sparktally.session import checkpointed
from sparktally.sources import tables, text_files
from sparktally.sources import vectors as vector_source

KMEANS_K = 4
KMEANS_ITERATIONS = 100
KMEANS_SEED = 0
#: Models fitted side by side: one fit's short rounds leave most of a cluster idle.
FITS_AT_ONCE = 8
FOREST_TREES = 3
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 12345


def car_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Named feature vectors of every valid car line."""
    return vector_source.named_vectors(tables.car_lines(spark, folder))


def malformed_car_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Car lines that are not a non-empty name and six numbers."""
    return vector_source.malformed_named_vectors(tables.car_lines(spark, folder))


def _fit_cars(spark: SparkSession, folder: str) -> tuple[DataFrame, ml.KMeansFit]:
    points = car_vectors(spark, folder)
    return points, ml.fit_kmeans(points, KMEANS_K, KMEANS_ITERATIONS, KMEANS_SEED)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each car with the id of its nearest fitted centroid."""
    points, fit = _fit_cars(spark, folder)
    return ml.assign(points, fit.centroids).select("line_id", "name", "cluster")


def kmeans_car_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Size and sorted member names of every non-empty car cluster."""
    points, fit = _fit_cars(spark, folder)
    return ml.cluster_members(ml.assign(points, fit.centroids))


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids of the non-empty clusters in long form."""
    points, fit = _fit_cars(spark, folder)
    assigned = ml.assign(points, fit.centroids)
    return ml.centroid_table(spark, fit.centroids, assigned)


def kmeans_cost(
    spark: SparkSession, folder: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6), seeds: tuple[int, ...] = (0, 1, 2)
) -> DataFrame:
    """``k, seed, cost, total``: how tight the car clusters of each k and seed are.

    ``cost`` sums the squared distances to the nearest centroid, ``total``
    those to the mean of all cars. Without valid cars there are no rows.
    """
    points = checkpointed(car_vectors(spark, folder))
    rows = []
    if not points.isEmpty():
        pairs = [(k, seed) for k in ks for seed in seeds]
        fit = inheritable_thread_target(spark)(lambda pair: ml.fit_kmeans(points, pair[0], KMEANS_ITERATIONS, pair[1]))
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            costs, total = ml.kmeans_costs(points, list(pool.map(fit, pairs)))
        rows = [(k, seed, cost, total) for (k, seed), cost in zip(pairs, costs, strict=True)]
    return spark.createDataFrame(rows, "k int, seed bigint, cost double, total double")


def cluster_lines(clusters: DataFrame) -> DataFrame:
    """``(cluster,[name, name, ...])`` per cluster."""
    return clusters.select(
        F.format_string("(%d,[%s])", F.col("cluster"), F.array_join("members", ", ")).alias("line")
    )


def cluster_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_lines(kmeans_car_clusters(spark, folder))


def kmeans_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``out/centroids`` (Parquet) and ``out/clusters`` (text lines)."""
    points, fit = _fit_cars(spark, folder)
    assigned = ml.assign(points, fit.centroids)
    clusters = ml.cluster_members(assigned)
    wide = ml.centroid_table(spark, fit.centroids, assigned).groupBy("cluster").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("dim", "value"))), lambda s: s["value"]).alias("features")
    )
    wide.write.mode(mode).parquet(f"{out}/centroids")
    text_files.write_lines(cluster_lines(clusters), "line", f"{out}/clusters", mode)
    return clusters


def sample_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training and unlabelled test vectors of every valid sample line."""
    return vector_source.labeled_vectors(tables.sample_lines(spark, folder))


def malformed_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sample lines without eight numbers and a last field (a 0 or 1 label on training lines)."""
    return vector_source.malformed_labeled_vectors(tables.sample_lines(spark, folder))


def _fit_forest(spark: SparkSession, folder: str) -> tuple[DataFrame, ml.ForestFit]:
    samples = sample_vectors(spark, folder)
    train = samples.where(F.col("split") == "train")
    return samples, ml.fit_forest(train, FOREST_TREES, FOREST_DEPTH, FOREST_BINS, FOREST_SEED)


def forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-vote prediction for every valid test line."""
    samples, fit = _fit_forest(spark, folder)
    test = samples.where(F.col("split") == "test")
    return ml.predict_majority(fit, test).select("line_id", "prediction")


def forest_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Depth and node count of each tree of the fitted forest."""
    return ml.forest_summary(spark, _fit_forest(spark, folder)[1])


def forest_test_accuracy(spark: SparkSession, folder: str, held_out_every: int = 5) -> DataFrame:
    """``vote, lines, correct, accuracy`` on labelled lines that the forest was not trained on.

    Lines whose id ``held_out_every`` divides are held out. ``hard`` is the
    majority of the trees, ``soft`` the larger average class share.
    """
    labelled = sample_vectors(spark, folder).where(F.col("split") == "train")
    held_out = F.col("line_id") % held_out_every == 0
    test = labelled.where(held_out)
    fit = ml.fit_forest(labelled.where(~held_out), FOREST_TREES, FOREST_DEPTH, FOREST_BINS, FOREST_SEED)
    voted = ml.predict_soft(fit, ml.predict_majority(fit, test, "hard"), "soft")
    sums = [
        voted.agg(
            F.lit(vote).alias("vote"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col(vote) == F.col("label")).alias("correct")
        )
        for vote in ("hard", "soft")
    ]
    return sums[0].unionByName(sums[1]).withColumn("accuracy", F.try_divide("correct", "lines"))


def prediction_lines(predicted: DataFrame) -> DataFrame:
    """``(prediction,[f1,...,fn])`` with numbers in Java's shortest decimal form."""
    feats = F.array_join(F.transform("features", lambda x: x.cast("string")), ",")
    return predicted.select(
        F.concat(F.lit("("), F.col("prediction").cast("string"), F.lit(",["), feats, F.lit("])")).alias("line")
    )


def prediction_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    samples, fit = _fit_forest(spark, folder)
    test = samples.where(F.col("split") == "test")
    return prediction_lines(ml.predict_majority(fit, test))


def forest_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Train, predict every test line and write the prediction lines to ``out``."""
    samples, fit = _fit_forest(spark, folder)
    predicted = ml.predict_majority(fit, samples.where(F.col("split") == "test"))
    text_files.write_lines(prediction_lines(predicted), "line", out, mode)
    return predicted.select("line_id", "prediction")


_SQL_CARS = r"""
cf AS (SELECT line_id, string_split(line, ',') AS f FROM car_lines WHERE line IS NOT NULL),
cars AS (
  SELECT line_id, f[1] AS name,
         list_transform(f[2:], lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS features
  FROM cf
  WHERE len(f) = 7 AND f[1] <> ''
    AND len(list_filter(f[2:], lambda x: NOT regexp_full_match(trim(x),
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0)
"""

_SQL_SAMPLES = r"""
sf AS (SELECT line_id, split, string_split(line, ',') AS f FROM sample_lines WHERE line IS NOT NULL),
samples AS (
  SELECT line_id, split,
         list_transform(f[1:8], lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS features,
         CASE WHEN split = 'train' THEN TRY_CAST(trim(f[9]) AS DOUBLE) END AS label
  FROM sf
  WHERE len(f) = 9
    AND len(list_filter(f[1:8], lambda x: NOT regexp_full_match(trim(x),
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
    AND (split <> 'train' OR trim(f[9]) IN ('0', '1')))
"""

CAR_VECTORS_SQL = "WITH" + _SQL_CARS + "SELECT line_id, name, features FROM cars"
SAMPLE_VECTORS_SQL = "WITH" + _SQL_SAMPLES + "SELECT line_id, split, features, label FROM samples"
MALFORMED_CAR_LINES_SQL = (
    "WITH" + _SQL_CARS + "SELECT line_id, line FROM car_lines WHERE line_id NOT IN (SELECT line_id FROM cars)"
)
MALFORMED_SAMPLE_LINES_SQL = (
    "WITH" + _SQL_SAMPLES
    + "SELECT line_id, split, line FROM sample_lines WHERE line_id NOT IN (SELECT line_id FROM samples)"
)
