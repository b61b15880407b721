"""k-means and random-forest pipelines on Spark ML.

Fitting uses ``pyspark.ml``. Its random start and bagging depend on how the
rows are partitioned, so training data is first hash-partitioned by a key and
sorted within partitions: the same data then always gives the same model.
Applying a model stays JVM-side: nearest-centroid assignment is a column
expression over the (k-sized) centroid list, and the forest's majority vote
adds one prediction column per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vector(features: str = "features", width: int | None = None) -> Column:
    """ML vector of an ``array<double>`` column.

    Readers drop rows with missing numbers, but the optimizer may evaluate
    this expression beside that filter (for instance when a caller filters
    on a prediction). Elements are therefore made non-nullable, and with a
    known ``width`` a NULL array becomes NaNs, so such rows cannot fail.
    """
    values = F.col(features)
    if width is not None:
        values = F.coalesce(values, F.array_repeat(F.lit(float("nan")), width))
    return array_to_vector(F.transform(values, lambda x: F.coalesce(x, F.lit(float("nan")))))


#: Tasks that training rows are spread over. The random start and the trees'
#: samples depend on it, so it is a parameter of the fit, not of the session.
TRAINING_PARTITIONS = 32


def _stable_order(df: DataFrame, key: str, partitions: int) -> DataFrame:
    return df.repartition(partitions, key).sortWithinPartitions(key)


@dataclass
class KMeansFit:
    centroids: list[list[float]]
    iterations: int


def fit_kmeans(
    points: DataFrame,
    k: int = 4,
    max_iter: int = 100,
    seed: int = 0,
    key: str = "line_id",
    partitions: int = TRAINING_PARTITIONS,
) -> KMeansFit:
    """Fit k-means with a random start; iterate until no centroid moves.

    Clusters are numbered by their sorted centroids.
    """
    train = _stable_order(points, key, partitions).select(as_vector().alias("features"))
    model = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, tol=0.0).fit(train)
    centers = sorted([float(x) for x in c] for c in model.clusterCenters())
    return KMeansFit(centers, model.summary.numIter)


def nearest_centroid(features: Column, centroids: list[list[float]]) -> Column:
    """Index of the centroid nearest ``features`` by squared Euclidean distance.

    Ties go to the lower index: the minimum of (distance, index) structs.
    """
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])

    def sq_dist(c: Column) -> Column:
        diffs = F.zip_with(c, features, lambda a, b: (a - b) * (a - b))
        return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)

    scored = F.transform(centers, lambda c, i: F.struct(sq_dist(c).alias("d"), i.alias("i")))
    return F.array_min(scored)["i"].cast("int")


def kmeans_costs(points: DataFrame, fits: list[KMeansFit]) -> tuple[list[float], float] | None:
    """Squared distances to the nearest centroid, summed for each fit, and to the mean of all points.

    All sums come from one pass over the points; without points there are none.
    """
    width = len(fits[0].centroids[0])
    mean = points.agg(*[F.avg(F.col("features")[d]) for d in range(width)]).first()
    if mean[0] is None:
        return None

    def nearest(centroids) -> Column:
        return F.least(*[_squared(c) for c in centroids]) if len(centroids) > 1 else _squared(centroids[0])

    def _squared(center) -> Column:
        return sum((F.pow(F.col("features")[d] - float(x), F.lit(2.0)) for d, x in enumerate(center)), F.lit(0.0))

    *costs, total = points.agg(*[F.sum(nearest(f.centroids)) for f in fits], F.sum(_squared(mean))).first()
    return costs, total


def assign(points: DataFrame, centroids: list[list[float]], out: str = "cluster") -> DataFrame:
    return points.withColumn(out, nearest_centroid(F.col("features"), centroids))


def cluster_members(assigned: DataFrame) -> DataFrame:
    """``cluster, size, members`` (names sorted, repeats kept) per non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"),
        F.sort_array(F.collect_list("name")).alias("members"),
    )


def centroid_table(spark, centroids: list[list[float]], clusters: DataFrame | None = None) -> DataFrame:
    """Centroids in long form ``cluster, dim, value``, optionally only listed clusters."""
    rows = [(i, d, float(v)) for i, c in enumerate(centroids) for d, v in enumerate(c)]
    table = spark.createDataFrame(rows, "cluster int, dim int, value double")
    if clusters is not None:
        table = table.join(clusters.select("cluster").distinct(), "cluster", "left_semi")
    return table


@dataclass
class ForestFit:
    model: RandomForestClassificationModel


def fit_forest(
    train: DataFrame,
    trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 12345,
    key: str = "line_id",
    partitions: int = TRAINING_PARTITIONS,
) -> ForestFit:
    """Binary forest: gini impurity, automatic feature subsets, no categorical features."""
    data = _stable_order(train, key, partitions).select(as_vector().alias("features"), "label")
    forest = RandomForestClassifier(
        numTrees=trees,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return ForestFit(forest.fit(data))


def forest_summary(spark, fit: ForestFit) -> DataFrame:
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(fit.model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def predict_majority(fit: ForestFit, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Each tree votes; the majority label wins, ties to the lower label."""
    scored = df.withColumn("_vec", as_vector("features", fit.model.numFeatures))
    votes = []
    for i, tree in enumerate(fit.model.trees):
        tree = tree.copy()
        tree.setFeaturesCol("_vec").setPredictionCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setProbabilityCol(f"_q{i}")
        scored = tree.transform(scored).drop(f"_r{i}", f"_q{i}")
        votes.append(F.col(f"_p{i}"))
    n = len(votes)
    ones = sum(votes[1:], votes[0])
    prediction = F.when(ones * 2 > n, F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.withColumn(out, prediction).drop("_vec", *[f"_p{i}" for i in range(n)])


def predict_soft(fit: ForestFit, df: DataFrame, out: str = "prediction") -> DataFrame:
    """The label with the larger class share, averaged over the leaves reached; ties to the lower label."""
    model = fit.model.copy().setFeaturesCol("_vec").setPredictionCol(out).setRawPredictionCol("").setProbabilityCol("")
    return model.transform(df.withColumn("_vec", as_vector("features", fit.model.numFeatures))).drop("_vec")
