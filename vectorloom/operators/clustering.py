"""k-means over vector rows: fitting with MLlib, assignment and error sums.

Centres are at most ``k`` rows, so they travel as one array literal (assignment
to given centres) or as a ``k``-row broadcast table (distance to a fitted
model's own centre); points never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom import DIM
from vectorloom.functions.vectors import distance

KMEANS_K = 100
KMEANS_MAX_ITER = 200
KMEANS_SEED = 42


def fit_kmeans(points: DataFrame, k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER,
               seed: int = KMEANS_SEED) -> KMeansModel:
    """Fit k-means with random initial centres drawn from the points with ``seed``."""
    features = points.select(array_to_vector("vector").alias("features"))
    km = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, featuresCol="features",
                predictionCol="cluster", distanceMeasure="euclidean")
    return km.fit(features)


def centres_table(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(cluster, centre) rows, cluster numbered from 0."""
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                 "cluster int, centre array<double>")


def model_centres(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def predict(model: KMeansModel, points: DataFrame) -> DataFrame:
    """``points`` plus the model's ``cluster`` for each row."""
    out = model.transform(points.withColumn("features", array_to_vector("vector")))
    return out.drop("features").withColumn("cluster", F.col("cluster").cast("int"))


def with_centre_distance(assigned: DataFrame, centres: Sequence[Sequence[float]],
                         dim: int = DIM) -> DataFrame:
    """Add ``distance``, the Euclidean distance of each row to its cluster's centre."""
    table = centres_table(assigned.sparkSession, centres)
    return (assigned.join(F.broadcast(table), "cluster")
            .withColumn("distance", distance("vector", "centre", dim)).drop("centre"))


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, lowest number on a tie), ``distance`` and ``sq_distance``."""
    lit = F.lit([[float(x) for x in c] for c in centres])
    dists = F.transform(lit, lambda c, j: F.struct(
        F.aggregate(F.zip_with(F.col("vector"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                    lambda s, x: s + x).alias("d2"),
        j.alias("j")))
    best = F.array_min(dists)
    return (points.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.j").cast("int"))
            .withColumn("sq_distance", F.col("_best.d2"))
            .withColumn("distance", F.sqrt("sq_distance")).drop("_best"))


def error_sums(assigned: DataFrame) -> DataFrame:
    """One row: sum of distances (not squared) and sum of squared distances."""
    return assigned.agg(F.sum("distance").alias("sum_distance"),
                        F.sum("sq_distance").alias("sum_squared_distance"))


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """(cluster, size, sum_distance, sum_squared_distance) per non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("sum_distance"),
        F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distance"))


def centres_as_rows(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(cluster, component, value): the centres as a plain table."""
    return (centres_table(spark, centres)
            .select("cluster", F.posexplode("centre").alias("component", "value"))
            .withColumn("component", F.col("component").cast("int")))
