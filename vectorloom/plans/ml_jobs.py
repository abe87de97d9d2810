"""Clustering and classification jobs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators import classify as cl
from vectorloom.operators import clustering as km
from vectorloom.plans.inputs import sentence_index_rows
from vectorloom.session import checkpoint, run_dir
from vectorloom.sources.quarantine import quarantine
from vectorloom.sources.tables import read_table
from vectorloom.sources.word_vectors import load_feature_vectors as parse_features

# Test rows of the held-out evaluation: sample ids divisible by this number.
HOLDOUT_MODULUS = 5


def load_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the word-vector file, broken lines as zeros."""
    return parse_features(read_table(spark, data_dir, "word_vector_lines"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(load_feature_vectors(spark, data_dir).select("line_no", "vector"))


def _word_model(spark: SparkSession, points: DataFrame, location: str | None = None) -> KMeansModel:
    model = km.fit_kmeans(points)
    model.write().save(location or run_dir(spark, "kmeans_word_model"))
    return model


def kmeans_word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store 100-means over the feature rows; size and distance sums per cluster."""
    points = _points(spark, data_dir)
    model = _word_model(spark, points)
    assigned = km.with_centre_distance(km.predict(model, points), km.model_centres(model))
    return km.cluster_summary(assigned)


def given_centres(points: DataFrame, k: int = km.KMEANS_K) -> list[list[float]]:
    """``k`` centres chosen reproducibly from the non-zero feature rows (smallest line hash)."""
    rows = (points.where(F.exists("vector", lambda x: x != 0.0))
            .orderBy(F.xxhash64("line_no"), "line_no").limit(k).collect())
    return [list(r["vector"]) for r in rows]


def assign_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest given centre of every feature row, with its distance."""
    points = _points(spark, data_dir)
    return km.assign_nearest(points, given_centres(points)).select("line_no", "cluster", "distance")


def kmeans_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and squared distance sums of the feature rows to their nearest given centre."""
    points = _points(spark, data_dir)
    return km.error_sums(km.assign_nearest(points, given_centres(points)))


def kmeans_sentence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-means over the valid sentence vectors; every sentence's cluster and distance."""
    rows = checkpoint(sentence_index_rows(spark, data_dir))
    model = km.fit_kmeans(rows)
    model.write().save(run_dir(spark, "kmeans_sentence_model"))
    assigned = km.with_centre_distance(km.predict(model, rows), km.model_centres(model))
    return assigned.select("id", "sentence", "vector_text", "cluster", "distance")


def kmeans_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the word model, load it back and assign every feature row with the loaded copy."""
    points = _points(spark, data_dir)
    location = run_dir(spark, "kmeans_word_model")
    _word_model(spark, points, location)
    loaded = KMeansModel.load(location)
    return km.predict(loaded, points).select("line_no", "cluster")


def export_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted word model's centres as (cluster, component, value) rows."""
    model = _word_model(spark, _points(spark, data_dir))
    return km.centres_as_rows(spark, km.model_centres(model))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.load_flower_samples(read_table(spark, data_dir, "flower_samples"))


def load_flower_samples(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Flower samples with normalised species and a validity reason; invalid ones are also stored apart."""
    samples = checkpoint(_samples(spark, data_dir), "flower_samples")
    quarantine(samples.where("not is_valid"), "flower_samples", rejected)
    return samples


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    valid = checkpoint(_samples(spark, data_dir).where("is_valid"))
    labels = cl.index_labels(valid)
    return cl.labelled(valid, labels), labels


def index_species_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric class label per species, most frequent first."""
    valid = _samples(spark, data_dir).where("is_valid")
    return cl.index_labels(valid)


def _train_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rows, _ = _labelled(spark, data_dir)
    model = cl.fit_classifier(rows, kind)
    model.write().save(run_dir(spark, f"species_{kind}_model"))
    return cl.score(model, rows)


def species_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on the four measurements; every valid sample scored."""
    return _train_and_score(spark, data_dir, "logistic")


def species_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees of depth 5 on the four measurements; every valid sample scored."""
    return _train_and_score(spark, data_dir, "forest")


def species_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of logistic regression on held-out samples (ids divisible by 5)."""
    rows, _ = _labelled(spark, data_dir)
    test = F.pmod(F.col("sample_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = cl.fit_classifier(rows.where(~test), "logistic")
    return cl.confusion(cl.score(model, rows.where(test)))


def export_species_forest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The species forest as one row per tree node, stored as a plain table that any SQL engine can walk."""
    rows, _ = _labelled(spark, data_dir)
    path = run_dir(spark, "species_forest_model")
    cl.fit_classifier(rows, "forest").write().save(path)
    location = location or run_dir(spark, "species_forest_nodes")
    cl.forest_nodes(spark, path).write.parquet(location)
    return spark.read.parquet(location)


def export_species_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The species logistic regression as (label, term, value) rows, scorable in plain SQL."""
    rows, _ = _labelled(spark, data_dir)
    model = cl.fit_classifier(rows, "logistic")
    model.write().save(run_dir(spark, "species_logistic_model"))
    return spark.createDataFrame(cl.logistic_coefficients(model), "label double, term string, value double")
