"""Species classification: label cleaning, label indexing, MLlib classifiers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# The three species a sample may carry.
SPECIES = ["alba", "borealis", "caerulea"]
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_SEED = 42
LOGISTIC_MAX_ITER = 10


def load_flower_samples(raw: DataFrame) -> DataFrame:
    """One row per sample with a normalised species, a validity flag and a reason.

    Species loses surrounding white space and is lower-cased. The reason is the
    first of missing_measure, non_positive, no_label, unknown_species.
    """
    species = F.lower(F.regexp_replace("species", r"(?U)^\s+|\s+$", ""))
    df = raw.dropDuplicates(["sample_id"]).withColumn("species", species)
    missing = F.lit(False)
    non_pos = F.lit(False)
    for c in FEATURES:
        missing = missing | F.col(c).isNull()
        non_pos = non_pos | (F.col(c) <= 0)
    reason = (F.when(missing, "missing_measure").when(non_pos, "non_positive")
              .when(F.col("species").isNull(), "no_label")
              .when(~F.col("species").isin(SPECIES), "unknown_species"))
    return df.select("sample_id", *FEATURES, "species", reason.isNull().alias("is_valid"),
                     reason.alias("reason"))


def index_labels(valid: DataFrame) -> DataFrame:
    """(species, n, label): 0.0 for the most frequent species, ties alphabetical.

    The ranking window sees one row per distinct label.
    """
    counts = valid.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("species"))
    return counts.select("species", "n", (F.row_number().over(w) - 1).cast("double").alias("label"))


def labelled(valid: DataFrame, labels: DataFrame) -> DataFrame:
    return valid.join(F.broadcast(labels.select("species", "label")), "species")


def _estimator(kind: str):
    if kind == "logistic":
        return LogisticRegression(maxIter=LOGISTIC_MAX_ITER, regParam=0.0, elasticNetParam=0.0,
                                  family="multinomial", featuresCol="features", labelCol="label")
    if kind == "forest":
        return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=FOREST_SEED,
                                      featuresCol="features", labelCol="label")
    raise ValueError(kind)


def fit_classifier(train: DataFrame, kind: str) -> PipelineModel:
    """Fit assembler + classifier (``logistic`` or ``forest``) on labelled rows."""
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), _estimator(kind)])
    return pipe.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(sample_id, label, prediction, probability array) for every row."""
    out = model.transform(rows)
    return out.select("sample_id", "label", "prediction",
                      vector_to_array("probability").alias("probability"))


def confusion(scored: DataFrame) -> DataFrame:
    """(label, prediction, n) for every pair that occurs."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def logistic_coefficients(model: PipelineModel) -> list[tuple[float, str, float]]:
    """(label, term, value) rows of a fitted logistic regression: one per feature and an intercept.

    With these rows any SQL engine scores a sample: per label, the intercept plus
    the sum of value * feature, then the largest score (or a softmax) wins.
    """
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = list(lr.interceptVector.toArray())
    rows = []
    for label, coefs in enumerate(matrix):
        rows.append((float(label), "intercept", float(intercepts[label])))
        rows.extend((float(label), name, float(v)) for name, v in zip(FEATURES, coefs))
    return rows


def forest_nodes(spark, model_path: str) -> DataFrame:
    """Tree nodes of a saved forest pipeline as a plain table any SQL engine can walk.

    (tree, node, feature, threshold, left_node, right_node, shares): a sample goes left
    when its feature is at most the threshold. On a leaf these four are null. ``shares``
    are the class shares at the node in label order; the mean over the leaves that a
    sample reaches is its probability.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(model_path.rstrip("/") + "/stages/*RandomForest*/data")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no forest stage under {model_path}")
    raw = spark.read.parquet(found[0].getPath().toString())
    n = raw["nodeData"]
    inner = n["leftChild"] >= 0
    names = F.array(*[F.lit(name) for name in FEATURES])
    total = F.aggregate(n["impurityStats"], F.lit(0.0), lambda a, x: a + x)
    return raw.select(
        F.col("treeID").cast("int").alias("tree"), n["id"].cast("int").alias("node"),
        F.when(inner, F.get(names, n["split"]["featureIndex"])).alias("feature"),
        F.when(inner, F.get(n["split"]["leftCategoriesOrThreshold"], F.lit(0))).cast("double").alias("threshold"),
        F.when(inner, n["leftChild"]).cast("int").alias("left_node"),
        F.when(inner, n["rightChild"]).cast("int").alias("right_node"),
        F.transform(n["impurityStats"], lambda x: x / total).alias("shares"))
