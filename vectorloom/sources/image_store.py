"""The image store: an append-only table of upload outcomes and stored bytes.

Each ingest appends one batch of rows (upload_id, status, stored_path, length,
content). Uploads already recorded are skipped, and a stored path, once
written, is never written again, so reruns and replays add nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("stored_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("basename", T.StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_store(spark: SparkSession, location: str) -> DataFrame:
    """All recorded outcomes; an empty table before the first ingest."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(location)


def ingest(uploads: DataFrame, listing: DataFrame, location: str,
           place: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Record the outcome of every new upload and store the accepted bytes.

    ``place(new_uploads, taken_paths)`` decides outcomes; taken paths are the
    listing's plus every path stored earlier.
    """
    spark = uploads.sparkSession
    store = read_store(spark, location)
    new = uploads.join(store.select("upload_id"), "upload_id", "left_anti")
    taken = listing.select("path").unionByName(
        store.where(F.col("stored_path").isNotNull()).select(F.col("stored_path").alias("path")))
    out = place(new, taken)
    if "basename" not in out.columns:
        out = out.withColumn("basename", F.lit(None).cast("string"))
    out.select(*[f.name for f in STORE_SCHEMA.fields]).write.mode("append").parquet(location)
