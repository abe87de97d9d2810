"""Declared schemas of the raw input tables and a typed reader.

Every table is read with its schema stated here, never inferred, so an id such as
'007' stays text and a bad file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]),
    "past_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]),
    "delivered_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]),
    "word_vector_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "stopword_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sentence_vector_rows": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("vector", T.StringType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]),
    "flower_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
    ]),
    "upload_requests": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "store_listing": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A table stored as one large row group is read by a single task; every per-row
    step after it (parsing, tokenising) would then run on one core. Large inputs
    have far more splits than cores and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    A scan that yields fewer splits than the cluster has cores is spread over
    all cores before any per-row work.
    """
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)))


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Row count of a raw table; Parquet answers it from file footers."""
    return spark.read.parquet(table_path(data_dir, name)).count()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV file read with a declared schema (RFC 4180 quoting, nothing trimmed)."""
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))
