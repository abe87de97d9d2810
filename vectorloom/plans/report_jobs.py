"""Operational reports over the index and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.functions.vectors import is_zero_vector
from vectorloom.operators import bucket_index as bi
from vectorloom.plans.index_jobs import hashed_index_rows
from vectorloom.session import checkpoint
from vectorloom.sources.tables import read_table

TOP_REQUESTS = 10


def index_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing how evenly the pivot index spreads its rows over buckets.

    n_rows, n_buckets, the largest bucket and its share of rows, the median and
    90th-percentile bucket sizes, the all-zero rows (they all share bucket 0) and
    the codes between the smallest and largest bucket that hold no row. A large
    share or many empty codes suggest another bucket width.
    """
    _, hashed = hashed_index_rows(spark, data_dir)
    directory = checkpoint(bi.bucket_directory(hashed))
    zeros = hashed.agg(F.count(F.when(is_zero_vector(F.col("vector")), 1)).alias("zero_rows"))
    stats = directory.agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_buckets"), F.max("n").alias("largest_bucket"),
        F.percentile("n", 0.5).alias("median_bucket"), F.percentile("n", 0.9).alias("p90_bucket"),
        (F.max("hash_code") - F.min("hash_code") + 1 - F.count(F.lit(1))).alias("empty_codes"))
    z = zeros.first()["zero_rows"]
    return stats.select("n_rows", "n_buckets", "largest_bucket",
                      (F.col("largest_bucket") / F.col("n_rows")).alias("largest_share"),
                      "median_bucket", "p90_bucket", F.lit(z).cast("bigint").alias("zero_rows"), "empty_codes")


def popular_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten most requested sentences after case and white-space folding.

    Folding lower-cases the sentence, turns every run of ASCII white space into one
    space and drops spaces at both ends; the day is the request time's date.

    (day, rank, sentence_key, n_requests, n_variants): n_requests counts distinct
    query ids, n_variants the distinct raw sentences folded into the key. Ties go
    to the smaller key. The per-day top ten is a window with a row limit, which
    Spark also applies per partition before the shuffle.
    """
    reqs = read_table(spark, data_dir, "search_requests").where(F.col("sentence").isNotNull()) \
        .dropDuplicates(["query_id"])
    key = F.trim(F.regexp_replace(F.lower("sentence"), r"[ \t\n\x0B\f\r]+", " "))
    per_key = (reqs.select(F.to_date("asked_at").alias("day"), key.alias("sentence_key"), "sentence")
               .groupBy("day", "sentence_key")
               .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("sentence").alias("n_variants")))
    w = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("sentence_key"))
    return (per_key.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_REQUESTS)
            .select("day", "rank", "sentence_key", "n_requests", "n_variants"))
