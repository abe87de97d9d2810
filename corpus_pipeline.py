"""Turn a folder of raw documents into packed token sequences for training.

Stages, in order: drop poor documents, keep one of each group of near copies, drop
documents that quote benchmarks, mask secrets, pack what is left. Each stage is stored
before the next one reads it.

Every stage keeps all columns of its input, whatever their names. Null and empty texts are
no fault: they are scored by their other columns, count as copies of each other, and hold
no benchmark passage and no secret. Whole rows that repeat are copies like others. An empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import decontaminate, packing, quality, secret_scan, simhash
from vectorloom.llm.words import words
from vectorloom.session import checkpoint, maybe_broadcast

# Words in a row that a document must share with a benchmark item.
SHARED_WORDS = 10


def _free(docs: DataFrame, name: str) -> str:
    """A name for one more column that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good; keep all if there are no labels to learn from."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    to = _free(docs, "quality_score")
    scored = quality.with_quality(docs, model, to=to)
    return scored.where(f"{to}.both is null or {to}.both >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    groups = checkpoint(simhash.near_duplicates(docs), "near-duplicates")
    # Documents without an id share the null component only if their fingerprints do.
    name = F.coalesce(F.col("component"), F.xxhash64(F.lit("no id"), "fingerprint"))
    kept = checkpoint(groups.groupBy(name.alias("name")).agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("best"))
                      .select("best.row_key"), "kept-copies")
    key = _free(docs, "row_key")
    result = docs.withColumn(key, _row_key()).join(
        maybe_broadcast(kept.withColumnRenamed("row_key", key), kept.count(), 64, 64 << 20), key, "left_semi")
    repeated = groups.join(kept, "row_key").groupBy("row_key").count().where("count > 1")
    if not repeated.isEmpty():  # whole rows that occur twice have the same key
        result = result.dropDuplicates([key])
    return result.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item. Shorter items drop nothing."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(words(F.col("text"))) >= SHARED_WORDS)
    found = decontaminate.contamination(docs, items, window=SHARED_WORDS)
    key = _free(docs, "row_key")
    hit = checkpoint(found.where("n_hit > 0").select(F.col("row_key").alias(key)).distinct(), "contaminated")
    return docs.withColumn(key, _row_key()).join(maybe_broadcast(hit, hit.count(), 64, 64 << 20), key, "left_anti") \
        .select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret, and correct the length of changed texts."""
    to = _free(docs, "secrets")
    found = secret_scan.with_secrets(docs, os.environ["TOKENIZER_DIR"], to=to)
    masked = found.withColumn("text", secret_scan.redacted("text", to))
    changed = F.when(F.size(to) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
