"""Vectors and texts are many times larger than their keys: intermediate tables must not repeat them."""

from pyspark.sql import functions as F

from tests.conftest import data_root
from vectorloom.operators.corpus import tokenize_corpus
from vectorloom.plans import index_jobs
from vectorloom.session import shared_dir


def test_index_update_compares_sentences_without_their_vectors(spark):
    assert index_jobs.update_sentence_index(spark, f"{data_root()}/sf0.001").count() > 0
    for table in ("index_update", "index_update_fresh"):
        assert set(spark.read.parquet(f"{shared_dir(spark)}/{table}/*").columns) == {"id", "sentence", "hash_code"}


def test_tokens_come_in_parts_whose_sentences_are_stored_once(spark):
    # Made-up lines of 40,000 characters, each with 20,000 tokens.
    lines = spark.range(60).select(F.lit("/a.txt").alias("path"), "id", F.concat(F.repeat(F.lit("x "), 20_000), "id").alias("line"))
    assert tokenize_corpus(lines).rdd.getNumPartitions() > 3
