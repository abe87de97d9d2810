"""Exact and hashed nearest-neighbour jobs over words and sentence vectors."""

from __future__ import annotations

from pyspark.ml.feature import BucketedRandomProjectionLSHModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom import DIM
from vectorloom.functions.vectors import is_zero_vector
from vectorloom.operators import lsh
from vectorloom.operators.near_cells import close_pairs, count_close_pairs, nearest_rows
from vectorloom.operators.pairs import number_rows, rank_pairs
from vectorloom.plans.index_jobs import query_vectors, search_sentences
from vectorloom.plans.inputs import lexicon, sentence_index_rows
from vectorloom.session import checkpoint, run_dir
from vectorloom.sources.tables import read_table
from vectorloom.sources.word_vectors import load_vocabulary

# Word index: 100 tables of bucket length 1000.
WORD_TABLES, WORD_BUCKET = 100, 1000.0
# Sentence neighbours: the same settings as the word index.
SENTENCE_TABLES, SENTENCE_BUCKET = 100, 1000.0
# Hashed similarity join: 3 tables of bucket length 50, pairs closer than 1.5.
JOIN_TABLES, JOIN_BUCKET, JOIN_THRESHOLD = 3, 50.0, 1.5
WORD_K = 5
SENTENCE_K = 5
DOCUMENT_K = 5
QUERY_K = 10


def _vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(number_rows(load_vocabulary(read_table(spark, data_dir, "word_vector_lines"))
                                  .select("word", "vector")))


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(number_rows(sentence_index_rows(spark, data_dir)))


def _fit_and_save(spark: SparkSession, rows: DataFrame, bucket: float, tables: int,
                  job: str) -> tuple[BucketedRandomProjectionLSHModel, str]:
    """Fit the model, save estimator settings and model under one new location."""
    location = run_dir(spark, job)
    lsh.lsh_estimator(bucket, tables).write().save(location + "/brp")
    model = lsh.fit_lsh(rows, bucket, tables)
    model.write().save(location + "/model")
    return model, location


def build_word_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every vocabulary word into 100 tables; store the model and the hashed words."""
    vocab = _vocab(spark, data_dir)
    model, location = _fit_and_save(spark, vocab, WORD_BUCKET, WORD_TABLES, "word_lsh")
    lsh.model_buckets(model, vocab, ["word"]).write.parquet(location + "/buckets")
    return spark.read.parquet(location + "/buckets")


def lsh_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the word hashing estimator and model, reload the model and hash the vocabulary."""
    vocab = _vocab(spark, data_dir)
    _, location = _fit_and_save(spark, vocab, WORD_BUCKET, WORD_TABLES, "word_lsh")
    loaded = BucketedRandomProjectionLSHModel.load(location + "/model")
    return lsh.model_buckets(loaded, vocab, ["word"])


def export_lsh_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word hashing model as (table, component, value, bucket_length) rows."""
    vocab = _vocab(spark, data_dir)
    _, location = _fit_and_save(spark, vocab, WORD_BUCKET, WORD_TABLES, "word_lsh")
    return lsh.planes_table(spark, lsh.model_planes(spark, location + "/model"), WORD_BUCKET)


def lsh_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per (table, bucket) of the word hashing model."""
    vocab = _vocab(spark, data_dir)
    model = lsh.fit_lsh(vocab, WORD_BUCKET, WORD_TABLES)
    return lsh.model_buckets(model, vocab, ["word"]).groupBy("table", "bucket") \
        .agg(F.count(F.lit(1)).alias("n"))


def _word_ranked(vocab: DataFrame, pairs: DataFrame) -> DataFrame:
    names = vocab.select(F.col("_rid"), F.col("word").alias("neighbor"))
    words = vocab.select(F.col("_rid").alias("_lid"), "word")
    ranked = rank_pairs(pairs.join(names, "_rid"), WORD_K, [F.col("neighbor")])
    return ranked.join(words, "_lid").select("word", "rank", "neighbor", "distance")


def word_neighbors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other words of every vocabulary word, ties by word."""
    vocab = _vocab(spark, data_dir)
    ranked = nearest_rows(vocab.select(F.col("_rid").alias("_lid"), "vector"),
                          vocab.select("_rid", "vector", F.col("word").alias("neighbor")), WORD_K, ["neighbor"], exclude_same=True)
    return ranked.join(vocab.select(F.col("_rid").alias("_lid"), "word"), "_lid").select("word", "rank", "neighbor", "distance")


def word_neighbors_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other words among those sharing a bucket of the word hashing model."""
    vocab = _vocab(spark, data_dir)
    model, _ = _fit_and_save(spark, vocab, WORD_BUCKET, WORD_TABLES, "word_lsh")
    pairs = lsh.candidate_knn(model, vocab, WORD_K, exclude_same=True)
    return _word_ranked(vocab, pairs)


_SENTENCE_ORDER = ["id", "sentence", "vector_text"]


def exact_sentence_self_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other index rows of every index row."""
    index = _index(spark, data_dir)
    ranked = nearest_rows(index.select(F.col("_rid").alias("_lid"), "vector"), index, SENTENCE_K, _SENTENCE_ORDER,
                          exclude_same=True)
    left = index.select(F.col("_rid").alias("_lid"), F.col("id").alias("query_id"),
                        F.col("sentence").alias("query_sentence"),
                        F.col("vector_text").alias("query_vector_text"))
    return ranked.join(left, "_lid").select("query_id", "query_sentence", "query_vector_text", "rank",
                                            "id", "sentence", "distance")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other documents of every document, by the means of their sentence vectors."""
    rows = sentence_index_rows(spark, data_dir).where(~is_zero_vector(F.col("vector")))
    sums = [F.expr(f"avg(get(vector, {i}))").alias(f"_m{i}") for i in range(DIM)]
    # Sums differ in their last bits with the order of rows; rounding keeps equal documents equal.
    mean = F.expr("array(" + ", ".join(f"round(_m{i}, 12)" for i in range(DIM)) + ")")
    docs = checkpoint(number_rows(rows.groupBy("id").agg(F.count("*").alias("n_sentences"), *sums)
                                  .select("id", "n_sentences", mean.alias("vector"))), "document_vectors")
    ranked = nearest_rows(docs.select(F.col("_rid").alias("_lid"), "vector"),
                          docs.select("_rid", "vector", F.col("id").alias("related_id")), DOCUMENT_K, ["related_id"],
                          exclude_same=True)
    return ranked.join(docs.select(F.col("_rid").alias("_lid"), "id", "n_sentences"), "_lid") \
        .select("id", "rank", "related_id", "distance", "n_sentences")


def sentence_lsh_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest index rows among those sharing a bucket (the row itself included)."""
    index = _index(spark, data_dir)
    model, _ = _fit_and_save(spark, index, SENTENCE_BUCKET, SENTENCE_TABLES, "sentence_lsh")
    ranked = lsh.nearest_candidates(model, index, SENTENCE_K, _SENTENCE_ORDER)
    left = index.select(F.col("_rid").alias("_lid"), F.col("id").alias("query_id"),
                        F.col("sentence").alias("query_sentence"))
    return ranked.join(left, "_lid").select("query_id", "query_sentence", "rank", "id", "sentence",
                                            "distance")


def _pair_rows(index: DataFrame, pairs: DataFrame) -> DataFrame:
    a = index.select(F.col("_rid").alias("_lid"), F.col("id").alias("id_a"), F.col("sentence").alias("sentence_a"))
    b = index.select("_rid", F.col("id").alias("id_b"), F.col("sentence").alias("sentence_b"))
    return pairs.join(a, "_lid").join(b, "_rid").select("id_a", "sentence_a", "id_b", "sentence_b", "distance")


def _exact_pairs(index: DataFrame) -> DataFrame:
    return close_pairs(index.select("_rid", F.col("vector").alias("_vec")), JOIN_THRESHOLD)


def _hashed_pairs(spark: SparkSession, index: DataFrame) -> DataFrame:
    model, _ = _fit_and_save(spark, index, JOIN_BUCKET, JOIN_TABLES, "sentence_join_lsh")
    return lsh.candidate_join(model, index, JOIN_THRESHOLD)


def exact_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of index rows closer than 1.5, self pairs included."""
    index = _index(spark, data_dir)
    return _pair_rows(index, _exact_pairs(index))


def lsh_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs closer than 1.5 that share a bucket in one of 3 tables of length 50."""
    index = _index(spark, data_dir)
    return _pair_rows(index, _hashed_pairs(spark, index))


def lsh_join_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the exact close pairs that the hashed join finds."""
    index = _index(spark, data_dir)
    n_exact = count_close_pairs(index.select("_rid", F.col("vector").alias("_vec")), JOIN_THRESHOLD)
    model, _ = _fit_and_save(spark, index, JOIN_BUCKET, JOIN_TABLES, "sentence_join_lsh")
    n_found = lsh.count_candidates(model, index, JOIN_THRESHOLD)
    recall = n_found / n_exact if n_exact else None
    return spark.createDataFrame([(n_exact, n_found, recall)], "n_exact bigint, n_found bigint, recall double")


def exact_sentence_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest index rows of every request by exact distance."""
    lex = lexicon(spark, data_dir)
    queries = checkpoint(query_vectors(spark, data_dir, lex))
    ranked = nearest_rows(queries.withColumnRenamed("query_id", "_lid"), _index(spark, data_dir), QUERY_K,
                          _SENTENCE_ORDER)
    return ranked.select(F.col("_lid").alias("query_id"), "rank", "id", "sentence", "distance")


def search_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, how many of the exact ten nearest the bucket walk finds."""
    exact = checkpoint(exact_sentence_knn(spark, data_dir))
    walk = checkpoint(search_sentences(spark, data_dir))
    per_q = exact.groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("n_exact"),
                                          F.max("distance").alias("_d10"))
    hits = walk.join(per_q, "query_id").where(
        F.col("distance") <= F.col("_d10") * (1 + 1e-9) + 1e-12).groupBy("query_id") \
        .agg(F.count(F.lit(1)).cast("int").alias("n_hits"))
    out = per_q.join(hits, "query_id", "left").withColumn("n_hits", F.coalesce("n_hits", F.lit(0)))
    return out.select("query_id", "n_exact", "n_hits", (F.col("n_hits") / F.col("n_exact")).alias("recall"))
