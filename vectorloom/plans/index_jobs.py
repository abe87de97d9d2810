"""Sentence-vector, bucket-index and search jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom import DIM
from vectorloom.functions.text import doc_id
from vectorloom.functions.vectors import format_vector, to_sparse
from vectorloom.operators import bucket_index as bi
from vectorloom.operators import vocabulary as vocab_ops
from vectorloom.operators.corpus import distinct_sentences
from vectorloom.operators.embed import embed_sentences
from vectorloom.plans.inputs import Lexicon, lexicon, requests, sentence_index_rows
from vectorloom.session import checkpoint, run_dir
from vectorloom.sources import index_store, versioned
from vectorloom.sources.quarantine import quarantine
from vectorloom.sources.sentence_vectors import dedupe_sentence_vectors as dedupe_rows
from vectorloom.sources.sentence_vectors import distinct_valid
from vectorloom.sources.sentence_vectors import load_sentence_vectors as parse_rows
from vectorloom.sources.tables import read_table

R = bi.R_DEFAULT
K = bi.K_DEFAULT
# Buckets that a search looks up by name; more are joined with the whole index.
_LOOKED_UP = 100_000


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_vector_rows")


def _store_invalid(parsed: DataFrame, job: str, location: str | None) -> None:
    """Rows without a usable vector, as they came, with the reason."""
    bad = parsed.where("not is_valid").select(
        "id", "sentence", F.col("vector_text").alias("vector"),
        F.when(F.col("vector_text").isNull(), "no_vector").otherwise("invalid_vector").alias("reason"))
    quarantine(bad, job, location)


def load_sentence_vectors(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Every sentence-vector row with its parsed vector and a validity flag; invalid rows are also stored apart."""
    parsed = parse_rows(_rows(spark, data_dir))
    _store_invalid(parsed, "sentence_vectors", rejected)
    return parsed


def format_vectors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vectors written again as JSON text and as two-space CSV text."""
    valid = parse_rows(_rows(spark, data_dir)).where("is_valid")
    return valid.select("id", "sentence", format_vector(F.col("vector"), ", ").alias("json_text"),
                        format_vector(F.col("vector"), "  ").alias("csv_text"))


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vectors in sparse form."""
    valid = parse_rows(_rows(spark, data_dir)).where("is_valid")
    return valid.select("id", "sentence", to_sparse(F.col("vector")).alias("sparse"))


def dedupe_sentence_vectors(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One row per (id, sentence) with repeat and conflict counts, published as the repaired table."""
    location = location or run_dir(spark, "sentence_vectors_repaired")
    report = checkpoint(dedupe_rows(_rows(spark, data_dir)), "sentence_vector_repeats")
    versioned.publish_parquet(report.select("id", "sentence", F.col("vector_text").alias("vector")), location)
    return report


def sample_pivot(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The pivot row of the bucket index, with r and dim."""
    p = bi.choose_pivot(sentence_index_rows(spark, data_dir), seed)
    schema = "pivot_id string, pivot_sentence string, pivot array<double>, r double, dim int"
    return spark.createDataFrame([(p["pivot_id"], p["pivot_sentence"], p["pivot"], R, DIM)], schema)


def hashed_index_rows(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame]:
    """(pivot, index rows with hash_code): the valid rows stored once, the pivot chosen from them."""
    return _hashed(sentence_index_rows(spark, data_dir))


def _hashed(rows: DataFrame) -> tuple[dict, DataFrame]:
    rows = checkpoint(rows)
    p = bi.choose_pivot(rows)
    return p, rows.withColumn("hash_code", bi.hash_code("vector", p["pivot"], R))


def hash_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index row with its bucket code."""
    _, hashed = hashed_index_rows(spark, data_dir)
    return hashed.select("id", "sentence", "vector", "hash_code")


def build_index(spark: SparkSession, data_dir: str, location: str) -> None:
    """Build the bucket index of the valid sentence vectors and store it at ``location``.

    Rows without a valid vector are stored beside it, in the folder ``rejected-rows``.
    """
    parsed = checkpoint(parse_rows(_rows(spark, data_dir)), "parsed-vectors")
    _store_invalid(parsed, "sentence_index", f"{location}/rejected-rows/{uuid.uuid4().hex}")
    p, hashed = _hashed(distinct_valid(parsed))
    directory = checkpoint(bi.bucket_directory(hashed))
    meta = {"pivot_id": p["pivot_id"], "pivot_sentence": p["pivot_sentence"], "pivot": p["pivot"],
            "r": R, "dim": DIM}
    index_store.write_index(hashed, directory, meta, location)


def build_sentence_index(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build and store the index; returns the stored bucket directory."""
    location = location or run_dir(spark, "sentence_index")
    build_index(spark, data_dir, location)
    return index_store.open_index(spark, location).directory


def read_index_buckets(spark: SparkSession, data_dir: str, codes: list[int] | None = None) -> DataFrame:
    """Rows of some buckets of a freshly built index.

    Without ``codes`` the list holds the three largest buckets, bucket 0 twice and
    one code past the last bucket, so listed-twice and absent codes are exercised.
    """
    location = run_dir(spark, "sentence_index")
    build_index(spark, data_dir, location)
    idx = index_store.open_index(spark, location)
    if codes is None:
        top = [r["hash_code"] for r in idx.directory.orderBy(F.col("n").desc(), "hash_code").limit(3).collect()]
        last = idx.directory.agg(F.max("hash_code")).first()[0]
        codes = top + [0, 0, last + 1]
    return index_store.read_buckets(spark, location, codes).select("id", "sentence", "vector", "hash_code")


def query_vectors(spark: SparkSession, data_dir: str, lex: Lexicon) -> DataFrame:
    """(query_id, vector) of every distinct request with a sentence, from its raw text."""
    return embed_sentences(requests(spark, data_dir), ["query_id"], "sentence", lex.vocab,
                           lex.stopwords, **lex.kwargs())


def embed_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, vector) of every distinct request, from its raw sentence."""
    return query_vectors(spark, data_dir, lexicon(spark, data_dir))


def valid_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request flagged searchable or not, with a reason and a zero-vector flag."""
    lex = lexicon(spark, data_dir)
    reqs = read_table(spark, data_dir, "search_requests").dropDuplicates(["query_id"]) \
        .select("query_id", "sentence")
    emb = embed_sentences(reqs.where(F.col("sentence").isNotNull()), ["query_id"], "sentence",
                          lex.vocab, lex.stopwords, with_counts=True, **lex.kwargs())
    out = reqs.join(emb.select("query_id", "n_known"), "query_id", "left")
    valid = F.col("sentence").isNotNull()
    return out.select("query_id", valid.alias("is_valid"),
                      F.when(~valid, F.lit("null_sentence")).alias("reason"),
                      F.when(valid, F.col("n_known") == 0).alias("zero_vector"))


def nearest_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, hash_code, start_code) of every distinct request."""
    lex = lexicon(spark, data_dir)
    p, hashed = hashed_index_rows(spark, data_dir)
    directory = checkpoint(bi.bucket_directory(hashed))
    # Stored, since both sides of the join below must see the same code of a request.
    q = checkpoint(query_vectors(spark, data_dir, lex).select(
        "query_id", bi.hash_code("vector", p["pivot"], R).alias("hash_code")), "request_codes")
    return q.join(bi.nearest_bucket(q, directory), "hash_code").select("query_id", "hash_code",
                                                                        "start_code")


def probe_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets visited by a top-10 walk from every bucket."""
    _, hashed = hashed_index_rows(spark, data_dir)
    return bi.probe_sequence(checkpoint(bi.bucket_directory(hashed)), K)


def search_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten similar sentences for every request by walking the bucket index."""
    lex = lexicon(spark, data_dir)
    p, hashed = hashed_index_rows(spark, data_dir)
    directory = checkpoint(bi.bucket_directory(hashed))
    queries = checkpoint(query_vectors(spark, data_dir, lex), "search_queries")
    res = bi.walk_search(queries, "query_id", hashed, directory, p["pivot"], R, K)
    return res.select("query_id", "rank", "id", "sentence", "distance")


@dataclass
class Searcher:
    """A stored index opened once, with its bucket walks, for many search batches."""

    index: index_store.StoredIndex
    meta: dict
    directory: DataFrame
    positions: DataFrame
    walks: DataFrame
    k: int
    cache: index_store.BucketCache | None = None


def open_searcher(spark: SparkSession, location: str, k: int = K, keep_buckets: bool = False) -> Searcher:
    """Read pivot, r and directory from the stored metadata and prepare the walks.

    With ``keep_buckets``, buckets stay in memory for later searches up to a size limit.
    """
    idx = index_store.open_index(spark, location)
    directory = checkpoint(idx.directory)
    positions, walks = bi.prepare_walks(directory, k)
    return Searcher(idx, idx.meta, directory, positions, walks, k, index_store.BucketCache(idx) if keep_buckets else None)


def search_with(searcher: Searcher, queries: DataFrame) -> DataFrame:
    """Answer (query_id, vector) queries, reading only the buckets their walks visit.

    Up to 100,000 visited buckets are looked up by name, more are joined with all rows.
    """
    meta = searcher.meta
    queries = checkpoint(queries, "search_queries")
    codes = queries.select(bi.hash_code("vector", meta["pivot"], meta["r"]).alias("hash_code"))
    walk = searcher.walks.select("start_code", F.col("hash_code").alias("_visit"))
    visited = (bi.nearest_bucket(codes, searcher.directory, searcher.positions).join(walk, "start_code")
               .select(F.col("_visit").alias("hash_code")).distinct())
    codes = [r[0] for r in visited.limit(_LOOKED_UP + 1).collect()]
    if len(codes) <= _LOOKED_UP:
        rows = (searcher.cache.rows if searcher.cache else searcher.index.bucket_rows)(codes)
    else:
        rows = searcher.index.rows.join(visited, "hash_code", "left_semi")
    res = bi.walk_search(queries, "query_id", rows, searcher.directory, meta["pivot"], meta["r"],
                         searcher.k, meta["dim"], walks=(searcher.positions, searcher.walks))
    return res.select("query_id", "rank", "id", "sentence", "distance")


def search_index(spark: SparkSession, location: str, queries: DataFrame, k: int = K) -> DataFrame:
    """Answer (query_id, vector) queries from the stored index at ``location``."""
    return search_with(open_searcher(spark, location, k), queries)


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then answer every request from the stored index alone."""
    location = run_dir(spark, "sentence_index")
    build_index(spark, data_dir, location)
    lex = lexicon(spark, data_dir)
    return search_index(spark, location, query_vectors(spark, data_dir, lex))


def update_sentence_index(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the embedded corpus into the index built from the sentence vectors.

    The stored pivot and r are kept. Only rows whose (id, sentence, vector) is
    not yet stored are appended; the directory is the old one plus the new
    rows' counts. Returns the merged directory.
    """
    if location is None:
        location = run_dir(spark, "sentence_index")
        build_index(spark, data_dir, location)
    idx = index_store.open_index(spark, location)
    pivot, r = idx.meta["pivot"], idx.meta["r"]
    lex = lexicon(spark, data_dir).materialized()
    words = lex.words()

    def embedded(rows: DataFrame) -> DataFrame:
        return embed_sentences(rows, rows.columns, "sentence", lex.vocab, lex.stopwords, words=words, **lex.kwargs())

    def complete(rows: DataFrame) -> DataFrame:
        return embedded(rows).withColumn("vector_text", format_vector(F.col("vector"), "  "))

    # Equal sentences have equal vectors, so rows are told apart, compared and sorted without them.
    lines = read_table(spark, data_dir, "corpus_lines")
    new = distinct_sentences(lines).select(doc_id("path").alias("id"), "sentence").distinct()
    new = checkpoint(embedded(new).select("id", "sentence", bi.hash_code("vector", pivot, r).alias("hash_code")), "index_update")
    # An equal stored row has the same bucket code, so only the new rows' buckets are read.
    codes = [r[0] for r in new.select("hash_code").distinct().limit(_LOOKED_UP + 1).collect()]
    stored = idx.bucket_rows(codes) if len(codes) <= _LOOKED_UP else idx.rows
    key = ["id", "sentence"]
    alike = checkpoint(stored.select(*key, "vector").join(new, key, "left_semi"), "index_update_alike")
    equal = embedded(new.join(alike, key, "left_semi")).join(alike, [*key, "vector"], "left_semi")
    fresh = checkpoint(new.join(equal, key, "left_anti"), "index_update_fresh")
    delta = checkpoint(bi.bucket_directory(fresh))
    if words is None:
        index_store.append_to_index(spark, location, complete(fresh), delta)
    else:
        index_store.append_to_index(spark, location, fresh, delta, complete)
    return index_store.open_index(spark, location).directory


def lookup_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of the requests with its vector or a miss."""
    lex = lexicon(spark, data_dir)
    reqs = read_table(spark, data_dir, "search_requests")
    return vocab_ops.lookup_words(reqs, "sentence", lex.vocab, vocab_rows=lex.vocab_rows)


def query_token_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request tokens that are neither stopwords nor in the vocabulary, by request count."""
    lex = lexicon(spark, data_dir)
    return vocab_ops.token_misses(requests(spark, data_dir), lex.vocab, lex.stopwords, **lex.kwargs())
