"""Jobs over a folder of tables: each reads its whole table and returns one row per document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import (chat_format, decontaminate, lexical_search, license_scan, manifest, packing, product_search,
                            quality, secret_scan, simhash, token_counts, url_filter, warc)
from vectorloom.session import run_dir

# (verdict, host, path)
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
VECTOR_SCALE = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners by inner product for every hundredth embedding, in whole numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.when(F.forall("embedding", finite),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)))
    rows = _table(spark, folder, "embeddings").select("vec_id", scaled.alias("embedding"))
    found = product_search.top_products(rows, "vec_id % 100 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, by its content, its page and both."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality(docs, _table(spark, folder, "labels"))
    scored = quality.with_quality(docs.select("doc_id", "text", "source", "lang"), model)
    return scored.select("doc_id", F.col("quality_score.content").alias("content_score"),
                         F.col("quality_score.page").alias("page_score"), F.col("quality_score.both").alias("score"),
                         F.coalesce(F.col("quality_score.both") >= 0.5, F.lit(True)).alias("keep"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document also stand in benchmark items, ten or more in a row."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into compressed web archives, and list the records read back from them."""
    path = run_dir(spark, "page-archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          "refers_to", "error")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences of at most 1024 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizers())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _joined_spans(spans: Column) -> Column:
    parts = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, parts), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, hexadecimal and other random strings."""
    found = secret_scan.with_secrets(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizers())
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", "secrets").select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_joined_spans(known), 256).alias("base_sha256"), _joined_spans(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes."""
    found = license_scan.license_matches(_table(spark, folder, "documents"))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.word").cast("long").alias("first_word"),
                        F.array_max("places.word").cast("long").alias("last_word"),
                        labels(F.col("places.label")).alias("base_labels"), labels(F.col("labels")).alias("labels"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by address rules and by the links between hosts."""
    judged = url_filter.judge_pages(_table(spark, folder, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after its repeated lines are taken out."""
    return token_counts.edited_counts(_table(spark, folder, "documents"), _tokenizers()).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    ranked = lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as training text: its length, and what reading it back gives."""
    chats = chat_format.format_chats(turns).select(
        "conversation", "misplaced", "complete", chat_format.training_text().alias("text"), chat_format.learned_text().alias("learned"))
    read = chats.withColumn("turns", chat_format.read_turns("text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), F.char_length("text").cast("long").alias("formatted_chars"),
                       "misplaced", "complete")


def document_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Root and proof of every document in a tree for each source; ``received`` as in ``manifest.prove_rows``."""
    proofs = manifest.prove_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", received)
    return proofs.withColumnRenamed("id", "doc_id")
