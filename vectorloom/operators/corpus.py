"""Corpus operators: scanning, cleaning, per-file deduplication and summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.text import clean_line, doc_id, folder, tokens
from vectorloom.session import checkpoint

# Parquet writers store a repeated text once while the different texts of a file stay under 1 MB.
PART_BYTES = 512 * 1024


def scan_text_corpus(lines: DataFrame) -> DataFrame:
    """(path, line_no, id, line): every line with its document id; nothing trimmed."""
    return lines.select("path", "line_no", doc_id("path").alias("id"), "line")


def clean_corpus_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, sentence): every line cleaned as the corpus job cleans it."""
    return lines.select("path", "line_no", clean_line("line").alias("sentence"))


def dedup_file_lines(lines: DataFrame) -> DataFrame:
    """(path, sentence, n_rows, first_line_no): one row per distinct cleaned line of a file.

    The grouping is hash-partitioned on (path, sentence); later per-sentence steps
    that group on the same keys reuse this partitioning instead of shuffling again.
    """
    return (clean_corpus_lines(lines).groupBy("path", "sentence")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("line_no").alias("first_line_no")))


def distinct_sentences(lines: DataFrame) -> DataFrame:
    """(path, sentence): the distinct cleaned lines of every file, hash-partitioned on both."""
    return lines.select("path", clean_line("line").alias("sentence")).distinct()


def tokenize(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """(keys..., pos, word): one row per token occurrence, ``pos`` counted from 0."""
    return df.select(*keys, F.posexplode(tokens(text_col)).alias("pos", "word"))


def tokenize_corpus(lines: DataFrame) -> DataFrame:
    """(path, sentence, pos, word) for every token of every distinct cleaned sentence.

    Each token carries its whole sentence. The rows come in parts with few enough sentences for a
    file of them to hold each one once.
    """
    sentences = checkpoint(distinct_sentences(lines), "distinct-sentences")
    size = sentences.agg(F.sum(F.octet_length("sentence") + F.octet_length("path"))).first()[0] or 0
    parts = sentences.repartition(max(1, math.ceil(size / PART_BYTES)), "path", "sentence")
    return tokenize(parts, ["path", "sentence"], "sentence") \
        .withColumn("pos", F.col("pos").cast("int"))


def corpus_file_inventory(lines: DataFrame) -> DataFrame:
    """(path, folder, id, n_rows, n_lines, n_chars, modified_at) per file.

    Two aggregation levels instead of distinct counts: first per (path, line_no,
    line), then per path, both with map-side partial aggregation.
    """
    per_line = lines.groupBy("path", "line_no", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.max("modified_at").alias("_m"))
    per_line_no = per_line.groupBy("path", "line_no").agg(
        F.sum("_n").alias("_n"), F.sum(F.char_length("line")).alias("_c"), F.max("_m").alias("_m"))
    per_path = per_line_no.groupBy("path").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
        F.sum("_c").alias("n_chars"), F.max("_m").cast("timestamp").alias("modified_at"))
    return per_path.select("path", folder("path").alias("folder"), doc_id("path").alias("id"),
                           "n_rows", "n_lines", "n_chars", "modified_at")


def corpus_folder_summary(lines: DataFrame) -> DataFrame:
    """(folder, n_files, n_rows, n_sentences, latest_modified_at) per folder, no roll-up."""
    per_sentence = (lines.select("path", clean_line("line").alias("sentence"), "modified_at")
                    .groupBy("path", "sentence")
                    .agg(F.count(F.lit(1)).alias("_n"), F.max("modified_at").alias("_m")))
    per_path = per_sentence.groupBy("path").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_s"), F.max("_m").alias("_m"))
    return (per_path.groupBy(folder("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("_n").alias("n_rows"),
                 F.sum("_s").alias("n_sentences"), F.max("_m").cast("timestamp").alias("latest_modified_at")))


def duplicate_sentences_across_files(lines: DataFrame) -> DataFrame:
    """(sentence, n_paths, n_ids, n_rows) for cleaned lines found in two or more files."""
    per_path = (lines.select("path", clean_line("line").alias("sentence"))
                .groupBy("sentence", "path").agg(F.count(F.lit(1)).alias("_n")))
    per_id = per_path.groupBy("sentence", doc_id("path").alias("_id")).agg(
        F.count(F.lit(1)).alias("_p"), F.sum("_n").alias("_n"))
    out = per_id.groupBy("sentence").agg(
        F.sum("_p").alias("n_paths"), F.count(F.lit(1)).alias("n_ids"), F.sum("_n").alias("n_rows"))
    return out.where(F.col("n_paths") >= 2).select("sentence", "n_paths", "n_ids", "n_rows")
