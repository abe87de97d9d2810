"""Sentence-vector rows ``(id, sentence, vector text)`` as an earlier embedding run wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom import DIM
from vectorloom.functions.vectors import is_finite_vector, parse_vector_text


def load_sentence_vectors(rows: DataFrame, text_col: str = "vector", dim: int = DIM) -> DataFrame:
    """(id, sentence, vector_text, vector, is_valid) for every row, repeats kept.

    Two-space and JSON texts parse alike; malformed numbers are null elements. A
    row is valid iff its vector has ``dim`` finite numbers.
    """
    parsed = rows.select("id", "sentence", F.col(text_col).alias("vector_text"),
                         parse_vector_text(F.col(text_col)).alias("vector"))
    # A one-element inline keeps later filters on the vector from being inlined over the parse.
    once = parsed.select(F.inline(F.array(F.struct("id", "sentence", "vector_text", "vector"))))
    return once.withColumn("is_valid", is_finite_vector(F.col("vector"), dim))


def index_rows(rows: DataFrame, text_col: str = "vector", dim: int = DIM) -> DataFrame:
    """(id, sentence, vector_text, vector): distinct rows with a valid vector.

    Rows written twice by a rerun count once; the same (id, sentence) with two
    different vector texts stays as two rows.
    """
    return distinct_valid(load_sentence_vectors(rows, text_col, dim))


def distinct_valid(parsed: DataFrame) -> DataFrame:
    """:func:`index_rows` from rows that :func:`load_sentence_vectors` has parsed."""
    return parsed.where("is_valid").select("id", "sentence", "vector_text", "vector") \
        .dropDuplicates(["id", "sentence", "vector_text"])


def dedupe_sentence_vectors(rows: DataFrame, text_col: str = "vector") -> DataFrame:
    """(id, sentence, n_rows, n_vectors, conflict, vector_text) per distinct (id, sentence)."""
    agg = rows.groupBy("id", "sentence").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(text_col)).alias("n_vectors"),
        F.min(F.col(text_col)).alias("vector_text"),
    )
    return agg.select("id", "sentence", "n_rows", "n_vectors",
                      (F.col("n_vectors") > 1).alias("conflict"), "vector_text")
