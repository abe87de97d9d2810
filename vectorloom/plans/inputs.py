"""Shared inputs of the jobs: vocabulary, stopwords and their size bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.embed import VOCAB_ROW_BYTES, broadcast_words
from vectorloom.session import checkpoint, fits_broadcast
from vectorloom.sources.sentence_vectors import index_rows
from vectorloom.sources.stopwords import load_stopwords
from vectorloom.sources.tables import read_table, row_count
from vectorloom.sources.word_vectors import load_vocabulary


@dataclass
class Lexicon:
    """Vocabulary and stopwords, with upper bounds on their row counts."""

    vocab: DataFrame
    stopwords: DataFrame
    vocab_rows: int
    stop_rows: int

    def kwargs(self) -> dict:
        return {"vocab_rows": self.vocab_rows, "stop_rows": self.stop_rows}

    def materialized(self) -> "Lexicon":
        """The same lexicon stored once, for jobs that use it many times (streams)."""
        return Lexicon(checkpoint(self.vocab, "vocabulary"), checkpoint(self.stopwords, "stopwords"),
                       self.vocab_rows, self.stop_rows)

    def words(self) -> Broadcast | None:
        """Both sent to the tasks once, for many embeddings; None if they are too large for that."""
        return broadcast_words(self.vocab, self.stopwords) if fits_broadcast(self.vocab_rows, VOCAB_ROW_BYTES) else None


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Vocabulary from word_vector_lines and stopwords from stopword_lines.

    The bounds are the raw files' line counts, read from Parquet footers.
    """
    return Lexicon(
        vocab=load_vocabulary(read_table(spark, data_dir, "word_vector_lines")),
        stopwords=load_stopwords(read_table(spark, data_dir, "stopword_lines")),
        vocab_rows=row_count(spark, data_dir, "word_vector_lines"),
        stop_rows=row_count(spark, data_dir, "stopword_lines"),
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, sentence): distinct requests with a sentence; a retried request counts once."""
    return (read_table(spark, data_dir, "search_requests").where(F.col("sentence").isNotNull())
            .dropDuplicates(["query_id"]).select("query_id", "sentence"))


def sentence_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sentence-vector rows with a valid vector."""
    return index_rows(read_table(spark, data_dir, "sentence_vector_rows"))
