"""Token statistics against the vocabulary and the stopword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.functions.text import tokens
from vectorloom.operators.embed import STOPWORD_ROW_BYTES, VOCAB_ROW_BYTES
from vectorloom.session import maybe_broadcast


def _flags(words: DataFrame, vocab: DataFrame, stopwords: DataFrame,
           vocab_rows: int | None, stop_rows: int | None) -> DataFrame:
    stop = stopwords.select("word", F.lit(True).alias("_is_stop"))
    voc = vocab.select("word", F.lit(True).alias("_in_vocab"))
    out = words.join(maybe_broadcast(stop, stop_rows, STOPWORD_ROW_BYTES), "word", "left")
    out = out.join(maybe_broadcast(voc, vocab_rows, 64), "word", "left")
    return (out.withColumn("is_stopword", F.coalesce("_is_stop", F.lit(False)))
            .withColumn("in_vocabulary", F.coalesce("_in_vocab", F.lit(False)))
            .drop("_is_stop", "_in_vocab"))


def token_frequencies(sentences: DataFrame, vocab: DataFrame, stopwords: DataFrame, *,
                      vocab_rows: int | None = None, stop_rows: int | None = None) -> DataFrame:
    """(word, n, n_paths, is_stopword, in_vocabulary) over (path, sentence) rows.

    Counts are taken per (word, path) first and then per word, so a very common
    word is reduced map-side before any shuffle.
    """
    occ = sentences.select("path", F.explode(tokens("sentence")).alias("word"))
    per_path = occ.groupBy("word", "path").agg(F.count(F.lit(1)).alias("_n"))
    per_word = per_path.groupBy("word").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_paths"))
    return _flags(per_word, vocab, stopwords, vocab_rows, stop_rows) \
        .select("word", "n", "n_paths", "is_stopword", "in_vocabulary")


def top_tokens(sentences: DataFrame, k: int = 20) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent tokens, ties by word in code-point order.

    The final ordering is a global top-k (take-ordered), which keeps only ``k``
    rows per partition before merging.
    """
    counts = (sentences.select(F.explode(tokens("sentence")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def lookup_words(texts: DataFrame, text_col: str, vocab: DataFrame, *,
                 vocab_rows: int | None = None) -> DataFrame:
    """(word, found, vector) for every distinct token of ``text_col``; a miss has a null vector."""
    words = texts.select(F.explode(tokens(text_col)).alias("word")).distinct()
    voc = vocab.select("word", "vector")
    out = words.join(maybe_broadcast(voc, vocab_rows, VOCAB_ROW_BYTES), "word", "left")
    return out.select("word", F.col("vector").isNotNull().alias("found"), "vector")


def token_misses(requests: DataFrame, vocab: DataFrame, stopwords: DataFrame, *,
                 vocab_rows: int | None = None, stop_rows: int | None = None) -> DataFrame:
    """(word, n, n_requests): tokens of (query_id, sentence) rows that are neither stopwords nor known."""
    occ = requests.select("query_id", F.explode(tokens("sentence")).alias("word"))
    per_q = occ.groupBy("word", "query_id").agg(F.count(F.lit(1)).alias("_n"))
    per_word = per_q.groupBy("word").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_requests"))
    flagged = _flags(per_word, vocab, stopwords, vocab_rows, stop_rows)
    return flagged.where(~F.col("is_stopword") & ~F.col("in_vocabulary")).select("word", "n", "n_requests")
