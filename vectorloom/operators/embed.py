"""Sentence embedding: the element-wise mean of known, non-stopword token vectors.

When the vocabulary has a proven size bound that fits a broadcast, every task holds it as a
matrix and averages the vectors of a sentence in place: nothing is exploded, grouped or shuffled,
and so nothing of a vector's width spills.

Above the bound the vocabulary is joined in two parts. Frequent words, few by definition,
are broadcast with their vectors, so that no task gets all rows of one word; the others
meet the vocabulary in a shuffle join. Token rows then carry a compact 64-bit sentence id
instead of the sentence text: sentences are numbered once and checkpointed, so the
numbering is fixed even if executors are lost, and the per-sentence sums are joined back
by that id.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vectorloom import DIM
from vectorloom.functions.text import tokens
from vectorloom.session import DEFAULT_BROADCAST_BYTES, checkpoint, fits_broadcast, maybe_broadcast

# Ship the functions with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rough bytes per vocabulary row: the word plus its vector.
VOCAB_ROW_BYTES = 64 + 8 * DIM + 32
STOPWORD_ROW_BYTES = 64
# A word with at least this many occurrences is too much for one task of a shuffle join.
FREQUENT = 100_000


def frequent_words(toks: DataFrame, voc: DataFrame, least: int = FREQUENT) -> DataFrame:
    """The words with ``least`` occurrences or more, with their rows of ``voc`` or nulls.

    The limit rises with the number of tokens, so that the result can always be broadcast.
    """
    counts = checkpoint(toks.where("word is not null").groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    least = max(least, math.ceil(total * VOCAB_ROW_BYTES / DEFAULT_BROADCAST_BYTES))  # at most total / least words
    return checkpoint(counts.where(F.col("count") >= least).select("word").join(voc, "word", "left"), "frequent-words")


def _with_vectors(toks: DataFrame, voc: DataFrame, frequent: int) -> DataFrame:
    """Left join of ``toks`` and a vocabulary of any size on ``word``; frequent words never meet in one task."""
    often = frequent_words(toks, voc, frequent)
    rare = toks.where("word is not null").join(F.broadcast(often.select("word")), "word", "left_anti").join(voc, "word", "left")
    return toks.join(F.broadcast(often), "word").unionByName(rare) \
        .unionByName(toks.where("word is null"), allowMissingColumns=True)


def _words(df: DataFrame, text_col: str) -> Column:
    return F.col(text_col) if isinstance(df.schema[text_col].dataType, ArrayType) else tokens(text_col)


def broadcast_words(vocab: DataFrame, stopwords: DataFrame, dim: int = DIM) -> Broadcast:
    """Words, their vectors as a matrix, and stopwords, for the tasks of any number of embeddings."""
    known = vocab.select("word", "vector").toArrow()
    vectors = known["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    stop = stopwords.select("word").toArrow()["word"].combine_chunks()
    return vocab.sparkSession.sparkContext.broadcast((known["word"].combine_chunks(), vectors, stop))


def _means(words: pa.Array, known: pa.Array, vectors: np.ndarray, stop: pa.Array) -> pa.Array:
    """The mean vector and the token counts of every list of words."""
    n, dim = len(words), vectors.shape[1]
    rows = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    flat = words.flatten().cast(known.type)
    is_stop = pc.is_in(flat, value_set=stop, skip_nulls=True).to_numpy(zero_copy_only=False)
    place = pc.fill_null(pc.index_in(flat, value_set=known, skip_nulls=True), -1).to_numpy(zero_copy_only=False)
    used = ~is_stop & (place >= 0)
    place, at = place[used], rows[used]
    sums = np.zeros((n, dim))
    # The first words of all sentences are added at once, then the second ones and so on: each sum keeps the order of its words.
    turn = np.arange(len(at)) - np.searchsorted(at, at)
    order = np.argsort(turn, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(turn[order])) + 1):
        sums[at[part]] += vectors[place[part]]
    count = lambda which: np.bincount(which, minlength=n)
    n_known = count(at)
    sums /= np.maximum(n_known, 1)[:, None]
    vector = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * dim, pa.int32()), pa.array(sums.ravel()))
    n_tokens = count(rows[flat.is_valid().to_numpy(zero_copy_only=False)])
    return pa.StructArray.from_arrays([vector, *map(pa.array, (n_tokens, count(rows[is_stop]), n_known))],
                                      ["vector", "n_tokens", "n_stop", "n_known"])


def _token_rows(df: DataFrame, keys: list[str], text_col: str,
                vocab: DataFrame, stopwords: DataFrame,
                stop_rows: int | None, frequent: int = FREQUENT) -> DataFrame:
    toks = df.select(*keys, F.explode_outer(_words(df, text_col)).alias("word"))
    stop = stopwords.select("word", F.lit(True).alias("_is_stop"))
    toks = toks.join(maybe_broadcast(stop, stop_rows, STOPWORD_ROW_BYTES), "word", "left")
    return _with_vectors(toks, vocab.select("word", F.col("vector").alias("_wv")), frequent)


_USED = "_is_stop IS NULL AND _wv IS NOT NULL"


def _aggregate(toks: DataFrame, keys: list[str], dim: int) -> DataFrame:
    # The per-component sums and the mean vector are written as SQL text: one parse each
    # on the driver instead of hundreds of nested column objects.
    sums = [F.expr(f"sum(CASE WHEN {_USED} THEN get(_wv, {i}) END)").alias(f"_s{i}") for i in range(dim)]
    agg = toks.groupBy(*keys).agg(
        F.count("word").alias("n_tokens"),
        F.count(F.when(F.col("_is_stop"), 1)).alias("n_stop"),
        F.expr(f"count(CASE WHEN {_USED} THEN 1 END)").alias("n_known"),
        *sums,
    )
    vector = F.expr("array(" + ", ".join(
        f"CASE WHEN n_known > 0 THEN _s{i} / n_known ELSE 0D END" for i in range(dim)) + ")")
    return agg.select(*keys, vector.alias("vector"), "n_tokens", "n_stop", "n_known",
                      (F.col("n_tokens") - F.col("n_stop") - F.col("n_known")).alias("n_unknown"))


def embed_sentences(df: DataFrame, keys: list[str], text_col: str,
                    vocab: DataFrame, stopwords: DataFrame, *,
                    vocab_rows: int | None = None, stop_rows: int | None = None,
                    dim: int = DIM, with_counts: bool = False, frequent: int = FREQUENT,
                    words: Broadcast | None = None) -> DataFrame:
    """Add ``vector`` (and token counts) to the rows of ``df``, one row per distinct key.

    ``keys`` must identify a row of ``df`` and may include ``text_col``, so that other columns need
    no join with the wide vectors; ``text_col`` is tokenised as it is,
    or holds an array of ready-made tokens (as a word segmenter gives them for Chinese).
    ``vocab`` is (word, vector) with one row per word and ``stopwords`` is (word).
    ``vocab_rows`` / ``stop_rows`` are proven upper bounds on their row counts
    (for instance the raw file's line count) and decide whether to broadcast; ``frequent`` is
    the number of occurrences from which a word of a larger vocabulary is broadcast alone.
    ``words`` may pass in what :func:`broadcast_words` made of both, for many calls.
    Repeated tokens count each time; a row without a known non-stopword token
    gets ``dim`` zeros. With ``with_counts`` the result also has n_tokens,
    n_stop, n_known and n_unknown.
    """
    extra = ["n_tokens", "n_stop", "n_known", "n_unknown"] if with_counts else []
    if vocab_rows is not None and fits_broadcast(vocab_rows, VOCAB_ROW_BYTES):
        words = words or broadcast_words(vocab, stopwords, dim)

        @F.arrow_udf("vector array<double>, n_tokens bigint, n_stop bigint, n_known bigint")
        def embedded(sentences: pa.Array) -> pa.Array:
            return _means(sentences, *words.value)

        found = df.select(*keys, embedded(_words(df, text_col)).alias("_e")).select(*keys, "_e.*")
        return found.withColumn("n_unknown", F.expr("n_tokens - n_stop - n_known")).select(*keys, "vector", *extra)

    numbered = checkpoint(df.select(*dict.fromkeys([*keys, text_col])).withColumn("_sid", F.monotonically_increasing_id()))
    toks = _token_rows(numbered, ["_sid"], text_col, vocab, stopwords, stop_rows, frequent)
    sums = _aggregate(toks, ["_sid"], dim)
    return numbered.join(sums, "_sid").select(*keys, "vector", *extra)
