"""Words and packed word-sequence hashes of whole texts, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII that is neither a digit nor a letter separates words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A hash and its word position share one long: the low bits hold the position.
POSITION_BITS = 29
POSITION_MASK = (1 << POSITION_BITS) - 1
# Marks the one row that every document keeps even if nothing in it matches.
DOCUMENT_MARK = -1


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts that are all ASCII take the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits (any non-ASCII character counts); none for null."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), WORD_BREAKS), "")


def word_hashes(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def packed_grams(hashes: str, size: int) -> Column:
    """For each run of ``size`` words: the upper bits of its hash, then its position.

    ``hashes`` must be a column of the input, not an expression, or each element would
    compute it anew.
    """
    column = F.col(hashes)

    def gram(first: Column, at: Column) -> Column:
        rest = [F.get(column, at + i) for i in range(1, size)]
        return F.xxhash64(F.lit(size), first, *rest).bitwiseAND(~POSITION_MASK).bitwiseOR(at.cast("long"))

    grams = F.transform(column, gram)
    return F.slice(grams, 1, F.greatest(F.size(column) - (size - 1), F.lit(0)))


def gram_key(packed: str | Column) -> Column:
    """The hash part of a packed gram: what two texts are joined on."""
    return F.shiftright(packed, POSITION_BITS)


def gram_position(packed: str | Column) -> Column:
    return F.col(packed).bitwiseAND(POSITION_MASK).cast("int") if isinstance(packed, str) \
        else packed.bitwiseAND(POSITION_MASK).cast("int")


def joined(words_col: str | Column, start: Column, length: Column | int) -> Column:
    """``length`` words from position ``start`` (from 0), joined by spaces."""
    return F.array_join(F.slice(words_col, start + 1, length), " ")


def with_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: a row number of its own, its id, its words and their hashes."""
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.xxhash64(id_col, text_col).alias("row_key"), words(F.col(text_col)).alias("words"))
    return split.withColumn("hashes", word_hashes("words"))
