"""The stopword file: one word per line, LF or CRLF line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.text import strip_one_cr


def load_stopwords(lines: DataFrame) -> DataFrame:
    """(word): distinct lines with one trailing CR removed; no other trimming or folding."""
    return lines.select(strip_one_cr(F.col("line")).alias("word")).distinct()
