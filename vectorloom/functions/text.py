"""Text column expressions: line cleaning, document ids, folders and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (category L) and digits (category N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def clean_line(line: Column | str) -> Column:
    """Corpus line cleaning: drop every CR, turn ',' into U+FF0C and '"' into U+FF02.

    Nothing is trimmed or case-folded; the result has the input's length minus its
    count of carriage returns.
    """
    return F.translate(_col(line), ',"\r', "，＂")


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.substring_index(_col(path), "/", -1)


def doc_id(path: Column | str) -> Column:
    """Document id: the base name with every '.txt' removed, case-sensitive."""
    return F.replace(base_name(path), F.lit(".txt"), F.lit(""))


def folder(path: Column | str) -> Column:
    """The path up to, not including, its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/", 1)


def tokens(text: Column | str) -> Column:
    """Array of tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, so LF and CRLF files read alike."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
