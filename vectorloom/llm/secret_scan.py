"""Find secrets in texts: known forms by pattern, others because tokenizers handle them badly.

A tokenizer has learned the words and names that people write, so these take few tokens.
A random string has no such parts and takes a token for every character or two.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.tokenizer import tokenizer

# Known forms in their order of report: the pattern and the least length of its last group.
ASSIGNED = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"(AKIA[A-Z0-9]+)")
HEX = re.compile(r"([0-9a-f]{16,})")
KINDS = [("assign", ASSIGNED, 12), ("access", ACCESS_KEY, 18), ("hex", HEX, 16)]
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

# Strings that may be keys: long runs of the characters that keys are made of.
CANDIDATE = re.compile(r"(?a)(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}")
# Not secrets although random: digests by their lengths in hexadecimal digits, and UUIDs.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# Names in code and paths: words of letters, each with at most a short number, joined by _, - or /.
IDENTIFIER = re.compile(r"(?:[A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,4})(?:[_/-](?:[A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,4}))*")
LETTERS = re.compile(r"[A-Za-z]+")

MAX_CHARS_PER_TOKEN = 2.0
SPANS = "array<struct<kind:string,start:int,end:int>>"


def is_identifier(value: str, count_tokens, max_ratio: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether ``value`` has the form of a name and its letters are words that the tokenizer knows."""
    if not IDENTIFIER.fullmatch(value):
        return False
    parts = LETTERS.findall(value)
    tokens = sum(map(count_tokens, parts))
    # Short words of one token each are known as well as they can be.
    return tokens == len(parts) or sum(map(len, parts)) > max_ratio * tokens


def secret_spans(text: str, count_tokens, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start; positions are code points."""
    found = []
    lower = text.lower() if not text.islower() else text
    for kind, pattern, least in KINDS:
        if kind == "assign" and not any(word in lower for word in ASSIGN_WORDS) or kind == "access" and "AKIA" not in text:
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    known = sorted((start, end) for _, start, end in found)
    starts, ends = [s for s, _ in known], list(accumulate((e for _, e in known), max))
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())  # known spans that start before this one ends
        if before and ends[before - 1] > m.start():
            continue
        value = m.group()
        if DIGEST.fullmatch(value) or UUID.fullmatch(value) or len(value) > max_ratio * count_tokens(value):
            continue
        if not is_identifier(value, count_tokens, max_ratio):
            found.append(("random", *m.span()))
    order = [kind for kind, *_ in KINDS] + ["random"]
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def with_secrets(docs: DataFrame, tokenizer_dir: str, text_col: str = "text", to: str = "secrets",
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with a column of the secrets' spans (kind, start, end) in the whole text.

    Null and empty texts have none. ``to`` replaces a column of that name; all others stay.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        count = tokenizer(tokenizer_dir).count
        return pd.Series([secret_spans(t or "", count, max_ratio) for t in texts], dtype=object)

    return docs.withColumn(to, scan(F.col(text_col)))


def redacted(text: str | Column, spans: str | Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))

    def cut(done, span):
        apart = span["start"] >= done["end"]
        before = F.concat(done["out"], F.substr(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mark))
        return F.struct(F.when(apart, before).otherwise(done["out"]).alias("out"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    whole = F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substr(text, done["end"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
