"""Benchmark decontamination by winnowing.

A text keeps the smallest k-gram hash of every sliding window, so two texts that share
a long enough run of words always share a kept hash. Matches are then extended to whole
windows of words and compared as text, so that the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import words as W
from vectorloom.operators.frequent import join_frequent
from vectorloom.session import checkpoint

# A block of benchmark hashes that is broadcast has at most this many rows (about 100 MB).
BLOCK_ROWS = 2_000_000


def winnowing(length: int) -> tuple[int, int]:
    """(k, window): every shared run of ``length`` words holds a kept k-gram."""
    k = (length + 1) // 2
    return k, length - k + 1


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct run of ``window`` words with the items that hold it.

    An item with fewer words, but not none, is one shorter run.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), W.words(F.col(text_col)).alias("words")) \
        .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    return starts.select("item", "length", W.joined("words", F.col("start"), F.col("length")).alias("run")) \
        .groupBy("run", "length").agg(F.collect_set("item").alias("items"))


def _kept(length: int):
    """Packed grams that are the smallest of some sliding window of ``length`` words."""
    _, window = winnowing(length)
    grams = F.col(f"grams_{length}")
    smallest = F.transform(grams, lambda g, i: F.least(g, *[F.get(grams, i + j) for j in range(1, window)])) \
        if window > 1 else grams
    return F.array_distinct(F.slice(smallest, 1, F.greatest(F.size(grams) - (window - 1), F.lit(0))))


def _with_grams(rows: DataFrame, lengths: list[int]) -> DataFrame:
    return rows.withColumns({f"grams_{n}": W.packed_grams("hashes", winnowing(n)[0]) for n in lengths})


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Words of each document that lie inside a run of ``window`` words of some benchmark item.

    Returns one row per input row: ``id``, ``row_key`` (a hash of id and text), ``n_words``,
    ``n_hit``, ``items`` (sorted ids as strings) and ``spans`` (first word, end). Null and
    empty texts have no words and no hits; repeated rows are judged each on its own; other
    columns are ignored. Documents are read once per block of ``block_rows`` benchmark
    hashes and are never shuffled: only matches are.
    """
    runs = checkpoint(benchmark_windows(benchmark, item_col, item_text_col, window), "benchmark-runs")
    lengths = sorted(r["length"] for r in runs.select("length").distinct().collect())  # at most ``window``
    rows = W.with_words(docs, id_col, text_col)

    # Every k-gram of the runs, so that whichever one a document keeps is found.
    run_words = runs.select("length", F.split("run", " ").alias("words")).withColumn("hashes", W.word_hashes("words"))
    keys = [_with_grams(run_words.where(F.col("length") == n), [n])
            .select(F.explode(f"grams_{n}").alias("gram")).select(W.gram_key("gram").alias("key"), F.lit(n).alias("length"))
            for n in lengths]
    mark = docs.sparkSession.range(1).select(W.gram_key(F.lit(W.DOCUMENT_MARK).cast("long")).alias("key"),
                                             F.lit(None).cast("int").alias("length"))
    seeds = mark
    for part in keys:
        seeds = seeds.union(part)
    seeds = checkpoint(seeds.distinct(), "benchmark-grams")
    blocks = -(-seeds.count() // block_rows)

    kept = _with_grams(rows, lengths).select(
        "row", "id", "row_key", "words",
        F.explode(F.concat(F.array(F.lit(W.DOCUMENT_MARK).cast("long")), *[_kept(n) for n in lengths])).alias("gram"))
    hits = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else seeds
        found = _extend(kept, part, runs)
        hits = found if hits is None else hits.unionByName(found)

    per_row = hits.groupBy("row", "id", "row_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "end")))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_row.select("id", "row_key", F.col("n_words").cast("long").alias("n_words"),
                          _merge("runs").alias("spans"), "items") \
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def _extend(kept: DataFrame, seeds: DataFrame, runs: DataFrame) -> DataFrame:
    """Grow each matching gram to all runs around it and keep those that the benchmark holds."""
    is_mark = F.col("gram") == W.DOCUMENT_MARK
    near = kept.withColumn("key", W.gram_key("gram")).join(F.broadcast(seeds), "key") \
        .where(is_mark == F.col("length").isNull())
    at, n = W.gram_position("gram"), F.size("words")
    size, k = F.col("length"), F.expr("(length + 1) div 2").cast("int")
    # Runs of different lengths can share a gram, also with a document too short for the longer one.
    near = near.where(size.isNull() | (size <= n))
    first, last = F.greatest(at + k - size, F.lit(0)), F.least(at, n - size)
    around = near.select("row", "id", "row_key", n.alias("n_words"), "length", first.alias("first"), last.alias("last"),
                         F.when(size.isNotNull(), F.slice("words", first + 1, last - first + size)).alias("around"))
    # The row that only marks its document has no length and so no start.
    starts = around.withColumn("start", F.explode_outer(F.when(size.isNotNull(), F.sequence("first", "last"))))
    candidates = starts.select("row", "id", "row_key", "n_words", "start", (F.col("start") + size).alias("end"),
                               W.joined("around", F.col("start") - F.col("first"), size).alias("run"))
    # Marks have no run. One that no text can hold keeps them from meeting under a null key.
    candidates = candidates.withColumn("run", F.coalesce("run", F.concat(F.lit("\n"), "row")))
    return join_frequent(candidates, runs.select("run", "items"), "run", "left") \
        .where(F.col("items").isNotNull() | F.col("start").isNull()).drop("run")


def _merge(runs: str):
    """Disjoint spans that cover the same words as the sorted, overlapping ``runs``."""
    start = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(spans, run):
        last = F.element_at(spans, -1)
        apart = (F.size(spans) == 0) | (run["start"] > F.try_element_at(spans, F.lit(-1))["end"])
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(apart, F.concat(spans, F.array(run))) \
            .otherwise(F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(grown)))

    return F.aggregate(runs, start, add)
