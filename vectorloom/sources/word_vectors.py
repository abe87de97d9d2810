"""The word-vector text file: ``word v1 ... vD`` lines after a ``<count> <dim>`` header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom import DIM
from vectorloom.functions.vectors import is_finite_vector, parse_numbers, split_spaces, zeros


def _split(lines: DataFrame) -> DataFrame:
    """(line_no, word, _ntok, _values) with every token after the first read as a double.

    The parsed row passes through a one-element ``inline`` so that filters on the
    parsed values are not inlined over the parse, which would repeat it per use.
    """
    tok = split_spaces(F.col("line"))
    parsed = F.struct(
        F.col("line_no").alias("line_no"),
        F.get(tok, 0).alias("word"),
        F.size(tok).alias("_ntok"),
        parse_numbers(F.slice(tok, 2, F.greatest(F.size(tok) - 1, F.lit(0)))).alias("_values"),
    )
    return lines.select(F.inline(F.array(parsed)))


def load_word_vectors(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """(line_no, word, vector, dim, is_valid) for every line of more than two tokens.

    Every component is kept, whether or not the line ends in a space; malformed
    numbers become null elements and mark the row invalid.
    """
    s = _split(lines).where(F.col("_ntok") > 2)
    return s.select(
        "line_no", "word", F.col("_values").alias("vector"),
        F.size("_values").cast("int").alias("dim"),
        is_finite_vector(F.col("_values"), dim).alias("is_valid"),
    )


def load_feature_vectors(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """(line_no, vector, is_filled): one ``dim``-component feature row per line.

    Lines that do not give exactly ``dim`` finite numbers after the first token
    (the header included) become zeros and are flagged.
    """
    s = _split(lines)
    ok = is_finite_vector(F.col("_values"), dim)
    return s.select(
        "line_no",
        F.when(ok, F.col("_values")).otherwise(zeros(dim)).alias("vector"),
        (~ok).alias("is_filled"),
    )


def valid_word_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """(line_no, word, vector) of lines after the header with exactly ``dim`` finite numbers."""
    s = _split(lines.where(F.col("line_no") > 1))
    return s.where(is_finite_vector(F.col("_values"), dim)).select(
        "line_no", "word", F.col("_values").alias("vector"))


def load_vocabulary(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """(word, vector, line_no): one vector per word, from its last valid line.

    Words compare exactly. The reduction is a partial-then-final hash aggregate,
    so a word repeated on many lines does not gather in one task.
    """
    latest = F.max_by(F.struct("vector", "line_no"), F.col("line_no"))
    return (valid_word_lines(lines, dim).groupBy("word").agg(latest.alias("_v"))
            .select("word", "_v.vector", "_v.line_no"))


def word_vector_file_check(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """(line_no, word, status, n_values): one status per line of the file.

    The first status that applies: header, short, bad_number, wrong_length,
    superseded (a later line of the same word is ok), ok.
    """
    s = _split(lines)
    finite_all = F.forall("_values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    header = F.col("line_no") == 1
    base_status = (F.when(header, "header")
                   .when(F.col("_ntok") <= 2, "short")
                   .when(~finite_all, "bad_number")
                   .when(F.size("_values") != dim, "wrong_length")
                   .otherwise("ok"))
    checked = s.select(
        "line_no",
        F.when(header, F.lit(None).cast("string")).otherwise(F.col("word")).alias("word"),
        base_status.alias("_status"),
        F.when(header, F.lit(0)).otherwise(F.greatest(F.col("_ntok") - 1, F.lit(0))).cast("int").alias("n_values"),
    )
    last_ok = (checked.where(F.col("_status") == "ok").groupBy("word")
               .agg(F.max("line_no").alias("_last_ok")))
    out = checked.join(last_ok, "word", "left")
    status = F.when((F.col("_status") == "ok") & (F.col("_last_ok") > F.col("line_no")), "superseded") \
        .otherwise(F.col("_status"))
    return out.select("line_no", "word", status.alias("status"), "n_values")


def write_word_vector_file(vectors: DataFrame, path: str, dim: int = DIM) -> None:
    """Write (word, vector) rows as one text file in the new folder ``path``: a header with count and length, then a line a word.

    Words must not hold white space. Numbers are written so that they read back unchanged.
    """
    values = F.array_join(F.transform("vector", lambda x: x.cast("string")), " ")
    lines = vectors.select(F.lit(1).alias("_at"), "word", F.concat_ws(" ", "word", values).alias("line"))
    header = vectors.agg(F.lit(0).alias("_at"), F.lit("").alias("word"), F.concat(F.count("*").cast("string"), F.lit(f" {dim}")).alias("line"))
    header.unionByName(lines).repartition(1).sortWithinPartitions("_at", "word").select("line").write.text(path)


def read_word_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a word-vector file; line numbers grow with gaps, the header has number 1."""
    return spark.read.text(path).select((F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line"))
