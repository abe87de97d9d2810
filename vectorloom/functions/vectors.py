"""Vector column expressions over ``array<double>``.

Dot products and distances with a known dimension are unrolled into plain
arithmetic, so they stay inside whole-stage code generation and add the
components in index order, left to right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings accepted in any case.
SPECIAL_NUMBERS = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
# Runs of characters other than brackets, commas and white space hold the numbers of a vector text.
VECTOR_ITEM_PATTERN = r"[^\[\],\s]+"


def parse_number(token: Column) -> Column:
    """A string read as a double: decimals and nan/inf forms, else null."""
    ok = token.rlike(DECIMAL_PATTERN) | F.lower(token).isin(list(SPECIAL_NUMBERS))
    return F.when(ok, token.try_cast("double"))


# Characters of plain decimal numbers. Over this alphabet Spark's string-to-double cast
# accepts exactly the decimal forms, so a whole array can be cast at once.
DECIMAL_ALPHABET = r"^[0-9eE+\-.]*$"


def parse_numbers(tokens: Column) -> Column:
    """Read every element of an ``array<string>`` as a double (null when malformed).

    Arrays whose tokens use only decimal-number characters take one vectorised
    array cast; others (nan/inf spellings, stray letters) are read token by token.
    """
    fast = F.array_join(tokens, "").rlike(DECIMAL_ALPHABET)
    return F.when(fast, tokens.try_cast("array<double>")).otherwise(F.transform(tokens, parse_number))


def split_spaces(line: Column) -> Column:
    """Split on single spaces and drop the empty tokens."""
    return F.filter(F.split(line, " "), lambda t: t != "")


def parse_vector_text(text: Column) -> Column:
    """Bracketed vector text, two-space or JSON form, to ``array<double>``."""
    return parse_numbers(F.regexp_extract_all(text, F.lit(VECTOR_ITEM_PATTERN), 0))


def is_finite_vector(vec: Column, dim: int) -> Column:
    """True iff ``vec`` is not null, has ``dim`` elements and all are finite numbers."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vec.isNotNull() & (F.size(vec) == dim) & finite, F.lit(False))


def zeros(dim: int) -> Column:
    """A vector of ``dim`` zeros."""
    return F.array_repeat(F.lit(0.0), dim)


def is_zero_vector(vec: Column) -> Column:
    """True iff every component is zero."""
    return F.forall(vec, lambda x: x == 0.0)


def component(vec: Column, i: int) -> Column:
    """Component ``i`` (0-based); null past the end instead of an error."""
    return F.get(vec, i)


def sql_double(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x``."""
    text = repr(float(x))
    return text if "e" in text else text + "D"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sum_sql(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def dot_literal(vec: str, other: Sequence[float]) -> Column:
    """Dot product of column ``vec`` with a constant vector, summed in component order.

    The unrolled sum is written as one SQL expression: a single parse on the
    driver, plain arithmetic inside whole-stage code generation on executors.
    """
    v = _quoted(vec)
    return F.expr(_sum_sql([f"get({v}, {i}) * {sql_double(x)}" for i, x in enumerate(other)]))


def dot(a: str, b: str, dim: int) -> Column:
    """Dot product of two vector columns of length ``dim``, in component order."""
    qa, qb = _quoted(a), _quoted(b)
    return F.expr(_sum_sql([f"get({qa}, {i}) * get({qb}, {i})" for i in range(dim)]))


def distance(a: str, b: str, dim: int) -> Column:
    """Euclidean distance of two vector columns of length ``dim``."""
    qa, qb = _quoted(a), _quoted(b)
    terms = [f"(get({qa}, {i}) - get({qb}, {i})) * (get({qa}, {i}) - get({qb}, {i}))" for i in range(dim)]
    return F.expr(f"sqrt({_sum_sql(terms)})")


def distance_literal(vec: str, other: Sequence[float]) -> Column:
    """Euclidean distance of column ``vec`` to a constant vector."""
    v = _quoted(vec)
    terms = [f"(get({v}, {i}) - {sql_double(x)}) * (get({v}, {i}) - {sql_double(x)})"
             for i, x in enumerate(other)]
    return F.expr(f"sqrt({_sum_sql(terms)})")


def format_vector(vec: Column, separator: str) -> Column:
    """'[' + components joined by ``separator`` + ']'; each reads back as the same double."""
    return F.concat(F.lit("["), F.array_join(vec.cast("array<string>"), separator), F.lit("]"))


def to_sparse(vec: Column) -> Column:
    """Sparse form: size, ascending positions of the non-zero components and their values."""
    idx = F.filter(F.sequence(F.lit(0), F.size(vec) - 1), lambda i: F.get(vec, i) != 0.0)
    return F.struct(F.size(vec).cast("int").alias("size"), idx.cast("array<int>").alias("indices"),
                    F.filter(vec, lambda x: x != 0.0).alias("values"))


def from_sparse(sparse: Column) -> Column:
    """Dense vector from the sparse form."""
    return F.transform(F.sequence(F.lit(0), sparse["size"] - 1),
                       lambda i: F.coalesce(F.get(sparse["values"], F.array_position(sparse["indices"], i) - 1),
                                            F.lit(0.0)))



def to_ml_vector(vec: Column) -> Column:
    """``array<double>`` to an MLlib dense vector, for MLlib estimators."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(vec)


def from_ml_vector(vec: Column) -> Column:
    """An MLlib vector (dense or sparse) to ``array<double>``."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(vec)
