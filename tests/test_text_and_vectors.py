import math

from pyspark.sql import functions as F

from vectorloom.functions.text import clean_line, doc_id, folder, strip_one_cr, tokens
from vectorloom.functions.vectors import (format_vector, from_sparse, is_finite_vector, parse_number,
                                          parse_vector_text, to_sparse)


def test_clean_lines_of_a_crlf_file(spark):
    lines = ["x,y\r", "", "x,y", "l\rm", 'say "hi"']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(clean_line("line")).collect()]
    assert got == ["x，y", "", "x，y", "lm", "say ＂hi＂"]
    assert len(set(got)) == 4


def test_doc_id_and_folder(spark):
    paths = ["/a/b/007.txt", "/a/a.txt.txt", "/a/b.TXT", "/c/noext", "plain.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = df.select(doc_id("path"), folder("path")).collect()
    assert [r[0] for r in rows] == ["007", "a", "b.TXT", "noext", "plain"]
    assert [r[1] for r in rows] == ["/a/b", "/a", "/a", "/c", ""]


def test_tokens_split_on_marks_and_keep_cjk_runs(spark):
    decomposed = "café au-lait 貓狗x1 ²½"
    df = spark.createDataFrame([(decomposed,), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(tokens("s")).collect()]
    assert got[0] == ["cafe", "au", "lait", "貓狗x1", "²½"]
    assert got[1] == []
    assert got[2] is None


def test_strip_one_cr(spark):
    df = spark.createDataFrame([("the\r",), ("the\r\r",), ("\r",), ("the ",)], "s string")
    assert [r[0] for r in df.select(strip_one_cr(F.col("s"))).collect()] == ["the", "the\r", "", "the "]


def test_number_parsing_is_strict(spark):
    toks = ["1.5", "-2", "1e-05", ".5", "1.", "nan", "-INF", "Infinity", "1d", "0x1p3", "−0.5", "0.12.5", "NULL", ""]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got[:5] == [1.5, -2.0, 0.00001, 0.5, 1.0]
    assert math.isnan(got[5]) and got[6] == float("-inf") and got[7] == float("inf")
    assert got[8:] == [None] * 6


def test_vector_texts_parse_alike(spark):
    texts = ["[1.0  -2.5]", "[1.0, -2.5]", "[1e-05  0.0]", "[]", "[1.0  x]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    vec = parse_vector_text(F.col("t"))
    rows = df.select(vec.alias("v"), is_finite_vector(vec, 2).alias("ok")).collect()
    assert [r.v for r in rows] == [[1.0, -2.5], [1.0, -2.5], [0.00001, 0.0], [], [1.0, None], None]
    assert [r.ok for r in rows] == [True, True, True, False, False, False]


def test_format_then_parse_is_identity(spark):
    vals = [0.1, -1e-05, 1.2345678901234567e-300, 3.0, -0.0, 123456789.125]
    df = spark.createDataFrame([(vals,)], "v array<double>")
    for sep in ("  ", ", "):
        text = format_vector(F.col("v"), sep)
        back = df.select(parse_vector_text(text)).first()[0]
        assert back == vals


def test_sparse_round_trip(spark):
    df = spark.createDataFrame([([1.0, 0.0, 3.0],), ([0.0, 0.0],)], "v array<double>")
    rows = df.select(to_sparse(F.col("v")).alias("s")).select("s", from_sparse(F.col("s")).alias("d")).collect()
    assert rows[0].s.size == 3 and rows[0].s.indices == [0, 2] and rows[0].s.values == [1.0, 3.0]
    assert rows[0].d == [1.0, 0.0, 3.0]
    assert rows[1].s.indices == [] and rows[1].d == [0.0, 0.0]
