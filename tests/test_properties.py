"""Property tests: each generated example is one batch of rows, so one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vectorloom.functions.vectors import format_vector, parse_vector_text

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(finite, min_size=1, max_size=12), min_size=1, max_size=40))
def test_format_then_parse_is_identity(spark, vectors):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, v array<double>")
    out = df.select("i", "v",
                    parse_vector_text(format_vector(F.col("v"), "  ")).alias("csv"),
                    parse_vector_text(format_vector(F.col("v"), ", ")).alias("json")).collect()
    for r in out:
        assert r.csv == r.v and r.json == r.v
