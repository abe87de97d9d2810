import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorloom.functions.vectors import distance_literal, from_ml_vector, to_ml_vector
from vectorloom.sources.files import list_files, uploads_from_folder
from vectorloom.sources.tables import read_csv_table


def test_file_inventory_and_folder_uploads(spark, scratch):
    os.makedirs(scratch + "/in/sub")
    # Made-up file contents for the test.
    with open(scratch + "/in/a.png", "wb") as f:
        f.write(b"abc")
    with open(scratch + "/in/sub/b.txt", "wb") as f:
        f.write(b"hello")
    files = {r.name: r.length for r in list_files(spark, scratch + "/in").collect()}
    assert files == {"a.png": 3, "b.txt": 5}
    assert [r.name for r in list_files(spark, scratch + "/in", "*.png").collect()] == ["a.png"]
    ups = {r.file_name: r for r in uploads_from_folder(spark, scratch + "/in").collect()}
    assert bytes(ups["a.png"].content) == b"abc" and ups["a.png"].upload_id != ups["b.txt"].upload_id


def test_csv_reader_keeps_declared_types(spark, scratch):
    with open(scratch + "/t.csv", "w", encoding="utf-8") as f:
        f.write('id,label\n007," x "\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])
    row = read_csv_table(spark, scratch + "/t.csv", schema).first()
    assert (row.id, row.label) == ("007", " x ")


def test_distance_to_a_constant_and_ml_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],)], "vector array<double>")
    row = df.select(distance_literal("vector", [0.0, 0.0]).alias("d"),
                    from_ml_vector(to_ml_vector(F.col("vector"))).alias("back")).first()
    assert row.d == 5.0 and row.back == [3.0, 4.0]
