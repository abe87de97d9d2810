import random

import numpy as np
from vectorloom.sources.word_vectors import load_vocabulary, read_word_vector_file, write_word_vector_file


def test_file_reads_back_unchanged(spark, scratch):
    rnd = random.Random(2)
    vectors = {w: [rnd.gauss(0, 10 ** rnd.randint(-9, 3)) for _ in range(100)] for w in ("b", "词", "a", "10", "Z")}
    write_word_vector_file(spark.createDataFrame(list(vectors.items()), "word string, vector array<double>"), scratch + "/file")
    lines = read_word_vector_file(spark, scratch + "/file")
    assert lines.where("line_no = 1").first().line == "5 100"
    assert {r.word: r.vector for r in load_vocabulary(lines).collect()} == vectors
