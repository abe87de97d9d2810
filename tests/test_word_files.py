from vectorloom.sources.stopwords import load_stopwords
from vectorloom.sources.word_vectors import (load_feature_vectors, load_vocabulary, load_word_vectors,
                                             word_vector_file_check)

LINES = [(1, "3 3"), (2, "cat 1 0 0 "), (3, "dog 0 1 0"), (4, "cat 2 0 0 ")]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_word_vectors_keep_every_component(spark):
    rows = {r.line_no: r for r in load_word_vectors(lines_df(spark), dim=3).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[3].vector == [0.0, 1.0, 0.0] and rows[3].is_valid


def test_feature_rows_fill_broken_lines(spark):
    rows = {r.line_no: r for r in load_feature_vectors(lines_df(spark), dim=3).collect()}
    assert len(rows) == 4
    assert rows[1].vector == [0.0, 0.0, 0.0] and rows[1].is_filled
    assert rows[2].vector == [1.0, 0.0, 0.0] and not rows[2].is_filled


def test_vocabulary_last_valid_line_wins(spark):
    extra = LINES + [(5, "dog nan 1 0"), (6, "bird 1  2 3")]
    vocab = {r.word: r for r in load_vocabulary(lines_df(spark, extra), dim=3).collect()}
    assert set(vocab) == {"cat", "dog", "bird"}
    assert vocab["cat"].vector == [2.0, 0.0, 0.0] and vocab["cat"].line_no == 4
    assert vocab["dog"].line_no == 3
    assert vocab["bird"].vector == [1.0, 2.0, 3.0]


def test_file_check_statuses(spark):
    rows = [(1, "2 3"), (2, "a 1 2 3"), (3, "b 1"), (4, "c 1 x 3"), (5, "d 1 2"), (6, "a 4 5 6"),
            (7, "e nan 1 2")]
    got = {r.line_no: (r.word, r.status, r.n_values)
           for r in word_vector_file_check(lines_df(spark, rows), dim=3).collect()}
    assert got == {1: (None, "header", 0), 2: ("a", "superseded", 3), 3: ("b", "short", 1),
                   4: ("c", "bad_number", 3), 5: ("d", "wrong_length", 2), 6: ("a", "ok", 3),
                   7: ("e", "bad_number", 3)}


def test_stopwords_accept_crlf(spark):
    rows = [(1, "the\r"), (2, "the"), (3, "THE"), (4, "the "), (5, ""), (6, "\r")]
    got = sorted(r.word for r in load_stopwords(lines_df(spark, rows)).collect())
    assert got == ["", "THE", "the", "the "]
