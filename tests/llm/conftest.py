import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row int, id string"


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs, with further columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, "x", 7, "y") for i, t in rows], SCHEMA)
    return make
