"""Held-out accuracy of the quality classifier, and what each stage of the pipeline keeps."""

import os
import random

import pytest

import corpus_pipeline
from vectorloom.llm import quality


def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(small() + "/documents.parquet")
    labels = spark.read.parquet(small() + "/labels.parquet")
    model = quality.train_quality(docs, labels.where("doc_id % 4 > 0"), per_round=50)
    test = quality.with_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = [(r.quality_score.both >= 0.5) == (r.quality == 1) for r in test.collect()]
    assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_quality_without_labels_or_text(spark, make_docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality.train_quality(make_docs([(1, "a"), (2, None)]), labels) is None
    assert quality.train_quality(make_docs([]), labels) is None
    assert quality.with_quality(make_docs([(1, "a")]), None).first().quality_score is None


@pytest.fixture
def folder(spark, scratch):
    item = "these are the ten and more words of one question"
    # A short item, here a whole document's text as well, says nothing about where a text comes from.
    spark.createDataFrame([(1, item), (2, "short"), (3, None)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    return scratch, item


def test_stages_on_odd_documents(spark, folder):
    path, item = folder
    rnd = random.Random(2)
    text = lambda: " ".join("".join(rnd.choices("abcdefg", k=5)) for _ in range(60))
    first, second, third = text(), text(), text()
    # The password is made up for the test.
    rows = [(5, first), (2, first), (2, first), (8, "a short " + text()), (3, second + " password=Abcdefgh12345"), (4, third + " " + item),
            (None, text()), (None, text()), (6, None), (7, "")]
    columns = ["doc_id", "text", "lang", "source", "n_chars", "quality_score", "row_key", "secrets"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2, 3) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "quality_score int, row_key int, secrets int")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns and {tuple(r)[5:] for r in docs.collect()} == {(1, 2, 3)}
        kept.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert kept[0] == sorted(str(i) for i, _ in rows)
    assert kept[1] == ["2", "3", "4", "6", "8", "None", "None"]
    assert kept[2] == kept[3] == ["2", "3", "6", "8", "None", "None"]
    masked = docs.where("doc_id = 3").first()
    assert masked.text.endswith(" [secret]") and masked.n_chars == len(masked.text)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, path).select("doc_id").distinct().count() == 5
