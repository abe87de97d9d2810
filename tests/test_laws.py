"""Laws the jobs must keep, checked on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from vectorloom.plans import index_jobs, neighbor_jobs


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_directory_counts_every_index_row_once(spark, small):
    directory = index_jobs.build_sentence_index(spark, small)
    rows = index_jobs.hash_sentence_vectors(spark, small)
    assert directory.agg(F.sum("n")).first()[0] == rows.count()
    assert directory.where("n <= 0").count() == 0
    zero = rows.where(F.forall("vector", lambda x: x == 0.0))
    assert zero.where("hash_code != 0").count() == 0


def test_hashed_join_is_a_subset_of_the_exact_join(spark, small):
    cols = ["id_a", "sentence_a", "id_b", "sentence_b"]
    exact = {tuple(r[c] for c in cols): r.distance for r in neighbor_jobs.exact_similarity_join(spark, small).collect()}
    hashed = neighbor_jobs.lsh_sentence_pairs(spark, small).collect()
    assert hashed
    for r in hashed:
        key = tuple(r[c] for c in cols)
        assert key in exact and abs(exact[key] - r.distance) < 1e-9
    assert all((k[2], k[3], k[0], k[1]) in exact for k in exact)


def test_recall_is_bounded(spark, small):
    rows = neighbor_jobs.search_recall_at_k(spark, small).collect()
    assert rows and all(0 <= r.n_hits <= r.n_exact and 0.0 <= r.recall <= 1.0 for r in rows)


def test_index_merge_is_idempotent(spark, small):
    from vectorloom.session import run_dir
    location = run_dir(spark, "merge_test")
    index_jobs.build_index(spark, small, location)
    before = index_jobs.build_sentence_index(spark, small).agg(F.sum("n")).first()[0]
    once = {tuple(r) for r in index_jobs.update_sentence_index(spark, small, location).collect()}
    twice = {tuple(r) for r in index_jobs.update_sentence_index(spark, small, location).collect()}
    assert once == twice
    assert sum(n for _, n in once) > before
