import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorloom.operators.pairs import block_pairs, rank_pairs


def frame(spark, vecs, id_col):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], f"{id_col} bigint, _vec array<double>")


@pytest.fixture
def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 4))
    base[10] = base[3]  # an exact duplicate makes a distance tie
    return base


def test_knn_blocks_match_brute_force(spark, vectors):
    left = frame(spark, vectors[:25], "_lid")
    right = frame(spark, vectors, "_rid")
    pairs = block_pairs(left, right, mode="knn", k=3, block_rows=7)
    got = {}
    for r in rank_pairs(pairs, 3, [F.col("_rid")]).collect():
        got.setdefault(r._lid, []).append((r.rank, r._rid))
    for i in range(25):
        d = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        want = sorted(range(len(vectors)), key=lambda j: (d[j], j))[:3]
        assert [j for _, j in sorted(got[i])] == want


def test_self_knn_excludes_the_row(spark, vectors):
    v = frame(spark, vectors, "_rid")
    pairs = block_pairs(v.withColumnRenamed("_rid", "_lid"), v, mode="knn", k=2, exclude_same=True, block_rows=9)
    ranked = rank_pairs(pairs, 2, [F.col("_rid")]).collect()
    assert all(r._lid != r._rid for r in ranked)
    assert {r._rid for r in ranked if r._lid == 3 and r.rank == 1} == {10}


def test_rows_close_together_far_from_zero_emit_few_pairs(spark):
    vecs = 1000 + 1e-3 * np.random.default_rng(3).normal(size=(300, 10))
    pairs = block_pairs(frame(spark, vecs[:20], "_lid"), frame(spark, vecs, "_rid"), mode="knn", k=4, block_rows=300).collect()
    d = np.sqrt(((vecs[:20, None] - vecs[None]) ** 2).sum(-1))
    assert len(pairs) == 80
    assert {(r._lid, r._rid) for r in pairs} == {(i, int(j)) for i in range(20) for j in np.argsort(d[i])[:4]}


def test_threshold_join_matches_brute_force(spark, vectors):
    v = frame(spark, vectors, "_rid")
    pairs = block_pairs(v.withColumnRenamed("_rid", "_lid"), v, mode="join", threshold=2.0, block_rows=8)
    got = {(r._lid, r._rid) for r in pairs.collect()}
    d = np.sqrt(((vectors[:, None, :] - vectors[None, :, :]) ** 2).sum(-1))
    want = {(i, j) for i in range(len(vectors)) for j in range(len(vectors)) if d[i, j] < 2.0}
    assert got == want


def test_grouped_pairs_stay_in_their_group(spark, vectors):
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "_rid bigint, _vec array<double>, g int")
    pairs = block_pairs(df.withColumnRenamed("_rid", "_lid"), df, mode="join", threshold=10.0,
                        group_cols=["g"], block_rows=5)
    assert all(a % 3 == b % 3 for a, b in ((r._lid, r._rid) for r in pairs.collect()))
    assert pairs.count() == sum(1 for i in range(60) for j in range(60) if i % 3 == j % 3
                                and np.linalg.norm(vectors[i] - vectors[j]) < 10.0)
