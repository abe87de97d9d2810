"""Merkle trees against one built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vectorloom.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The top over ``nodes``, and for each of them the others on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 16 * 16:a // 16 * 16 + 16]
            beside[i] += run[:a % 16] + run[a % 16 + 1:]
            at[i] = a // 16
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    tops = {source: climb([leaf(r) for r in group]) for source, group in trees.items()}
    root, last = climb([top for top, _ in tops.values()])
    return sorted((str(r[0]), leaf(r), tops[s][0], root, h(*tops[s][1][i], *last[t]))
                  for t, (s, group) in enumerate(trees.items()) for i, r in enumerate(group))


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_match_a_plain_tree(spark, height):
    rows = [(i, "big", f"text {i}") for i in range(700)] + [(i, "edge", "é") for i in range(16)] + [(i, "over", "") for i in range(17)]
    rows += [(1, "one", "x"), (None, None, None), (3, None, "a:b"), (3, None, "a:b"), (3, None, "c"), (7, "", "same"), (-5, "", "x" * 100_000)]
    rows += [(i, f"small {i}", None) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5) \
        .withColumns({"tree": F.lit(1), "position": F.lit("x"), "digest": F.lit(None).cast("string")})
    changed = table.withColumn("arrived", F.when(F.col("doc_id") == 3, F.upper("text")).otherwise(F.col("text")))
    got = manifest.prove_rows(changed, COLUMNS, "source", "doc_id", {"text": "arrived"}, height).collect()
    assert sorted((str(r.id), *r[1:5]) for r in got) == expected(rows)
    # Two of the seven rows with id 3 have no letters to change.
    assert [r.id for r in got if not r.verified] == [3] * 5
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, text string")
    row = manifest.prove_rows(table, COLUMNS, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h()
    assert manifest.prove_rows(table.where("doc_id = 0"), COLUMNS, "source", "doc_id").collect() == []
