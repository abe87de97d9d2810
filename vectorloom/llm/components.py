"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.operators.frequent import join_frequent
from vectorloom.session import checkpoint

def connected(links: DataFrame) -> DataFrame:
    """For links (a, b) of longs: each node with the smallest node it can reach, as (node, root).

    Every step ties a node's larger neighbours to its smallest one, then does the same for
    its smaller neighbours, which shortens all chains until only stars are left. Each step
    is stored, so a lost executor costs no more than one step.
    """
    edges = checkpoint(_ordered(links).distinct(), "components")
    state = _state(edges)
    while state["n"]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _tie(_ordered(larger).distinct())
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(smaller.select("a", F.col("least").alias("b")))
        edges = checkpoint(_ordered(smaller).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link from its larger to its smaller end; loops are dropped."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _tie(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of node ``a`` and all its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return join_frequent(edges, smallest, "a")


def _state(edges: DataFrame) -> dict:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
    return row.asDict()
