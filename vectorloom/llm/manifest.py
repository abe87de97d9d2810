"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves. Within each tree, 16 nodes in a row are hashed into the node above them
until one is left, and the trees' tops are joined in the same way. A row's proof holds the
nodes beside its way up, so anyone with the root can check that row alone.

A superblock is a run of 4096 leaves. Each is reduced to its top by one task, the tops are
treated like leaves again, and then every superblock meets the outer nodes that its proofs
need. No task ever holds more than one superblock, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.operators.frequent import join_frequent
from vectorloom.session import checkpoint, fits_broadcast, maybe_broadcast

FANOUT = 16
SUPERBLOCK_LEVELS = 3
DIGEST_CHARS = 64
_ROW_BYTES = 256
# A node's way up: for each level its place among the nodes hashed together, and the others' digests.
_PATH = "places array<int>, others array<string>"


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; a null is a dash."""
    def framed(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position`` from 0 and ``size`` within each ``tree``, in the given order; stored.

    Rows are sorted over all workers, so a tree may span any number of them.
    """
    keys = ["tree", *order]
    # Rows whose keys are equal keep one order as well if a lost task runs again.
    ties = [c for c in rows.columns if c not in keys]
    at = checkpoint(rows.repartitionByRange(*keys, *ties).sortWithinPartitions(*keys, *ties)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    worker = F.shiftright("at", 33)
    runs = at.groupBy("tree", worker.alias("worker")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    runs = checkpoint(runs.select("tree", "worker", F.sum("n").over(tree).alias("size"),
                                  (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "leaf-runs")
    return at.withColumn("worker", worker).join(maybe_broadcast(runs, runs.count(), _ROW_BYTES), ["tree", "worker"]) \
        .withColumn("position", F.col("at") + F.col("shift")).drop("at", "worker", "shift")


def levels(digests: list[str], size: int, height: int) -> list[str]:
    """The nodes of a superblock level by level, each level as one string of digests.

    A tree of at most one superblock ends with its single top; in a larger one every
    superblock is reduced by ``height`` levels.
    """
    found = ["".join(digests)]
    while len(found[-1]) > DIGEST_CHARS or size > FANOUT ** height and len(found) <= height:
        below, width = found[-1], FANOUT * DIGEST_CHARS
        found.append("".join(digest(below[i:i + width]) for i in range(0, len(below), width)))
    return found


def way_up(found: list[str], at: int) -> tuple[list[int], list[str]]:
    """Places and other digests on the way from node ``at`` of the lowest level to the top."""
    places, others = [], []
    for nodes in found[:-1]:
        run, place = divmod(at, FANOUT)
        beside = nodes[run * FANOUT * DIGEST_CHARS:(run + 1) * FANOUT * DIGEST_CHARS]
        places.append(place)
        others.append(beside[:place * DIGEST_CHARS] + beside[(place + 1) * DIGEST_CHARS:])
        at = run
    return places, others


def fold(node: str, places: list[int], others: list[str]) -> str:
    """The root that a node leads to along its way up."""
    for place, beside in zip(places, others):
        node = digest(beside[:place * DIGEST_CHARS] + node + beside[place * DIGEST_CHARS:])
    return node


def _by_superblock(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {FANOUT ** height}"))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of every superblock, as the nodes of a smaller tree."""

    def top(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        size = int(group["size"].iloc[0])
        found = levels(list(group.sort_values("position")["digest"]), size, height)
        return pd.DataFrame([(*key, -(-size // FANOUT ** height), found[-1])])

    return checkpoint(_by_superblock(nodes, height).select("tree", "block", "position", "size", "digest")
                      .groupBy("tree", "block").applyInPandas(top, "tree string, position long, size long, digest string"), "superblock-tops")


def _ways_up(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, position, top, places, others) of every node in its own tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    if largest <= 1:
        return nodes.select("tree", "position", F.col("digest").alias("top"), F.expr("cast(array() as array<int>)").alias("places"),
                            F.expr("cast(array() as array<string>)").alias("others"))
    outer = _ways_up(_tops(nodes, height), height)

    def join(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        found = levels(list(nodes["digest"]), int(nodes["size"].iloc[0]), height)
        above = outer.iloc[0]
        ways = [way_up(found, i) for i in range(len(nodes))]
        return pd.DataFrame({"tree": nodes["tree"], "position": nodes["position"], "top": above["top"],
                             "places": [p + list(above["places"]) for p, _ in ways],
                             "others": [o + list(above["others"]) for _, o in ways]})

    return checkpoint(_exchange(nodes, outer, height).applyInPandas(join, f"tree string, position long, top string, {_PATH}"), "outer-nodes")


def _exchange(nodes: DataFrame, outer: DataFrame, height: int):
    """Every superblock of ``nodes`` beside the way up of its top."""
    outer = outer.withColumnRenamed("position", "block")
    return _by_superblock(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))


def prove_rows(rows: DataFrame, columns: list[str], tree_col: str, order_col: str,
               received: Mapping[str, str] | None = None, height: int = SUPERBLOCK_LEVELS) -> DataFrame:
    """Root and proof for every row, and whether the row as received still leads to that root.

    ``columns`` are hashed into the leaves, one tree for each value of ``tree_col`` (null is
    one too) in the order of ``order_col``. ``received`` names, for columns that were
    transferred or stored elsewhere, the column that holds the value found there. Returns one
    row for each input row: ``id`` (``order_col``), ``leaf``, ``subroot`` (top of its tree),
    ``root``, ``proof_sha256`` (digest of all nodes of the proof), ``folded_root`` (reached
    from the received values) and ``verified``. Trees are ordered with null first, then by
    bytes; null ids come first in a tree, and equal ids go by their digests, so repeated rows
    are leaves of their own. An empty table has no rows; other columns are ignored.
    """
    found = [(received or {}).get(c, c) for c in columns]
    # Null sorts before all names, and a prefix keeps it apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = checkpoint(rows.select(tree.alias("tree"), F.col(order_col).alias("id"), row_digest(columns).alias("digest"),
                                    row_digest(found).alias("found")), "leaves")
    leaves = placed(leaves, ["id"])
    within = _ways_up(_tops(leaves, height), height)

    tops = within.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    tops = checkpoint(placed(tops, ["name"]), "tree-tops")
    across = _ways_up(tops, height).join(tops.select("position", "name"), "position") \
        .select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("places").alias("last_places"),
                F.col("others").alias("last_others"))
    n_trees = tops.count()
    # A way up holds at most 15 digests for each level.
    outer = within.join(F.broadcast(across), "tree") if fits_broadcast(n_trees, 16 << 10) else join_frequent(within, across, "tree")
    outer = outer.select("tree", "position", F.col("top").alias("subroot"), "root", F.concat("places", "last_places").alias("places"),
                         F.concat("others", "last_others").alias("others"))

    def prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("position")
        nodes = levels(list(leaves["digest"]), int(leaves["size"].iloc[0]), height)
        above = outer.iloc[0]
        last = "".join(above["others"])
        ends: dict[str, str] = {}  # many rows reach the same top of the superblock
        proofs, roots = [], []
        for at, found in enumerate(leaves["found"]):
            places, others = way_up(nodes, at)
            proofs.append(digest("".join(others) + last))
            top = fold(found, places, others)
            if top not in ends:
                ends[top] = fold(top, above["places"], above["others"])
            roots.append(ends[top])
        return pd.DataFrame({"id": leaves["id"], "leaf": leaves["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": roots, "verified": [r == above["root"] for r in roots]})

    kind = dict(leaves.dtypes)["id"]
    return _exchange(leaves, outer, height).applyInPandas(
        prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
