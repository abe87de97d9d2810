"""Exact top-k search by inner product with a KD-tree in every shard.

Each shard splits its vectors at medians and keeps a tight box around each half. For a
query, a box bounds the best product inside it, so the search opens boxes from the best
bound down and stops once no box can beat the k-th product found. One shard is searched
first, and the k-th product of each query travels on to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import checkpoint

LEAF_ROWS = 128
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
_FOUND = "query long, query_id long, id long, score {kind}"


class KDTree:
    """Median splits over an array of vectors; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        level = [np.arange(len(vectors))]
        self.rows = list(level)
        while len(level[0]) > LEAF_ROWS:
            level = [half for part in level for half in self._halves(part)]
            self.rows += level
        self.first_leaf = len(self.rows) - len(level)
        self.low = np.array([vectors[r].min(0) for r in self.rows], np.float64)
        self.high = np.array([vectors[r].max(0) for r in self.rows], np.float64)
        self.least_id = np.array([ids[r].min() for r in self.rows])

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split at the median of the widest component."""
        widest = np.ptp(self.vectors[rows], axis=0).argmax()
        middle = (len(rows) + 1) // 2
        order = rows[np.argpartition(self.vectors[rows, widest], middle - 1)]
        return [order[:middle], order[middle:]]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector in a node's box has a larger product with the query than this."""
        queries = queries.astype(np.float64)
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return bound + 1e-9 * (np.abs(queries) @ np.maximum(np.abs(self.low), np.abs(self.high)).T)

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, own_id: int, kth: float) -> list[tuple]:
        """The k best (score, id), ties to smaller ids, among those of at least ``kth``."""
        best: list[tuple] = []  # a heap with the worst first: (score, -id)
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= kth:
            bound, node = heapq.heappop(nodes)
            if len(best) == k and -bound == best[0][0] and self.least_id[node] > -best[0][1]:
                continue
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= kth:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            keep = (scores >= kth) & (ids != own_id)
            scores, ids = scores[keep], ids[keep]
            for i in np.lexsort((ids, -scores))[:k]:
                if len(best) < k:
                    heapq.heappush(best, (scores[i], -ids[i]))
                elif (scores[i], -ids[i]) > best[0]:
                    heapq.heapreplace(best, (scores[i], -ids[i]))
            if len(best) == k:
                kth = max(kth, best[0][0])
        return [(score, -negative) for score, negative in best]


def _search(vectors: DataFrame, queries: DataFrame, k: int, kind: str) -> DataFrame:
    """The k best of each shard for each query; blocks of queries meet shards, one task a pair."""

    def work(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query", "query_id", "id", "score"]
        if shard.empty or block.empty:
            return pd.DataFrame(columns=columns)
        tree = KDTree(np.stack(shard["vector"]), shard["id"].to_numpy())
        asked = np.stack(block["vector"])
        bounds = tree.bounds(asked)
        kths = block["kth"].fillna(-np.inf)
        found = [(number, own, i, score)
                 for number, own, query, bound, kth in zip(block["row"], block["id"], asked, bounds, kths)
                 for score, i in tree.search(query, bound, k, own, kth)]
        return pd.DataFrame(found, columns=columns)

    blocks = queries.select("size", "block").distinct()
    shards = vectors.select("size", "shard").distinct()
    keys = ["size", "shard", "block"]
    left = vectors.drop("block").join(F.broadcast(blocks), "size").select(*keys, "id", "vector")
    # New column identities, since both sides come from one table.
    right = queries.drop("shard").join(F.broadcast(shards), "size") \
        .select(*[F.col(c).alias(c) for c in (*keys, "row", "id", "vector", "kth")])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(work, _FOUND.format(kind=kind))


def top_products(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                 shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets the condition ``queries``.

    A query is compared with every row that has another id. Ties go to the smaller id.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; queries with no partner have
    no rows. Rows whose id or vector is null, empty or holds a null or non-finite component
    take no part; vectors are only compared with those of their length; repeated rows count
    each on its own. Vectors of longs are multiplied exactly.
    """
    kind = dict(vectors.dtypes)[vector_col].removeprefix("array<").removesuffix(">")
    kind = "long" if kind == "bigint" else "double"
    sound = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"),
        F.size(vector_col).alias("size"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row"))
    rows = checkpoint(rows, "search-vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-n_queries // query_rows) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))) \
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "row"), F.lit(blocks)))
    asked = rows.where("asks")

    first = checkpoint(_search(rows.where("shard = 0"), asked.withColumn("kth", F.lit(None).cast("double")), k, kind),
                       "search-first")
    found = first
    if shards > 1:
        kths = first.groupBy(F.col("query").alias("row")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
        found = first.unionByName(_search(rows.where("shard > 0"), asked.join(kths, "row", "left"), k, kind))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
