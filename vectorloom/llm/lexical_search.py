"""Rank documents for search texts by the words they share, with a K2-treap.

Terms and documents span a grid whose cells hold what a term adds to a document's score. A
quadtree keeps the largest value of every square and leaves empty squares out. A search
follows the paths of all its terms' rows at once: the sum of their squares' values bounds the
score of a range of documents, ranges with the best bounds are opened first, and those that
can't reach the best documents found so far stay closed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import checkpoint, maybe_broadcast

# Search texts that are looked up together have about this many bytes; more are split into
# blocks, each of which reads the documents again.
BLOCK_BYTES = 8 << 20
# Documents under one treap.
TREAP_DOCS = 16_384
# Grid squares that a search looks at in one step.
_STEP_SQUARES = 1 << 13
_LONG = 1 << 63

# A-Z are lower-cased; of ASCII only letters and digits belong to terms.
_FOLD = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class K2Treap:
    """Largest values of the squares of a grid, level by level from single cells to the whole.

    The last node of each level stands for all empty squares.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        keys = np.zeros(len(rows), np.int64)
        for bit in range(self.height):  # cells of one square get neighbouring keys
            keys |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        self.values, self.children = [np.append(values, 0)], [np.empty((0, 4), np.int64)]
        for _ in range(self.height):
            above = keys >> 2
            first = np.flatnonzero(np.diff(above, prepend=-1))
            children = np.full((len(first) + 1, 4), len(keys))
            children[np.repeat(np.arange(len(first)), np.diff(first, append=len(keys))), keys & 3] = np.arange(len(keys))
            keys, values = above[first], np.maximum.reduceat(values, first) if len(first) else values
            self.values.append(np.append(values, 0))
            self.children.append(children)

    def search(self, rows: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer ``best`` each column whose weighted sum over ``rows`` can be among its best."""
        width = max(1, _STEP_SQUARES // len(rows))
        tops = np.zeros((1, len(rows)), np.int64)
        # Ranges of one size that wait together, those with the best bound first.
        waiting = [(-int(self.values[-1][0] * weights.sum()), 0, self.height, np.zeros(1, np.int64), tops,
                    self.values[-1][tops] @ weights)]
        count = 0
        while waiting and -waiting[0][0] >= best.least:
            _, _, level, columns, nodes, bounds = heapq.heappop(waiting)
            if level == 0:
                best.offer(columns, bounds)
                continue
            order = np.argsort(-bounds)[:np.count_nonzero(bounds >= best.least)]
            chosen, later = order[:width], order[width:]
            if len(later):
                count += 1
                heapq.heappush(waiting, (-int(bounds[later[0]]), count, level, columns[later], nodes[later], bounds[later]))
            lower = rows >> level - 1 & 1
            halves = [self.children[level][nodes[chosen], 2 * lower + half] for half in (0, 1)]
            nodes = np.concatenate(halves)
            columns = np.concatenate([2 * columns[chosen], 2 * columns[chosen] + 1])
            bounds = self.values[level - 1][nodes] @ weights
            keep = bounds >= best.least
            if keep.any():
                count += 1
                heapq.heappush(waiting, (-int(bounds[keep].max()), count, level - 1, columns[keep], nodes[keep], bounds[keep]))


class Best:
    """The ``k`` highest scores so far and their documents; ties go to smaller ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros((2, 0), np.int64)
        self.names = self.ids  # ids of the documents that columns stand for

    def offer(self, columns: np.ndarray, scores: np.ndarray) -> None:
        keep = scores >= self.least
        scores = np.concatenate([self.scores, scores[keep]])
        ids = np.concatenate([self.ids, self.names[columns[keep]]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _postings(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, counts) of every document with a term; ``terms`` lists only those of ``codes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, found, counts = [], [], [], []
            for id_, text in zip(batch["id"], batch["text"]):
                words = terms(text.as_py())
                if words:
                    hits = Counter(map(codes.get, words))
                    hits.pop(None, None)
                    ids.append(id_.as_py())
                    lengths.append(len(words))
                    found.append(list(hits))
                    counts.append(list(hits.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["id", "length", "terms", "counts"])

    return checkpoint(docs.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>"), "postings")


def _impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; long documents need it more often."""
    if 25 * int(lengths.max(initial=0)) * n_docs >= _LONG:
        lengths = lengths.astype(object)
    relative = (75 + 25 * lengths * n_docs // n_terms).astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * relative)


def _search(postings: DataFrame, queries: list[tuple[int, dict[int, int]]], places: np.ndarray, n_docs: int, n_terms: int,
            k: int, treap_docs: int) -> DataFrame:
    """The ``k`` best documents of each task for each query (number, weights by term)."""
    asked = [(number, places[list(weights)], np.array(list(weights.values()), np.int64)) for number, weights in queries if weights]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: Best(k) for number, *_ in asked}
        for part in _chunks(batches, treap_docs):
            part = part.sort_by("length")  # documents of like length have like bounds
            lengths = part["length"].to_numpy()
            held = part["terms"].combine_chunks()
            columns = np.repeat(np.arange(len(part)), np.diff(held.offsets.to_numpy()))
            counts = part["counts"].combine_chunks().flatten().to_numpy()
            treap = K2Treap(places[held.flatten().to_numpy()], columns, _impacts(counts, lengths[columns], n_docs, n_terms))
            for number, rows, weights in asked:
                best[number].names = part["id"].to_numpy()
                treap.search(rows, weights, best[number])
        found = [(number, int(i), int(s)) for number, b in best.items() for i, s in zip(b.ids, b.scores)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["number", "id", "score"])

    return postings.where("id is not null").mapInArrow(work, "number long, id long, score long")


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``rows`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", k: int = 20, block_bytes: int = BLOCK_BYTES, treap_docs: int = TREAP_DOCS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the text of every item.

    Returns ``item``, ``rank`` from 1, ``id`` and ``score``; equal scores go by smaller id. Rare
    terms weigh more, and a term that is repeated adds less each time. Texts are whole; a null
    or empty one has no terms, and items without a term of any document have no rows. Repeated
    documents and items count each on their own. Documents without an id count in all
    frequencies, but can't be found. Other columns are ignored.
    """
    items = checkpoint(items.select(F.monotonically_increasing_id().alias("number"), F.col(item_col).alias("item"),
                                    F.col(item_text_col).alias("text")), "search-texts")
    n_items, n_bytes = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = -(-(n_bytes or 0) // block_bytes) or 1
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        # One block of texts, whose size is bounded.
        texts = items.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").collect()
        wanted = [(row.number, Counter(terms(row.text))) for row in texts]
        codes = {term: code for code, term in enumerate({t for _, counts in wanted for t in counts})}
        postings = _postings(docs, codes)
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("length")).first()
        held = np.zeros(len(codes), np.int64)
        for row in postings.select(F.explode("terms").alias("code")).groupBy("code").count().collect():
            held[row["code"]] = row["count"]
        # Rare terms get neighbouring rows, whose squares are mostly empty and so give close bounds.
        places = np.argsort(np.argsort(held))
        weight = lambda code: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held[code]) + 1)))
        queries = [(number, {codes[t]: n * weight(codes[t]) for t, n in counts.items() if held[codes[t]]}) for number, counts in wanted]
        part = _search(postings, queries, places, n_docs, n_terms, k, treap_docs)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(maybe_broadcast(items.select("number", "item"), n_items, 64), "number").select("item", "rank", "id", "score")
