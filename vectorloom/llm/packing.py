"""Pack documents into token sequences by harmonic size classes.

A class holds the pieces of at most capacity / n tokens, and each of its sequences takes
exactly n of them. Whether a piece fits never depends on other pieces, so every worker
fills its own sequences and no row is shuffled.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.tokenizer import tokenizer

SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_BATCH_ROWS = 20_000
# Sequence numbers of different workers never meet.
_SEQUENCES_PER_WORKER = 1 << 36


def cut(n_tokens: int, capacity: int, smallest: int) -> list[int]:
    """Lengths that sum to ``n_tokens``: full sequences, then halves, quarters and so on, then a rest.

    Pieces of exactly capacity / 2^i fill their sequences without padding. The rest, of at
    most ``smallest`` tokens, stays whole.
    """
    lengths = [capacity] * (n_tokens // capacity)
    left, size = n_tokens % capacity, capacity // 2
    while left > smallest:
        if left >= size:
            lengths.append(size)
            left -= size
        size //= 2
    return lengths + [left] * (left > 0)


class HarmonicPacker:
    """Gives pieces a sequence and an offset; keeps only the open sequence of each class."""

    def __init__(self, capacity: int, worker: int):
        self.capacity = capacity
        self.next_id = worker * _SEQUENCES_PER_WORKER
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple, length: int) -> Iterator[tuple]:
        size = 1 << (length - 1).bit_length()
        pieces = self.open[size]
        pieces.append((piece, length))
        if len(pieces) == self.capacity // size:
            yield from self._close(pieces)
            pieces.clear()

    def finish(self) -> Iterator[tuple]:
        """Close what is left: first the largest power of two of each class, then the next."""
        for pieces in self.open.values():
            while pieces:
                n = 1 << len(pieces).bit_length() - 1
                yield from self._close(pieces[:n])
                del pieces[:n]

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece, length in pieces:
            yield (*piece, self.next_id, offset)
            offset += length
        self.next_id += 1


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, smallest: int = 16, end_id: int = 0) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, as pieces with a place in some sequence.

    ``capacity`` and ``smallest`` are powers of two. Returns one row per piece: ``id``,
    ``start`` (ids of its document before it), ``length``, ``ids`` (four little-endian bytes
    each), ``doc_tokens``, ``sequence_id`` and ``offset``. A null or empty text is the end id
    alone; repeated rows are packed each on its own; other columns are ignored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir).ids
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId())
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                if sys.byteorder == "big":
                    ids.byteswap()
                total, start = len(ids), 0
                for length in cut(total, capacity, smallest):
                    piece = (doc, start, length, ids[start:start + length].tobytes(), total)
                    rows.extend(packer.add(piece, length))
                    start += length
                if len(rows) > _BATCH_ROWS:
                    yield _batch(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(work, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    long = pa.int64()
    types = {"id": long, "start": long, "length": long, "ids": pa.binary(), "doc_tokens": long, "sequence_id": long,
             "offset": long}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types.values())],
                                      names=list(types))
