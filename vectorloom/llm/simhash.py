"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

For a radius r, 2^(r+1) - 1 bit masks are built so that for any r bit positions some mask
leaves all of them out. Two fingerprints that differ in at most r bits are therefore equal
under some mask: no near pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.components import connected
from vectorloom.operators.frequent import join_frequent
from vectorloom.session import checkpoint, maybe_broadcast

SEED = 42
BITS = 64
# Larger buckets are split by further masks over the bits that their first mask leaves out.
BUCKET_ROWS = 8192
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs between ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([words])
    else:
        shingles = zip(*[words[i:] for i in range(shingle)])
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, row_key, fingerprint) of every row; row_key is a hash of id and text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
                       of(F.col(text_col)).alias("fingerprint"))


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """Masks over the given bit positions such that any ``radius`` of them are all left out of some mask.

    Position i gets a non-zero vector of radius + 1 bits; mask v holds the positions whose
    vector has an odd product with v. Any ``radius`` vectors leave a v orthogonal to them all.
    """
    positions = list(range(BITS)) if positions is None else positions
    vectors = (1 << radius + 1) - 1
    return [sum(1 << p for i, p in enumerate(positions) if (1 + i % vectors & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _forest(group: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all members of a bucket that are within reach, one for each joined member.

    Each member is tied straight to the smallest one it can reach inside the bucket, however
    many steps away. Chains of near texts thus stay short when buckets are put together.
    """
    left = np.sort(group.astype(np.int64)).view(np.uint64)
    links, queue, root = [], [], 0
    while len(left) or queue:
        if not queue:
            root = int(left[0].view(np.int64))
            queue.append(left[0])
            left = left[1:]
        node = queue.pop()
        near = np.bitwise_count(left ^ node) <= radius
        if near.any():
            found = left[near]
            links += [(int(x), root) for x in found.view(np.int64)]
            queue += list(found)
            left = left[~near]
    return links


def near_links(distinct: DataFrame, radius: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints connected by steps of ``radius`` bits or fewer.

    ``distinct`` holds each fingerprint once. A bucket yields at most one link for each member.
    A bucket over ``bucket_rows`` goes to the next level, where masks over its free bits split
    it again; after three levels so few bits are free that no bucket can be large.
    """
    spark = distinct.sparkSession

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(groups: pd.Series) -> pd.Series:
        return pd.Series([_forest(g, radius) for g in groups])

    masks = covering_masks(radius)
    rows = distinct.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = checkpoint(rows.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
        large = sizes.where(F.col("n") > bucket_rows).select("mask", "bits")
        n_large = large.count()
        large = maybe_broadcast(large, n_large, 64)
        small = rows.join(large, ["mask", "bits"], "left_anti") if n_large else rows
        groups = small.join(sizes, ["mask", "bits"], "left_semi") \
            .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("group"))
        found = groups.select(F.explode(forest("group")).alias("link")).select("link.*")
        links = found if links is None else links.unionByName(found)
        if not n_large:
            return links
        deeper = {m: [m | sub for sub in covering_masks(radius, [p for p in range(BITS) if not m >> p & 1])] for m in masks}
        table = spark.createDataFrame([(_signed(m), [_signed(x) for x in sub]) for m, sub in deeper.items()],
                                      "mask long, masks array<long>")  # its size depends on the radius alone
        rows = checkpoint(rows.join(large, ["mask", "bits"], "left_semi").join(F.broadcast(table), "mask")
                          .select("fingerprint", F.explode("masks").alias("mask")), "large-buckets")
        masks = sorted({m for sub in deeper.values() for m in sub})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns one row per input row: ``id``, ``row_key`` (a hash of id and text), ``fingerprint``
    (long) and ``component``, the smallest id of its group. Null, empty and blank texts share
    fingerprint zero and are linked like any other. Equal fingerprints are compared once,
    however many rows have them; null ids never name a group unless it has no other id.
    """
    rows = checkpoint(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = checkpoint(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = join_frequent(grouped.select("root", "fingerprint"), least, "root").select("fingerprint", "component")
    return join_frequent(rows, named, "fingerprint").select("id", "row_key", "fingerprint", "component")
