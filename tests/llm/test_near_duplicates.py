"""Fingerprints, masks and groups against brute force."""

import itertools
import random

import xxhash

from vectorloom.llm import simhash
from vectorloom.llm.components import connected


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "Ä one\ttwo  THREE four\x0bfive one two three"
    words = "Ä one two three four five one two three".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2 ** 64 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") % 2 ** 64 == xxhash.xxh64_intdigest(b"a b", 42)


def test_some_mask_leaves_out_any_three_bits():
    masks = simhash.covering_masks(3)
    for bits in itertools.combinations(range(0, 64, 3), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)
    assert all(28 <= mask.bit_count() <= 36 for mask in masks)


def test_links_connect_as_all_pairs_do(spark):
    rnd = random.Random(5)
    codes = set()
    for _ in range(12):
        code = rnd.getrandbits(64)
        for _ in range(12):  # a chain of small steps, far from its start in the end
            codes.add(code)
            for bit in rnd.sample(range(64), rnd.choice([1, 3, 4])):
                code ^= 1 << bit
    signed = [c - 2 ** 64 if c >> 63 else c for c in codes]
    want = {c: c for c in signed}
    for _ in codes:
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) % 2 ** 64).bit_count() <= 3:
                want[a] = want[b] = min(want[a], want[b])
    distinct = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    for bucket_rows in (8192, 4):  # the second splits buckets again
        roots = {r.node: r.root for r in connected(simhash.near_links(distinct, bucket_rows=bucket_rows)).collect()}
        assert {c: roots.get(c, c) for c in signed} == want


def test_groups_of_odd_documents(make_docs):
    docs = [(9, "a b c d"), (3, "A  b c d"), (5, None), (4, ""), (None, "a b c d"), (7, "something else here now"),
            (7, "something else here now"), (None, "nobody knows the id of this")]
    got = simhash.near_duplicates(make_docs(docs)).collect()
    assert sorted((str(r.id), str(r.component)) for r in got) == sorted(
        [("9", "3"), ("3", "3"), ("5", "4"), ("4", "4"), ("None", "3"), ("7", "7"), ("7", "7"), ("None", "None")])
    assert simhash.near_duplicates(make_docs([])).count() == 0
