"""Document ranking against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vectorloom.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    docs = [(i, split(t)) for i, t in docs if split(t)]
    n, total = len(docs), sum(len(t) for _, t in docs)
    held = Counter(t for _, terms in docs for t in set(terms))
    out = []
    for item, text in items:
        scores = []
        for i, terms in docs:
            counts, m = Counter(terms), 100 - 25 + 25 * len(terms) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in split(text) if t in held)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"treap_docs": 9, "block_bytes": 40}])
def test_ranks_match_plain_scores(spark, make_docs, options):
    rnd = random.Random(5)
    words = ["é", "İx", "9", "the", "And", "of"] + ["".join(rnd.choices("abcde", k=3)) for _ in range(60)]
    text = lambda n: rnd.choice([" ", "-", "\n", "_"]).join(rnd.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(rnd.randint(1, 40))) for i in range(150)] + [(200, "the the THE " * 3000)]
    docs += [(i, "same abc text") for i in range(300, 330)] + [(7, docs[3][1]), (None, "same abc text"), (400, None), (401, " .")]
    items = [(i, text(8)) for i in range(12)] + [(20, "same text text"), (20, "same text text"), (21, None), (22, "unheard of"), (23, "zzz")]
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, number int")
    got = L.rank_documents(make_docs(docs), table, k=7, **options)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items, 7)


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert L.rank_documents(make_docs([]), items).count() == 0
    assert L.rank_documents(make_docs([(1, "a")]), items.where("item_id = 0")).count() == 0


def test_far_ranges_stay_closed(monkeypatch):
    """Only ranges whose bound reaches the best score are opened."""
    monkeypatch.setattr(L, "_STEP_SQUARES", 2)
    rows, columns = np.arange(64).repeat(64), np.tile(np.arange(64), 64)
    treap = L.K2Treap(rows, columns, np.where(columns == 40, 1000, 1))
    best, seen = L.Best(1), []
    best.names = np.arange(64)
    offer = best.offer
    best.offer = lambda found, scores: (seen.extend(found), offer(found, scores))
    treap.search(np.array([3, 50]), np.array([2, 5]), best)
    assert (best.ids.tolist(), best.scores.tolist()) == ([40], [7000])
    assert sorted(seen) == [40, 41]
