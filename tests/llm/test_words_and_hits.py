"""Benchmark hits and license phrases against brute force, with odd texts."""

import re

from vectorloom.llm import decontaminate, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen"
DOCS = [(1, None), (2, ""), (3, " .,;"), (4, f"Before it {ITEM.upper()}, after. " + ITEM), (4, "short ITEM here"),
        (None, "x " + " ".join(ITEM.split()[2:12])), (6, " ".join(ITEM.split()[:9])), (7, "É short item here é"),
        (8, "word " * 3000 + "lone " + ITEM + " end"), (8, "word " * 3000 + "lone " + ITEM + " end"), (9, "same same same same")]
ITEMS = [(10, ITEM), (11, ITEM), (12, "short item"), (13, None), (14, "..."), (15, "lone"), (16, "same same")]


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, items = words(text), set(), set()
    for item, t in ITEMS:
        w = words(t)
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            for s in range(len(own) - n + 1):
                if own[s:s + n] == w[a:a + n]:
                    hit |= set(range(s, s + n))
                    items.add(str(item))
    return len(own), len(hit), sorted(items)


def test_contamination_matches_brute_force(spark, make_docs):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block_rows in (2_000_000, 5):
        got = decontaminate.contamination(make_docs(DOCS), bench, block_rows=block_rows).collect()
        assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in got) == \
            sorted((str(i), *expected(t)) for i, t in DOCS)


def test_documents_shorter_than_an_item(spark, make_docs):
    nine = " ".join(ITEM.split()[:9])
    bench = spark.createDataFrame([(1, "lone"), (2, "short item"), (3, nine), (4, ITEM)], "item_id long, text string")
    got = decontaminate.contamination(make_docs([(1, "short"), (2, nine), (3, "lone")]), bench).collect()
    assert sorted((r.id, r.n_words, r.n_hit, r["items"]) for r in got) == [(1, 1, 0, []), (2, 9, 9, ["3"]), (3, 1, 1, ["1"])]


def test_contamination_of_empty_tables(spark, make_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(make_docs([]), bench).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(make_docs([(1, ITEM)]), bench).collect()] == [0]


def test_licenses(make_docs):
    notice = license_scan.NOTICES["bsd"][0].split()
    docs = [(1, "The MIT License. the mit license"), (2, None), (3, ""), (3, "cc-by-nc"),
            (4, "Apache License, Version 2.0 and The MIT Licenses"), (5, " ".join(notice[:9] + ["oddly"] + notice[9:])),
            (6, "redistribution and use in"), (None, "cc by nc cc by nc"),
            (7, "Released under the MIT License, or under the mit license")]
    got = {(r.id, r.n_words): r for r in license_scan.license_matches(make_docs(docs)).collect()}
    places = {key: [tuple(p) for p in r.places] for key, r in got.items()}
    assert len(got) == len(docs)
    assert places[7, 10] == [(1, "mit"), (6, "mit")] and got[7, 10].labels == ["mit"] and got[7, 10].score == 1
    # The name alone is no phrase, but still names the license.
    assert places[1, 6] == [] and got[1, 6].labels == ["mit"] and got[1, 6].score == 1
    assert places[3, 3] == [(0, "cc-by-nc")] and places[None, 6] == [(0, "cc-by-nc"), (3, "cc-by-nc")]
    assert places[4, 9] == [(0, "apache-2")] and got[2, 0].labels == []
    assert got[5, len(notice) + 1].labels == ["bsd"] and got[5, len(notice) + 1].score >= 0.8
    assert got[6, 4].labels == [] and got[6, 4].score < 0.8
    assert license_scan.license_matches(make_docs([])).count() == 0


def test_any_paragraph_of_a_license_is_found(make_docs):
    quotes = {1: ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
                         "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
              2: ("bsd", "* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                         "following disclaimer."),
              3: ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                              "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
              4: ("", "The software is provided to all who ask, with a warranty.")}
    docs = make_docs([(i, f"some words before {text} and after") for i, (_, text) in quotes.items()])
    got = {r.id: ",".join(r.labels) for r in license_scan.license_matches(docs).collect()}
    assert got == {i: label for i, (label, _) in quotes.items()}
