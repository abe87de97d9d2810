"""Exact search, web archives and address rules."""

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from vectorloom.llm import product_search, url_filter, warc


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(product_search, "LEAF_ROWS", 8)
    rnd = np.random.default_rng(1)
    vectors = {i: [int(x) for x in rnd.integers(-9, 9, 5)] for i in range(300)} | {i: [3, 3, 3, 3, 3] for i in range(300, 360)}
    odd = [(400, None), (401, [1, None, 2, 3, 4]), (None, [9, 9, 9, 9, 9]), (402, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<long>")
    for shard_rows in (1000, 60):
        got = product_search.top_products(rows, "vec_id % 20 = 0", k=4, shard_rows=shard_rows, query_rows=7)
        want = set()
        for q in range(0, 360, 20):
            scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
        assert {tuple(r) for r in got.collect()} == want
    assert product_search.top_products(rows.where("vec_id < 0"), "vec_id % 20 = 0").count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b\n", "<p>same</p>"), (5, None, "<p>same</p>"), (3, "u", None), (2, "v", ""),
             (None, "w", "<p>same</p>"), (7, "é", "ü" * 50_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, scratch + "/a", archive_bytes=100)
    got = {r.record_id: r for r in warc.read_archives(spark, scratch + "/a").collect()}
    assert len(got) == len(pages) and all(r.error is None for r in got.values())
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 5: None, 3: None, 2: 3, None: None, 7: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.base32_sha1(data))
        assert got[i].refers_to is not None or bytes(got[i].payload) == data
    assert got[1].uri == "http://a/%20b%0A" and got[5].uri is None


def test_damaged_records_are_reported():
    good = warc.record_bytes(1, "u", b"payload", None)
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good[:-1], good.replace(b"payload", b"paylord"), b"junk", good.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.compress(good)
    assert list(warc.frames(frame + warc.EMPTY_FRAME.encode() + frame)) == [good, good]
    with pytest.raises(zstandard.ZstdError):
        list(warc.frames(frame[:-3]))


def foreign_record(version="1.0", kind="response", content="application/http; msgtype=response", block=b"", extra=""):
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0f-a1>\r\nContent-Type: {content}\r\n{extra}"
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_records_of_other_writers():
    """Made-up records as public archives hold them."""
    page = warc.parse_record(foreign_record(block=b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>"))
    assert (page["payload"], page["payload_bytes"], page["payload_digest"]) == (b"<p>", 3, warc.base32_sha1(b"<p>"))
    assert page["record_name"] == "<urn:uuid:0f-a1>" and page["record_id"] is None
    info = warc.parse_record(foreign_record("1.1", "warcinfo", "application/warc-fields", b"software: x\r\n\r\n"))
    assert (info["record_type"], info["payload"]) == ("warcinfo", b"software: x\r\n\r\n")
    assert warc.parse_record(foreign_record(kind="request", block=b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"))["payload"] == b""
    assert warc.parse_record(foreign_record(extra="WARC-Payload-Digest: sha256:00\r\n"))["payload"] == b""
    with pytest.raises(ValueError):
        warc.parse_record(foreign_record(extra="WARC-Block-Digest: sha1:AAAA\r\n"))


def test_dictionaries_may_be_compressed():
    records = [warc.record_bytes(i, "u", b"payload %d of many alike" % i, None) for i in range(300)]
    words = zstandard.train_dictionary(4096, records)
    frame = zstandard.ZstdCompressor(dict_data=words).compress(records[7])
    for held in (words.as_bytes(), zstandard.compress(words.as_bytes())):
        start = warc.DICTIONARY_FRAME + len(held).to_bytes(4, "little") + held
        assert list(warc.frames(start + frame)) == [records[7]]


def test_a_rule_on_one_path_leaves_the_rest_of_a_host(spark):
    pages = [(1, "http://a.org/es/1", None), (2, "http://a.org/en/1", None), (3, "http://a.org/fr/1", None),
             (4, "http://b.org/es/1", None), (5, "http://b.org/es/2", None), (6, "http://b.org/en/1", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.id: r.verdict for r in url_filter.judge_pages(table, [("block", "org", "/es/")]).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block"}


def test_verdicts_follow_rules_and_links(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/")]
    link = '<a href="https://{}/x">'
    pages = [(1, "http://WWW.bad.com/x/1?q", ""), (2, "https://good.com/", link.format("friend.org")),
             (3, "http://friend.org/a#b", None), (4, "http://shady.org", link.format("www.bad.com")), (5, None, None),
             (6, "no address", ""), (7, "http://notbad.com?x", ""), (4, "http://shady.org", link.format("www.bad.com"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.id: tuple(r)[1:] for r in url_filter.judge_pages(table, rules).collect()}
    assert got == {1: ("www.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("good.com", "/", "com/", "allow"),
                   3: ("friend.org", "/a", None, "allow"), 4: ("shady.org", "", None, "block"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("notbad.com", "", None, "allow")}
    assert url_filter.judge_pages(table.where("page_id < 0"), rules).count() == 0


def test_verdicts_do_not_depend_on_pages_elsewhere(spark):
    rules = [("allow", "good.com", "/"), ("block", "bad.com", "/"), ("block", "far.com", "/")]
    link = '<a href="https://{}/x">'
    pages = [(1, "http://bad.com/", None), (2, "http://good.com/", link.format("mixed.org") + link.format("other.org")),
             (3, "http://shady.org/", link.format("bad.com")), (4, "http://mixed.org/", link.format("bad.com") * 3)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    elsewhere = spark.range(100, 400_000).selectExpr("id as page_id", "'http://far.com/' as url", "null as html")
    for whole in (table, table.unionByName(elsewhere)):
        got = {r.id: r.verdict for r in url_filter.judge_pages(whole, rules).where("id < 100").collect()}
        assert got == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_distrust_reaches_hosts_many_links_away(spark):
    link = '<a href="https://h{}.org/">'
    pages = [(i, f"http://h{i}.org/", link.format(i - 1) if i else None) for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_pages(table, [("block", "h0.org", "/")]).collect()} == {"block"}


def test_ranks_settle_in_a_circle(spark):
    edges = spark.createDataFrame([("block", "a", "b", 1.0), ("block", "b", "a", 1.0)], "kind string, a string, b string, share double")
    seeds = spark.createDataFrame([("block", "a", 1.0)], "kind string, host string, weight double")
    got = {r.host: r["rank"] for r in url_filter.spread(edges, seeds).collect()}
    assert got == pytest.approx({"a": 0.15 / (1 - 0.85 ** 2), "b": 0.15 * 0.85 / (1 - 0.85 ** 2)}, abs=1e-5)
