"""Archives, URL rules and vector search.  All rows are made up for the tests."""

from __future__ import annotations

import io
import random

import pytest

from rentsignal.llm.pivot_search import IndexSettings, top_k
from rentsignal.llm.url_filter import judge_urls
from rentsignal.llm.warc import ArchiveError, ArchiveWriter, Record, digest_of, read_archive, read_archives, write_archives

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]


def test_the_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    urls = ["http://WWW.Example.com/en/1?q#f", "https://a.example.com/en/", "https://badexample.com/en/x", "http://example.com", "http://x.org/en/", None, "no url", "http://example.com/EN/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules, default="block").orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None, "com/"]
    assert [r["verdict"] for r in got] == ["allow", "block", "allow", "block", "block", "block", "block", "allow"]


def test_pages_come_back_from_archives(spark):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://c", None), (4, "u", "x" * 9000), (None, "u", "alone"), (5, "u", "same")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in read_archives(write_archives(df, "2025-01-01T00:00:00Z", most_bytes=100)).collect()}
    assert len(got) == len(pages)
    assert [got[i]["refers_to"] for i in (1, 2, 5)] == [5, 5, None]
    assert bytes(got[4]["payload"]) == b"x" * 9000 and got[3]["payload_bytes"] == 0 and got[2]["payload_bytes"] == 4


def test_a_broken_archive_is_an_error():
    file = io.BytesIO()
    ArchiveWriter(file, b"").add(Record(1, "u", "response", None, 4, digest_of(b"page"), b"page"), "2025-01-01T00:00:00Z")
    assert [r.payload for r in read_archive(io.BytesIO(file.getvalue()))] == [b"page"]
    with pytest.raises(ArchiveError):
        list(read_archive(io.BytesIO(file.getvalue()[:-5])))


def test_top_k_matches_all_products(spark):
    draw = random.Random(2)
    vectors = [(i, [draw.randint(-3, 3) for _ in range(4)]) for i in range(300)]
    df = spark.createDataFrame([*vectors, (900, None)], "vec_id bigint, vector array<bigint>")
    want = []
    for q, a in vectors[::20]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = top_k(df, df.where("vec_id % 20 = 0"), 5, IndexSettings(pivots=4, rings=3, block=20, queries=5)).collect()
    assert sorted(map(tuple, got)) == want
    assert top_k(df.where("false"), df, 5).count() == 0
