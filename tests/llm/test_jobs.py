"""The jobs on whole tables, against plain code and the tokenizers library."""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from rentsignal.llm import queries as jobs
from rentsignal.llm.subwords import tokenizer_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def encoded(spark, data_dir):
    """Id and subword ids of every document, by the library."""
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    return library, [(r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_tokens_and_decoded_texts_equal_the_library(spark, data_dir, encoded):
    library, docs = encoded
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for i, ids in docs]
    got = jobs.run_token_roundtrip(spark, data_dir).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert in_order(got.collect()) == in_order(want)


def test_every_id_lies_in_one_piece(spark, data_dir, encoded):
    want = {i: [*ids, 1] for i, ids in encoded[1]}
    found: dict[int, list] = {i: [] for i in want}
    ends: dict[int, list] = {}
    for r in jobs.run_packing(spark, data_dir).collect():
        ids = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) and r["doc_tokens"] == len(want[r["doc_id"]])
        found[r["doc_id"]].append((r["start"], r["length"]))
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces, total in [(p, len(want[i])) for i, p in found.items()] + [(p, None) for p in ends.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == total if total else end <= 2048


def test_archives_hold_every_page(spark, data_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html").collect()]
    first = {}
    for i, payload in pages:
        first[payload] = max(i, first.get(payload, i))
    want = [
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in pages
    ]
    assert in_order(jobs.run_web_archives(spark, data_dir).collect()) == in_order(want)


def test_urls_are_judged_by_the_longest_rule(spark, data_dir):
    def judge(url):
        rest = url.partition("://")[2] if url else ""
        stop = lambda text, marks: min([text.find(m) for m in marks if m in text] or [len(text)])
        host, tail = rest[: stop(rest, "/?#")], rest[stop(rest, "/?#") :]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = tail[: stop(tail, "?#")]
        fits = [(len(h), len(p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None,)))

    urls = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url").collect()
    got = in_order(jobs.run_url_filter(spark, data_dir).select("page_id", "host", "path", "rule", "verdict").collect())
    want = in_order((r["page_id"], *judge(r["url"])) for r in urls)
    assert [g[: len(w)] for g, w in zip(got, want, strict=True)] == want
