"""Ranked search, byte-level tokens and conversation repair against brute force.

All rows are made up for the tests, chat turns included.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import pytest
import tiktoken

from rentsignal.llm.byte_pairs import PIECES, byte_token_roundtrip, byte_vocabulary
from rentsignal.llm.conversation_repair import repair_conversations, repair_report, turn_gaps
from rentsignal.llm.queries import run_byte_token_roundtrip, run_ranked_search
from rentsignal.llm.ranked_search import ranked_search
from rentsignal.llm.subwords import tokenizer_path

draw = random.Random(8)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked: dict[int, set[str]] = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, wanted in asked.items():
        found = []
        for doc_id, c in counts:
            measure = 50 + 50 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * measure)) for t in wanted if t in c)
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def test_ranked_search_scores_like_every_document_for_every_item(spark):
    words = [f"w{i}" for i in range(60)] + ["É", "日本"]
    prose = lambda n: " ".join(words[min(int(draw.expovariate(0.08)), 61)] for _ in range(n))
    # Over two windows of documents, with ties, copies, long and empty texts.
    docs = [(i, prose(draw.randint(1, 12))) for i in range(2500)] + [(2500, None), (2501, ""), (2502, "..."), (2503, prose(20_000)), (2504, "W1-w2"), (2505, "W1-w2")]
    items = [(1, "w3 w40, w59"), (1, "w58"), (2, None), (3, "absent"), (4, "w0 w0 W1 É 日本"), (5, " ".join(words))]
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as term", "2 as shard").repartition(3)
    items_df = spark.createDataFrame(items, "item_id bigint, text string")
    for shard_bytes, together in ((1 << 25, 256), (5_000, 1)):
        index_small = ranked_search(docs_df, items_df, k=7, together=together, shard_bytes=shard_bytes)
        assert sorted(map(tuple, index_small.collect())) == ranked(docs, items, 7)


def test_ranked_search_over_tables(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 50)
    assert sorted(map(tuple, run_ranked_search(spark, f"{data_root}/sf0.001").collect())) == want


def test_ranked_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search(none, items).count() == 0
    assert ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def byte_library():
    vocabulary = byte_vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})


def byte_digests(library, rows: list[tuple]) -> list[tuple]:
    digest = lambda b: hashlib.sha256(b).hexdigest()
    ids = [(doc_id, text or "", library.encode_ordinary(text or "")) for doc_id, text in rows]
    return sorted(((i, len(t), digest(",".join(map(str, t)).encode()), digest(text.encode())) for i, text, t in ids), key=repr)


def test_byte_tokens_are_those_of_the_library(spark, byte_library):
    letters = lambda n, of: "".join(draw.choice(of) for _ in range(n))
    texts = [None, "", " ", "\n\n \t x", "it's 12345678", "a" * 255, "a" * 256, "a" * 257, "=-" * 700, "日本語" * 300, "🎉🎉é́", letters(5000, "abcde")]
    texts += [letters(60, "aàbcdeé ,.1 \nзд") for _ in range(200)] + [letters(30, [chr(c) for c in range(32, 0x3000)]) for _ in range(50)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as n_tokens")
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    assert sorted(map(tuple, byte_token_roundtrip(docs, ranks).collect()), key=repr) == byte_digests(byte_library, rows)
    assert byte_token_roundtrip(docs.limit(0), ranks).count() == 0


def test_byte_tokens_of_tables(spark, data_root, byte_library):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, run_byte_token_roundtrip(spark, f"{data_root}/sf0.001").collect()), key=repr) == byte_digests(byte_library, rows)


def cheapest(rows: list[tuple]) -> tuple:
    """Counts and the least edits of one conversation, by trying edits in order of cost and letters."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(role or "?")[0] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(todo)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
        fitting = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        role = {"u": "user", "a": "assistant"}[fitting[-1]]
        heapq.heappush(todo, (cost + 5, audit + "I", i, role[0], (*out, role + ":")))
        if i < len(rows):
            heapq.heappush(todo, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] in ("", "truncated"):
                cost += 5 * (faults[i] == "truncated")
                if initials[i] in fitting:
                    heapq.heappush(todo, (cost, audit + "K", i + 1, initials[i], (*out, f"{rows[i][1]}:{rows[i][2]}")))
                heapq.heappush(todo, (cost + 1, audit + "R", i + 1, role[0], (*out, f"{role}:{rows[i][2]}")))


@pytest.mark.parametrize("part_rows", [10_000, 3])
def test_repairs_are_the_cheapest(spark, part_rows):
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?", "cut off", "", None, " \n", "Ünd so. "]
    rows = []
    for conv in [*range(150), None]:
        for turn in range(draw.randint(1, 9)):
            # A turn text of its own most of the time, so that not every turn is a duplicate.
            text = draw.choice(texts)
            text = text if draw.random() < 0.3 else f"{turn} {text or ''}"
            row = (conv, draw.choice([turn, turn, turn + 1, None]), draw.choice(roles), text)
            rows += [row] * draw.choice([1, 1, 1, 2])
    # One long conversation: sound, then without a single full stop, then sound again.
    rows += [(999, t, ("user", "assistant")[t % 2], f"{t}" + "." * (not 50 < t < 120)) for t in range(200)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as part", "2 as kinds").repartition(5)
    report = {r["conv_id"]: tuple(r) for r in repair_report(repair_conversations(turns, part_rows=part_rows)).collect()}
    gaps = dict(map(tuple, turn_gaps(turns).collect()))
    by_conv: dict = {}
    for conv, *row in rows:
        by_conv.setdefault(conv, []).append(tuple(row))
    assert len(report) == len(by_conv)
    for conv, own in by_conv.items():
        assert (gaps[conv], *report[conv][1:]) == cheapest(own), own


def test_repair_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair_report(repair_conversations(none)).count() == 0
    assert turn_gaps(none).count() == 0
