"""Operators on texts against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest
from tokenizers import Tokenizer

from rentsignal.llm.language_id import identify, train_languages
from rentsignal.llm.minhash import MinHashSettings, near_duplicates
from rentsignal.llm.packing import pack
from rentsignal.llm.repeats import RepeatSettings, remove_passages, remove_repeats
from rentsignal.llm.repetition import repetition_report
from rentsignal.llm.scoring import score_texts
from rentsignal.llm.subwords import WordIds, tokenizer_path
from rentsignal.llm.transducer import Decoder, MergedWords, MergeList, merged_words

SCHEMA = "doc_id bigint, text string, row string, anchor bigint"
draw = random.Random(4)
WORDS = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(300)]


def prose(count: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(count))


PASSAGE = prose(120)
LONG = prose(3000)
TEXTS = [
    None, "", " \n\t", "one", "Same Words here", "same words HERE", PASSAGE, PASSAGE, prose(50) + " " + PASSAGE + " é " + prose(50),
    LONG, LONG + " more", "=" * 900, prose(30) * 3, "é" * 450 + "日本語", prose(200), "a<|endoftext|>b 12,3. It's",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, a null id, and columns named like inner ones."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[14], (None, "no id at all", None, None)], SCHEMA).repartition(3).cache()


def ids_and_texts(docs):
    return [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def test_repeated_strings_match_a_search_for_every_string(docs):
    for settings in (RepeatSettings(), RepeatSettings(together=0)):  # compared by transforms, then by counting
        least, texts = settings.least, ids_and_texts(docs)
        seen: dict[bytes, int] = {}
        for _, t in texts:
            for i in range(len(t) - least + 1):
                seen[t[i : i + least]] = seen.get(t[i : i + least], 0) + 1
        want = []
        for doc_id, t in texts:
            gone = bytearray(len(t))
            for i in range(len(t) - least + 1):
                if seen[t[i : i + least]] > 1:
                    gone[i : i + least] = b"\1" * least
            want.append((doc_id, sum(gone), bytes(b for b, g in zip(t, gone) if not g)))
        got = [(r["doc_id"], r["n_removed"], bytes(r["kept_text"])) for r in remove_repeats(docs, settings).collect()]
        assert in_order(got) == in_order(want)


def test_passages_of_over_fifty_words_are_removed_however_short_the_words(spark, docs):
    short, fifty = "of a b to it " * 5 + prose(26), prose(50)
    chinese = "".join(map(chr, range(0x4E00, 0x4E00 + 60)))
    more = [f"{prose(9)} {short} {prose(9)}", f"x {short.replace(' ', '  ')}", f"p {fifty} q", f"r {fifty} s", f"{chinese}y z", chinese]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id bigint, text string"))
    split = lambda t: re.findall(rb"[\xe3-\xe9]..|[^\s\xe3-\xe9]+", t, re.DOTALL)
    texts = [(i, split(t)) for i, t in ids_and_texts(docs)]
    seen = Counter(tuple(t[i : i + 51]) for _, t in texts for i in range(len(t) - 50))
    gone = lambda t, k: any(seen[tuple(t[i : i + 51])] > 1 for i in range(max(0, k - 50), min(k, len(t) - 51) + 1))
    want = [(i, [w for k, w in enumerate(t) if not gone(t, k)]) for i, t in texts]
    got = [(r["doc_id"], split(r["kept_text"])) for r in remove_passages(docs).collect()]
    assert in_order(got) == in_order(want)
    kept = {i: len(t) for i, t in got}
    assert [kept[i] for i in range(100, 106)] == [18, 1, 52, 52, 2, 0]


def groups_of_all_pairs(docs, percent):
    """(doc_id, shingles, smallest linked doc_id) of each row, by comparing every pair."""
    texts = ids_and_texts(docs)
    sets = []
    for _, t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = lambda g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None)
    return in_order((i, len(s), smallest(g)) for (i, _), s, g in zip(texts, sets, group))


def test_near_duplicates_match_all_pairs(docs):
    got = near_duplicates(docs, MinHashSettings()).collect()
    assert in_order((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == groups_of_all_pairs(docs, 80)


@pytest.mark.parametrize("block", [3_000, 1_000_000])
def test_edited_copies_around_the_threshold_lose_no_link(spark, block):
    rand, base, rows = random.Random(9), prose(150).split(), []
    for i in range(150):
        words = list(base)
        for _ in range(rand.randint(0, 9)):
            words[rand.randrange(len(words))] = rand.choice(WORDS)
        rows.append((i, " ".join(words), None, None))
    edited = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates(edited, MinHashSettings(percent=85, block=block)).collect()
    want = groups_of_all_pairs(edited, 85)
    assert 1 < len({w[2] for w in want}) < 150
    assert in_order((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want


def test_repetition_matches_a_search_for_every_window(docs):
    want = []
    for doc_id, t in ids_and_texts(docs):
        w = t.split()
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        want.append((doc_id, len(w), len(covered), len(w) < 10 or 100 * len(covered) > 20 * len(w)))
    got = [(r["doc_id"], r["n_words"], r["n_repeat_words"], r["base_failed"]) for r in repetition_report(docs).collect()]
    assert in_order(got) == in_order(want)


def test_ids_match_the_tokenizer_and_pieces_fill_sequences(docs):
    library = Tokenizer.from_file(tokenizer_path())
    words, merged = WordIds(tokenizer_path()), MergedWords(tokenizer_path())
    for _, text in ids_and_texts(docs):
        want = library.encode(text.decode(), add_special_tokens=False).ids
        assert list(memoryview(words.encode(text)).cast("I")) == want
        assert list(memoryview(merged.encode(text)).cast("I")) == want
    places: dict[int, list] = {}
    for r in pack(docs, tokenizer_path(), capacity=256, least=16).collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_streamed_ids_and_decoding():
    merges = MergedWords(tokenizer_path()).merges
    symbols = list("thanoningerstion" * 20)
    symbols[-1] += merges.end
    assert list(merges.stream(symbols)) == merges.merge(symbols)
    assert next(merges.stream(cycle("thanoningerstion"))) == merges.merge(symbols)[0]
    decoder, library = Decoder(merges), Tokenizer.from_file(tokenizer_path())
    ids = library.encode("naïve 日本 words", add_special_tokens=False).ids
    assert "".join(map(decoder.feed, ids)) + decoder.finish() == "naïve 日本 words "


def test_pieces_of_several_words_are_streamed_once(monkeypatch):
    merges, streamed = MergeList(tokenizer_path()), []
    stream = merges.stream
    monkeypatch.setattr(merges, "stream", lambda symbols: streamed.append(symbols) or stream(symbols))
    library = Tokenizer.from_file(tokenizer_path())
    for word in ("wending7707", "70wending-7"):
        assert merges.encode_word(word) == library.encode(word, add_special_tokens=False).ids
    assert len(streamed) == 4  # the letters, 7, 0 and -
    assert merged_words(tokenizer_path()) is merged_words(tokenizer_path())  # tasks of a worker share what it knows


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(draw.choice(w) for _ in range(40)), lang) for i in range(60) for lang, w in (("en", ["the", "which", "house", "thing"]), ("de", ["der", "welche", "straße", "schön"]))]
    model = train_languages(spark.createDataFrame([*rows, (0, None, "en"), (1, "x", None)], "doc_id bigint, text string, lang string"))
    tests = spark.createDataFrame([(1, "the thing"), (2, "der schöne"), (3, "123 !"), (4, None), (5, "")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify(tests, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_scores_count_words_over_the_whole_corpus(docs):
    tokens = lambda t: [*t.lower().split(), b""]
    corpus = docs.where("doc_id < 12")
    counts = Counter(w for _, t in ids_and_texts(corpus) for w in tokens(t))
    total = sum(counts.values())
    chance = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    want = [(i, len(tokens(t)), sum(w in counts for w in tokens(t)), round(sum(map(chance, tokens(t))), 3)) for i, t in ids_and_texts(docs)]
    rows = score_texts(docs, corpus, tokenizer_path(), common_words=20).collect()
    assert in_order((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in rows) == in_order(want)


def test_chances_of_texts_sum_to_one_at_most(spark, docs):
    made_up = [f"zq{i}" for i in range(5000)] + ["q7x" * 2000]
    texts = spark.createDataFrame(list(enumerate(made_up)), "doc_id bigint, text string")
    scores = [r["score"] for r in score_texts(texts, docs.where("doc_id in (3, 4, 5)"), tokenizer_path()).orderBy("doc_id").collect()]
    assert sum(10**s for s in scores) <= 1
    assert -math.inf < scores[-1] < -1000


def test_every_text_of_the_corpus_trains_the_attention_model(spark):
    rows = spark.createDataFrame([(i, prose(20)) for i in range(1100)], "doc_id bigint, text string").coalesce(1).cache()
    last = rows.selectExpr("max_by(doc_id, xxhash64(doc_id))").first()[0]
    turned = rows.selectExpr("doc_id", f"if(doc_id = {last}, array_join(reverse(split(text, ' ')), ' '), text) text")  # the same words
    one, other = (score_texts(rows.limit(50), corpus, tokenizer_path()).selectExpr("sum(base_score)", "sum(score)").first() for corpus in (rows, turned))
    assert one[0] == pytest.approx(other[0]) and abs(one[1] - other[1]) > 1e-5


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out, corpus = docs.where("doc_id % 5 = 1"), docs.where("doc_id % 5 <> 1")
    scores = score_texts(held_out, corpus, tokenizer_path(), passes=8).cache()
    # The plain counts give every new word the whole unknown mass, so only texts without one compare.
    score, base, n = scores.where("n_known = n_tokens").selectExpr("sum(score)", "sum(base_score)", "count(*)").first()
    assert n > 10 and score > base

    # All texts, with new words spelled by how frequent their subwords are.
    table, end = WordIds(tokenizer_path()), 49_407
    words: Counter[bytes] = Counter()
    for r in corpus.collect():
        words.update([*(r["text"] or "").encode().lower().split(), b""])
    ids = lambda w: memoryview(table[w]).cast("I").tolist() if w else [end]
    subwords = Counter(i for w, k in words.items() for i in ids(w) for _ in range(k))
    total, spelled = words.total(), subwords.total() + 0.5 * (end + 1)
    chance = lambda w: math.log10(0.5 * words[w] / total + 0.5 * math.prod((subwords[i] + 0.5) / spelled for i in ids(w)))
    by_counts = sum(chance(w) for r in held_out.collect() for w in [*(r["text"] or "").encode().lower().split(), b""])
    assert scores.selectExpr("sum(score)").first()[0] > by_counts


def test_shared_passages_are_counted_on_request(spark):
    shared = prose(55)
    rows = spark.createDataFrame([(0, shared), (1, prose(70) + " " + shared), (2, prose(90)), (3, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in remove_repeats(rows.selectExpr("*", "'x' as n_bytes"), passage_words=51).collect()}
    assert [found[i]["n_passage_bytes"] for i in range(4)] == [len(shared), len(shared), 0, 0]
    assert found[0]["n_bytes"] == len(shared)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert remove_repeats(none).count() == near_duplicates(none).count() == repetition_report(none).count() == 0
    assert pack(none, tokenizer_path()).count() == identify(none, train_languages(none.withColumn("lang", none["text"]))).count() == 0
