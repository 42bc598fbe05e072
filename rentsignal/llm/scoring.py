"""Score texts with a language model learned from a corpus.

The chance of a word is a mix of two: how often the corpus has it, counted
over all of it, and how likely its subwords are to follow the text so far, by
a self-attention model.  The first knows the words of the corpus only, the
second spells any, so new words cost what their subwords cost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.attention import AttentionModel
from rentsignal.llm.batches import saved, text_slices, utf8
from rentsignal.llm.subwords import word_ids

#: Stands for the end of a text among the words, which are never empty.
END = b""


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, A-Z as a-z, with each text's end."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in text_slices(batches):
            for text in batch["text"].to_pylist():
                counts.update(text.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select(utf8()).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_subwords(words: DataFrame, tokenizer: str, end_id: int) -> np.ndarray:
    """How often each subword id occurs in the counted words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        total = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            ids = [np.frombuffer(table[w], "<u4") if w else np.array([end_id]) for w in batch["word"].to_pylist()]
            if ids:
                np.add.at(total, np.concatenate(ids).astype(np.int64), np.repeat(batch["n"].to_numpy(), [len(i) for i in ids]))
        yield pa.RecordBatch.from_pydict({"id": pa.array(seen := np.flatnonzero(total)), "n": pa.array(total[seen])})

    rows = words.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(end_id + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def count_company(words: DataFrame, tokenizer: str, counts: np.ndarray, frequent: int = 128) -> np.ndarray:
    """How often each subword id has each of the most ``frequent`` ones right before and right after it in a word."""
    column = np.full(len(counts), -1)
    column[np.argsort(-counts, kind="stable")[:frequent]] = np.arange(frequent)
    width = 2 * frequent

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in batches:
            pieces = [np.frombuffer(table[w], "<u4") for w in batch["word"].to_pylist()]
            lengths = [len(p) for p in pieces]
            ids, n = np.concatenate([*pieces, np.zeros(1, "<u4")]).astype(np.int64)[:-1], np.repeat(batch["n"].to_numpy(), lengths)
            one = np.repeat(np.arange(len(pieces)), lengths)
            left = np.flatnonzero(one[1:] == one[:-1])
            after = left[column[ids[left]] >= 0]
            before = left[column[ids[left + 1]] >= 0]
            codes = np.concatenate([ids[after + 1] * width + column[ids[after]], ids[before] * width + frequent + column[ids[before + 1]]])
            seen, of = np.unique(codes, return_inverse=True)
            total = np.bincount(of, np.concatenate([n[after], n[before]]), len(seen)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"code": pa.array(seen), "n": pa.array(total)})

    # At most a row for each id and frequent neighbour, whatever the size of the corpus.
    rows = words.where("word != X''").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    company = np.zeros(len(counts) * width, np.float32)
    company[rows["code"].to_numpy()] = rows["n"].to_numpy()
    return company.reshape(-1, width)


def fit_attention(corpus: DataFrame, model: AttentionModel, tokenizer: str, end_id: int, rounds: int = 8, passes: int = 1, ways: int = 16) -> AttentionModel:
    """``model`` trained ``passes`` times on every text of ``corpus``.

    In each round, every task trains a copy on its part of the round's texts, and
    the copies are averaged by the windows they saw, in ``ways`` tasks first.
    """
    for k in range(rounds):
        shared = corpus.sparkSession.sparkContext.broadcast(model)
        rate = 0.01 * (1 - k / rounds)

        def train(batches: Iterable[pa.RecordBatch], shared=shared, rate=rate, k=k) -> Iterator[pa.RecordBatch]:
            own, table, n = shared.value.with_state(shared.value.state()), word_ids(tokenizer), 0
            draw = np.random.default_rng([k, TaskContext.get().partitionId()])
            for batch in text_slices(batches):
                n += own.train([np.append(np.frombuffer(table.encode(t), "<u4"), end_id).astype(np.int64) for t in batch["text"].to_pylist()], rate, draw)
            if n:
                yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "state": pa.array([(own.state() * np.float64(n)).tobytes()], pa.binary())})

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, 0.0
            for batch in batches:
                for one, state in zip(batch["n"].to_pylist(), batch["state"]):
                    n, total = n + one, total + np.frombuffer(state.as_buffer())
            if n:
                yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "state": pa.array([total.tobytes()], pa.binary())})

        # Each text is in ``passes`` of the rounds.
        turn = F.pmod(F.xxhash64("doc_id") - k * passes, F.lit(rounds))
        sums = corpus.where(turn < passes).select(utf8()).mapInArrow(train, "n bigint, state binary").repartition(ways).mapInArrow(add, "n bigint, state binary").toArrow()
        if sums.num_rows:
            total = sum(np.frombuffer(x.as_buffer()) for x in sums["state"])
            model = model.with_state(total / sum(sums["n"].to_pylist()))
    return model


def score_texts(
    docs: DataFrame,
    corpus: DataFrame,
    tokenizer: str,
    end_id: int = 49_407,
    common_words: int = 100_000,
    share: float = 0.8,
    passes: int = 1,
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Words and each text's end are tokens.  base_score is the log10 chance of the
    text by word counts alone, with half a count added to every word and to one
    unknown; score that by the mix, in which the attention model has ``share`` and
    the plain word counts the rest, so the chances of all texts sum to one at most.
    Both learn from all of ``corpus``, the model in ``passes`` over it; small corpora
    need several.  Counts of the ``common_words`` most frequent
    words go to every task, the others are joined.  Null texts count as empty: an
    end alone.  Repeated rows are scored each for itself.
    """
    spark = docs.sparkSession
    words = saved(count_words(corpus), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    space = total + 0.5 * (distinct + 1)
    subwords = count_subwords(words, tokenizer, end_id)
    untrained = AttentionModel.start(subwords, count_company(words, tokenizer, subwords))
    model = fit_attention(corpus, untrained, tokenizer, end_id, passes=passes)
    common = {bytes(r["word"]): r["n"] for r in words.orderBy(F.desc("n"), "word").limit(common_words).collect()}
    shared = spark.sparkContext.broadcast((model, common))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, common), table = shared.value, word_ids(tokenizer)
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, most_bytes=500_000):
            split = [[*t.lower().split(), END] for t in batch["text"].to_pylist()]
            sizes = np.array([len(w) for w in split])
            flat = [w for text in split for w in text]
            end = end_id.to_bytes(4, "little")
            pieces = [table[w] if w else end for w in flat]
            lengths = np.array([len(p) for p in pieces]) // 4
            ids = np.frombuffer(b"".join(pieces), "<u4").astype(np.int64)
            ends = np.cumsum(lengths)
            starts = np.cumsum(sizes) - sizes
            cuts = ends[np.cumsum(sizes) - 1]
            sums = np.append(0, np.cumsum(model.score(np.split(ids, cuts[:-1]))))
            spelled = sums[ends] - sums[ends - lengths]
            n = np.fromiter((common.get(w, -1) for w in flat), np.int64, len(flat))
            known = n >= 0
            base = (np.maximum(n, 0) + 0.5) / space
            mixed = np.log10((1 - share) * np.maximum(n, 1) / max(total, 1) + share * 10.0**spelled)
            per_text = lambda x: np.add.reduceat(np.where(known, x, 0.0), starts)
            rare = [[{"word": flat[i], "spelled": spelled[i]} for i in s + np.flatnonzero(~known[s : s + k])] for s, k in zip(starts, sizes)]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(row, row + len(sizes))), "doc_id": batch["doc_id"], "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(per_text(np.ones(len(flat))).astype(np.int64)), "base_score": pa.array(per_text(np.log10(base))), "score": pa.array(per_text(mixed)),
                "rare": pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("spelled", pa.float64())]))),
            })
            row += len(sizes)

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word: binary, spelled: double>>"
    scored = saved(docs.select("doc_id", utf8()).mapInArrow(score, schema), "scores")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.spelled")
    base = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(space)
    mixed = F.log10((1 - share) * F.col("n") / max(total, 1) + share * F.pow(F.lit(10.0), "spelled"))
    mixed = F.coalesce(mixed, F.col("spelled") + math.log10(share))  # a new word; the sum could be too small for a number
    more = rare.join(words, "word", "left").groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(base)).alias("more_base"), F.sum(mixed).alias("more_score"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("bigint").alias("train_tokens"), plus("base_score", "more_base"), plus("score", "more_score")
    )
