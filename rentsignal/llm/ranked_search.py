"""Ranked full-text search over an index of compressed, bounded blocks.

Each task indexes its documents in shards of bounded size.  A shard's list of
a term holds a block for each window of documents that have it, packed, with
the most occurrences and the least length in it; these bound every score of
the block.  A query's lists are split by their bounds over the whole shard:
documents that only occur in lists whose bounds together stay below the k-th
best score so far can't get in, so only the other lists, the essential ones,
are read to find candidates.  The other lists' block bounds then turn
candidates away before a block is unpacked.  Tasks keep the best documents of
each query; the k best of all tasks are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved, text_slices, utf8

WINDOW = 1024  # documents of a block
SHARD_BYTES = 32_000_000  # text of a shard, about
NO_ID = np.iinfo(np.int64).min  # stands for a null id
#: Letters and digits stay, A-Z as a-z, and so does every byte past ASCII; all else parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: The row of a shard itself has no term: n counts its documents with terms, total all terms,
#: heads has the documents' ids and data their lengths.  In a term's row n counts the documents
#: that have it, heads has (window, most occurrences, least length, start in data) of each block.
INDEX = "shard bigint, term binary, n bigint, total bigint, heads binary, data binary"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Numbers(dict[bytes, int]):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, the lowest first, and where each starts; the last byte is below 128."""
    size = 1 + sum((values >> (7 * i) > 0).astype(np.int64) for i in range(1, 5))
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for i in range(5):
        there = size > i
        out[start[there] + i] = (values[there] >> (7 * i)) & 127 | np.where(size[there] > i + 1, 128, 0)
    return out, start


def unpack(data: np.ndarray) -> np.ndarray:
    start = np.flatnonzero(np.append(True, data[:-1] < 128))
    place = np.arange(len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), start)


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary for each start, up to the next."""
    values = np.ascontiguousarray(values)
    ends = np.append(starts, len(values)) * values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


@dataclass
class Shard:
    """Documents on their way into an index."""

    words: Numbers = field(default_factory=Numbers)
    postings: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    ids: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    size: int = 0
    text_bytes: int = 0

    def add(self, ids: np.ndarray, texts: list[bytes]) -> None:
        split = [terms_of(t) for t in texts]
        lengths = np.array([len(s) for s in split], np.int64)
        numbers = np.fromiter((self.words[w] for s in split for w in s), np.int64, int(lengths.sum()))
        postings, counts = np.unique(numbers << 32 | np.repeat(np.arange(self.size, self.size + len(texts)), lengths), return_counts=True)
        for column, new in zip((self.postings, self.counts, self.ids, self.lengths), (postings, counts, ids, lengths)):
            column.append(new)
        self.size += len(texts)
        self.text_bytes += sum(map(len, texts))

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        ids, lengths = np.concatenate(self.ids), np.concatenate(self.lengths)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([number]), "term": pa.array([None], pa.binary()), "n": pa.array([int((lengths > 0).sum())]), "total": pa.array([int(lengths.sum())]),
            "heads": pa.array([ids.tobytes()]), "data": pa.array([lengths.tobytes()]),
        })
        postings, counts = np.concatenate(self.postings), np.concatenate(self.counts)
        if not len(postings):
            return
        order = np.argsort(postings, kind="stable")
        postings, counts = postings[order], counts[order]
        term, doc = postings >> 32, postings & 0xFFFFFFFF
        block = np.flatnonzero(np.diff(postings // WINDOW, prepend=-1))
        gaps = np.diff(doc, prepend=0)
        gaps[block] = doc[block] % WINDOW
        data, at = pack(np.column_stack([gaps, counts]).ravel())
        first = np.flatnonzero(np.diff(term[block], prepend=-1))  # each term's first block
        posting = block[first]
        data_start = at[2 * posting]
        own = np.repeat(data_start, np.diff(first, append=len(block)))
        heads = np.column_stack([doc[block] // WINDOW, np.maximum.reduceat(counts, block), np.minimum.reduceat(lengths[doc], block), at[2 * block] - own])
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(np.full(len(first), number)), "term": pa.array(list(self.words), pa.binary()),
            "n": pa.array(np.diff(posting, append=len(postings))), "total": pa.array(np.add.reduceat(counts, posting)),
            "heads": binaries(heads.astype(np.int64), first), "data": binaries(data, data_start),
        })


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index every document's whole text; see INDEX for the rows.  No rows are shuffled."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in text_slices(batches):
            shard.add(batch["doc_id"].fill_null(int(NO_ID)).to_numpy(), batch["text"].to_pylist())
            if shard.text_bytes >= shard_bytes:
                yield from shard.rows(number)
                number, shard = number + 1, Shard()
        if shard.size:
            yield from shard.rows(number)

    return saved(docs.select(F.col("doc_id").cast("bigint"), utf8()).mapInArrow(index, INDEX), "text-index")


def query_terms(items: DataFrame, id_column: str) -> DataFrame:
    """(item_id, term): the terms of each item, once each."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms = [list(set(terms_of(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"], "terms": pa.array(terms, pa.list_(pa.binary()))})

    rows = items.select(F.col(id_column).cast("bigint").alias("item_id"), utf8())
    return rows.mapInArrow(split, "item_id bigint, terms array<binary>").select("item_id", F.explode("terms").alias("term")).distinct()


class Best:
    """The k best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # what a document must score at least to get in

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


@dataclass
class Scale:
    """Corpus totals that scores depend on."""

    documents: int
    terms: int

    def share(self, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of a document of this length."""
        measure = 50 + 50 * lengths * self.documents // max(1, self.terms)
        return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * measure)


def search_shard(ids: np.ndarray, lengths: np.ndarray, lists: list[tuple], best: dict[int | None, Best], scale: Scale) -> None:
    """Add a shard's documents to the ``best`` of each item.

    ``lists`` has (weight, items, heads, data) of each term.
    """
    windows = -(-len(ids) // WINDOW)
    bounds = np.zeros((len(lists), windows), np.int64)
    cuts = []
    items: dict[int | None, list[int]] = {}
    for t, (weight, wanted, heads, _) in enumerate(lists):
        head = np.frombuffer(heads, np.int64).reshape(-1, 4)
        bounds[t, head[:, 0]] = weight * scale.share(head[:, 1], head[:, 2])
        cuts.append(dict(zip(head[:, 0].tolist(), zip(head[:, 3].tolist(), [*head[1:, 3].tolist(), None]))))
        for item in wanted:
            items.setdefault(item["item_id"], []).append(t)
    highest = bounds.max(1, initial=0)
    by_bound = {item: (own := np.array(ts)[np.argsort(highest[ts], kind="stable")], np.cumsum(highest[own])) for item, ts in items.items()}

    for window in range(windows):
        unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        base = window * WINDOW

        def block(t: int) -> tuple[np.ndarray, np.ndarray]:
            if t not in unpacked:
                start, end = cuts[t][window]
                values = unpack(np.frombuffer(lists[t][3], np.uint8)[start:end])
                docs = np.cumsum(values[::2])
                unpacked[t] = docs, lists[t][0] * scale.share(values[1::2], lengths[base + docs])
            return unpacked[t]

        for item, (own, sums) in by_bound.items():
            top = best[item]
            here = bounds[own, window]
            rest = int(here.sum())
            if rest < top.least:
                continue
            essential = int(np.searchsorted(sums, top.least))  # lists before this one can't make it on their own
            scores = np.zeros(WINDOW, np.int64)
            for t, bound in zip(own[essential:].tolist(), here[essential:].tolist()):
                if bound:
                    docs, more = block(t)
                    scores[docs] += more
                    rest -= bound
            found = np.flatnonzero(scores)
            for t, bound in zip(own[:essential][::-1].tolist(), here[:essential][::-1].tolist()):
                if bound:
                    found = found[scores[found] + rest >= top.least]
                    if not len(found):
                        break
                    docs, more = block(t)
                    scores[docs] += more
                    rest -= bound
            found = found[scores[found] >= top.least]
            if len(found):
                top.add(scores[found], ids[base + found])


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "item_id", together: int = 256, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z as a-z.  A
    document scores more for terms that few others have, for repeats, and for being
    short; scores are whole numbers, and of equal ones the smaller doc_id comes first.
    Documents that share no term with an item are not in its result, nor are null or
    empty texts.  Rows of one item_id make one item.  Repeated documents are ranked
    each for itself.  Items are searched for in blocks of about ``together``.
    """
    index = build_index(docs, shard_bytes)
    wanted = saved(query_terms(items, id_column), "query-terms")
    documents, terms = index.where("term is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    scale = Scale(documents, terms)
    blocks = max(1, -(-wanted.select("item_id").distinct().count() // together))

    counts = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).alias("weight")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    asked = wanted.join(counts.select("term", weight).where("weight > 0"), "term").groupBy(block, "term", "weight").agg(F.collect_list(F.struct("item_id")).alias("items"))
    lists = index.join(asked, "term").select("block", "shard", "term", "weight", "items", "heads", "data")
    none = F.lit(None).cast("array<struct<item_id: bigint>>").alias("items")
    shards = index.where("term is null").select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), "shard", "term", F.lit(0).cast("bigint").alias("weight"), none, "heads", "data")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, of_block in groupby(rows, key=lambda row: row[0]):
            best: dict[int | None, Best] = {}
            for _, of_shard in groupby(of_block, key=lambda row: row[1]):
                _, _, _, _, _, ids, lengths = next(of_shard)  # the shard's own row comes first
                own = [row[3:] for row in of_shard]
                for _, asked, _, _ in own:
                    for item in asked:
                        best.setdefault(item["item_id"], Best(k))
                if own:
                    search_shard(np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64), own, best, scale)
            for item, top in best.items():
                ids = pa.array(top.ids, mask=top.ids == NO_ID)
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(ids), pa.int64()), "doc_id": ids, "score": pa.array(top.scores)})

    placed = lists.union(shards).repartition("block", "shard").sortWithinPartitions("block", "shard", "term")
    found = placed.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
    return top_ranks(found, k)


def top_ranks(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each item by score, then id, with their rank."""
    order = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
