"""Near-duplicate groups by one-permutation hashing.

A document's set of word shingles is hashed once.  The range of hashes is cut
into bins, of which each keeps its smallest; an empty bin takes that of
another, in an order fixed for the bin.  Bands of bins put similar sets into
common buckets.  A bucket of n sets proposes n - 1 pairs, a star round one of
them, and every pair is confirmed on the full sets.  Only where a bucket still
holds sets of different groups after that are its sets compared among each
other, in blocks, to find the links that join those groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved, text_slices, utf8
from rentsignal.llm.components import components

MOST_WORDS = 250_000  # whose hashes a process remembers
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashSettings:
    """words: length of a shingle.  percent: least Jaccard similarity of linked sets.
    bands and rows: with 25 bands of 5, a pair at 80 percent is missed once in 20,000 times,
    one at 85 percent once in 2,000,000.  block: shingles of a crowded bucket that are compared
    with as many others at once, about."""

    words: int = 5
    percent: int = 80
    bands: int = 25
    rows: int = 5
    block: int = 1_000_000


class WordHashes(dict[bytes, int]):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    A-Z count as a-z.  A text with fewer words is one shingle; one without words has none.
    """
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(HASHES.__getitem__, split), np.uint64, len(split))
    length = min(words, len(own))
    mixed = np.full(len(own) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ own[i : i + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def bin_orders(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for another to copy from, itself first."""
    orders = np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1)
    own = np.argmax(orders == np.arange(bins)[:, None], axis=1)
    orders[np.arange(bins), own] = orders[:, 0]
    orders[:, 0] = np.arange(bins)
    return orders


def bucket_keys(hashes: np.ndarray, orders: np.ndarray, settings: MinHashSettings) -> np.ndarray:
    """A key for each band of a set's bins."""
    bins = len(orders)
    of = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.append(True, of[1:] != of[:-1])
    least, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    least[of[first]], filled[of[first]] = hashes[first], True
    if not filled.all():
        least = least[orders[np.arange(bins), filled[orders].argmax(1)]]
    keys = np.arange(1, settings.bands + 1, dtype=np.uint64)
    for row in least.reshape(settings.bands, settings.rows).T:
        keys = (keys ^ row) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def row_key() -> Column:
    """Tells apart rows with different ids or texts."""
    return F.xxhash64("doc_id", "text").alias("row")


def sketch(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """(doc_id, row, n_shingles, shingle_set, buckets) of each document; the set's name is a digest of it."""

    def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = bin_orders(settings.bands * settings.rows)
        for batch in text_slices(batches):
            n, names, buckets = [], [], []
            for text in batch["text"].to_pylist():
                own = shingles(text, settings.words)
                n.append(len(own))
                names.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                buckets.append(bucket_keys(own, orders, settings) if len(own) else None)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": pa.array(n, pa.int64()), "shingle_set": pa.array(names, pa.binary()), "buckets": pa.array(buckets, pa.list_(pa.int64()))})

    schema = "doc_id bigint, row bigint, n_shingles bigint, shingle_set binary, buckets array<bigint>"
    return docs.select("doc_id", row_key(), utf8()).mapInArrow(sketches, schema)


def confirm(pairs: DataFrame, texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough; ``texts`` has a text of each set."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for text, b, text_b in zip(*(batch[c].to_pylist() for c in ("text_a", "b", "text_b"))):
                if b != name:  # the middle of a star comes many times in a row
                    name, other = b, shingles(text_b, settings.words)
                own = shingles(text, settings.words)
                both = np.concatenate([own, other])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= settings.percent * (len(both) - common))
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("shingle_set").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("shingle_set").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(similar, "a binary, b binary")


def joining_links(rows: list[tuple], percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Links that join the groups of a bucket's sets, one for each two groups that meet.

    ``rows`` has (bucket, low, high, part, name, root, keys, hashes) of each set.  With
    ``low`` and ``high`` different, only sets of different parts are compared.  Sets that
    share an earlier band's bucket are compared there.
    """
    bucket, low, high = rows[0][:3]
    part = np.array([r[3] for r in rows])
    root = np.unique([r[5].hex() for r in rows], return_inverse=True)[1]
    keys = np.frombuffer(b"".join(r[6] for r in rows), np.int64).reshape(len(rows), -1)
    earlier = keys[:, : np.flatnonzero(keys[0] == bucket)[0]]
    sizes = np.array([len(r[7]) // 8 for r in rows])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.frombuffer(b"".join(r[7] for r in rows), np.uint64), return_inverse=True)[1]
    own = np.zeros(codes.max() + 1, bool)
    for x in range(len(rows) - 1):
        rest = slice(x + 1, None)
        apart = (root[rest] != root[x]) & (100 * np.minimum(sizes[rest], sizes[x]) >= percent * np.maximum(sizes[rest], sizes[x]))
        if low != high:
            apart &= part[rest] != part[x]
        if apart.any():
            apart[apart] = (earlier[rest][apart] != earlier[x]).all(1)
        if not apart.any():
            continue
        mine = codes[starts[x] : starts[x] + sizes[x]]
        own[mine] = True
        common = np.add.reduceat(own[codes[starts[x + 1] :]], starts[rest] - starts[x + 1], dtype=np.int64)
        own[mine] = False
        for y in x + 1 + np.flatnonzero(apart & (100 * common >= percent * (sizes[x] + sizes[rest] - common))):
            if root[y] != root[x]:
                yield rows[x][4], rows[y][4]
                root[root == root[y]] = root[x]


def compare_buckets(buckets: DataFrame, texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Links (a, b) between different groups of the same bucket.

    ``buckets`` has the sets of each bucket with their group's root and size.  A bucket
    is cut into parts of bounded size, and every two parts meet in a task of their own.
    """
    mixed = buckets.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.sum("n_shingles") / settings.block).alias("parts"))
    part = F.pmod(F.xxhash64("shingle_set"), "parts").alias("part")
    visits = buckets.join(mixed.where("low < high").select("bucket", "parts"), "bucket").select("shingle_set", "root", F.struct("bucket", "parts", part).alias("visit"))
    visits = visits.groupBy("shingle_set", "root").agg(F.collect_list("visit").alias("visits"))  # one for each band at most

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = bin_orders(settings.bands * settings.rows)
        for batch in text_slices(batches):
            sets = [shingles(t, settings.words) for t in batch["text"].to_pylist()]
            keys = [bucket_keys(s, orders, settings).tobytes() for s in sets]
            yield pa.RecordBatch.from_pydict({"name": batch["shingle_set"], "root": batch["root"], "visits": batch["visits"], "keys": pa.array(keys, pa.binary()), "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            if found := list(joining_links(list(group), settings.percent)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])

    visit = "array<struct<bucket: bigint, parts: bigint, part: bigint>>"
    sets = visits.join(texts, "shingle_set").select("shingle_set", "root", "visits", "text").mapInArrow(hashed, f"name binary, root binary, visits {visit}, keys binary, hashes binary")
    sets = sets.select("name", "root", "keys", "hashes", F.explode("visits").alias("v")).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("v.parts") - 1)).alias("other"))
    meeting = ["bucket", "low", "high"]
    sets = sets.select("v.bucket", F.least("v.part", "other").alias("low"), F.greatest("v.part", "other").alias("high"), "v.part", "name", "root", "keys", "hashes")
    return sets.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(links, "a binary, b binary")


def near_duplicates(docs: DataFrame, settings: MinHashSettings = MinHashSettings()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked where their shingle sets are at least ``settings.percent``
    similar.  component_id is the smallest doc_id that links lead to, itself
    included, and kept marks the document that has it.  Null texts and texts
    without words are linked with nothing.  Repeated rows are returned each with
    the same result; a null doc_id is never a component's id unless it has no other.
    """
    sketches = saved(sketch(docs, settings), "sketches")
    members = sketches.where("n_shingles > 0").select("shingle_set", "n_shingles", F.explode("buckets").alias("bucket"))
    # Buckets with one set propose nothing; copies of a set count as one.
    stars = members.groupBy("bucket").agg(F.min("shingle_set").alias("b"), F.max("shingle_set").alias("last")).where("b < last").drop("last")
    crowded = saved(members.join(stars, "bucket").distinct(), "buckets")
    pairs = saved(crowded.where("shingle_set != b").select(F.col("shingle_set").alias("a"), "b").distinct(), "pairs")

    # One text of every set in a pair; sets of equal name are equal.
    needed = pairs.select(F.col("a").alias("shingle_set")).union(pairs.select("b")).distinct()
    rows = sketches.groupBy("shingle_set").agg(F.min("row").alias("row")).join(needed, "shingle_set")
    texts = saved(docs.select(row_key(), utf8()).join(rows, "row").select("shingle_set", "text"), "texts")
    links = saved(confirm(pairs, texts, settings), "links")
    roots = components(links)

    # Sets that share a bucket but no group yet may still be linked, past the star's middle.
    grouped = crowded.join(roots, crowded["shingle_set"] == roots["node"], "left").select("bucket", "shingle_set", "n_shingles", F.coalesce("root", "shingle_set").alias("root"))
    links = links.union(saved(compare_buckets(saved(grouped, "groups"), texts, settings), "links"))
    roots = components(links)

    named = sketches.join(roots, sketches["shingle_set"] == roots["node"], "left")
    # Documents without words stand alone, each under its own id.
    named = named.select("doc_id", "n_shingles", F.coalesce("root", "shingle_set").alias("root"))
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept")
    )
