"""Remove long strings that occur more than once in a corpus.

Each string of ``least`` bytes belongs to the smallest of its short hashes, so
equal strings meet under one hash and lie alike round it.  A stretch of text
whose strings share a hash is a segment.  Segments whose hash or whole text is
unique need no comparison; the others of a hash are compared by merging their
Burrows-Wheeler transforms.  Hashes with more segments than one task should
hold are compared string by string instead, counted across all tasks.

Passages of words are found in the same way, in texts that have a digest of
fixed size in place of each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved, text_slices, utf8
from rentsignal.llm.interleave import merged_order

BASE = 0x9E3779B97F4A7C15 | 1
PLACE_BITS = 31
BLOCK = 8  # bytes that the transforms take as one symbol, and of a word's digest
Places = Callable[[bytes, np.ndarray], np.ndarray]  # from a text and its runs to starts and ends in bytes, a pair to a row
SEGMENT = "anchor bigint, segment bigint, start bigint, strings bigint, lead bigint"


@dataclass(frozen=True)
class RepeatSettings:
    """least: bytes of a string that counts as repeated.  gram: bytes of the hashes that strings
    are grouped by.  together: most segments of a hash that one task compares."""

    least: int = 400
    gram: int = 50
    together: int = 20_000


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    steps = np.ones((2, count + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: of the rest of one block and the start of the next."""
    n = len(values)
    whole = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    whole[:n] = values
    rows = whole.reshape(-1, width)
    start = np.minimum.accumulate(rows, axis=1).ravel()
    rest = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(rest[: n - width + 1], start[width - 1 : n])


def segments(text: bytes, settings: RepeatSettings) -> list[np.ndarray]:
    """Anchor, digest, start, number of strings and bytes before the anchor of each segment."""
    n, gram, least = len(text), settings.gram, settings.least
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:n], out=sums[1:])
    grams = mix((sums[gram:] - sums[: n - gram + 1]) * down[: n - gram + 1])
    # The place is part of the value: of equal hashes the last one counts.
    mask = np.uint64((1 << PLACE_BITS) - 1)
    places = mask - np.arange(len(grams), dtype=np.uint64)
    anchor = (mask - (window_min((grams & ~mask) | places, least - gram + 1) & mask)).astype(np.int64)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    strings = np.diff(start, append=len(anchor))
    end = start + strings + least - 1
    digest = mix((sums[end] - sums[start]) * down[start] + strings.astype(np.uint64))
    at = anchor[start]
    return [grams[at].view(np.int64), digest.view(np.int64), start, strings, at - start]


def text_key() -> Column:
    return F.unhex(F.md5(utf8())).alias("text_key")


def find_segments(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, found = [], []
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist()):
                if len(text) >= settings.least:
                    found.append(segments(text, settings))
                    keys += [key] * len(found[-1][0])
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *columns], ["text_key", *(x.split()[0] for x in SEGMENT.split(", "))])

    return docs.select("text_key", "text").mapInArrow(find, f"text_key binary, {SEGMENT}")


def repeated_strings(texts: list[bytes], leads: list[int], least: int) -> list[np.ndarray]:
    """For each segment, which of its strings occur in another of the segments, or again in itself.

    ``leads`` has the bytes before each segment's anchor.  Segments are cut into
    blocks from there, so that equal strings are cut alike.
    """
    depth = least // BLOCK - 1  # whole blocks in every string, wherever it starts
    rest = least - depth * BLOCK  # and its other bytes, before and after them
    shift = [lead % BLOCK for lead in leads]
    count = [(len(t) - s) // BLOCK for t, s in zip(texts, shift)]
    blocks = np.frombuffer(b"".join(t[s : s + n * BLOCK] for t, s, n in zip(texts, shift, count)), np.uint64)
    symbols = np.unique(blocks, return_inverse=True)[1] + 1
    first_block = np.cumsum([0, *count[:-1]])
    order, common = merged_order(symbols, first_block, depth)
    group = np.cumsum(common < depth)
    shared = np.bincount(group, minlength=len(group) + 1)[group] > 1

    base = np.cumsum([0, *(len(t) for t in texts[:-1])])
    ends = base + [len(t) for t in texts]
    whole = np.frombuffer(b"".join(texts) + bytes(rest), np.uint8).astype(np.uint64)
    place, group = order[shared], group[shared]
    text = np.searchsorted(first_block, place, "right") - 1
    at = base[text] + np.array(shift)[text] + (place - first_block[text]) * BLOCK
    marked = np.zeros(len(whole), bool)
    for back in range(BLOCK):
        inside = (at - back >= base[text]) & (at - back + least <= ends[text])
        start = at[inside] - back
        edge = np.zeros((len(start), 2), np.uint64)
        for i in range(rest):  # the bytes round the common blocks, eight to a number
            byte = whole[start + (i if i < back else i + depth * BLOCK)]
            edge[:, i // 8] = (edge[:, i // 8] << np.uint64(8)) | byte
        sort = np.lexsort((edge[:, 1], edge[:, 0], group[inside]))
        rows = np.column_stack([group[inside].astype(np.uint64), edge])[sort]
        same = (rows[1:] == rows[:-1]).all(1)
        marked[start[sort[1:][same]]] = marked[start[sort[:-1][same]]] = True
    return [marked[a : b - least + 1] for a, b in zip(base, ends)]


def runs_of(marked: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).tolist()


def compare(batches: Iterable[pa.RecordBatch], least: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings of each segment.  Rows come in order of anchor and segment."""

    def results(rows: list[tuple]) -> pa.RecordBatch:
        marked = repeated_strings([r[2] for r in rows], [r[3] for r in rows], least)
        return pa.RecordBatch.from_pydict({"anchor": pa.array([r[0] for r in rows], pa.int64()), "segment": pa.array([r[1] for r in rows], pa.int64()), "runs": pa.array([runs_of(m) for m in marked], pa.list_(pa.int64()))})

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "segment", "piece", "lead"))):
            if rows and row[:2] == rows[-1][:2]:
                continue
            if held > most_bytes and row[0] != rows[-1][0]:  # an anchor's segments stay together
                yield results(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[2])
    if rows:
        yield results(rows)


def count_strings(pieces: DataFrame, least: int) -> DataFrame:
    """What compare() returns, by counting every string across all tasks."""
    place = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - least)).alias("place")
    strings = pieces.select("anchor", "segment", "piece", place)
    strings = strings.select("anchor", "segment", "place", F.md5(F.substring("piece", F.col("place") + 1, F.lit(least))).alias("string"))
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    own = F.sort_array(F.collect_set(F.col("place").cast("bigint")))
    runs = F.flatten(F.transform(own, lambda p: F.array(p, p + 1)))
    return strings.join(repeated, "string").groupBy("anchor", "segment").agg(runs.alias("runs"))


def find_repeats(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """(text_key, runs): where the repeated strings of each text start.  Needs columns text_key and text."""
    least = settings.least
    found = saved(find_segments(texts, settings), "segments")
    common = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Copies of a text have the same segments; one row stands for them all.
    found = found.join(common, "anchor").groupBy("text_key", "start", "anchor", "segment", "strings", "lead").agg(F.count("*").alias("n"))
    found = saved(found, "common-segments")
    kinds = found.groupBy("anchor", "segment").agg(F.sum("n").alias("n"), F.min(F.struct("text_key", "start", "strings", "lead")).alias("one"))
    kinds = saved(kinds, "segment-kinds")
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")

    # One text of each segment that has others to be compared with.
    wanted = kinds.join(crowds, "anchor").groupBy("one.text_key").agg(F.collect_list(F.struct("anchor", "segment", "segments", "one.start", "one.strings", "one.lead")).alias("wanted"))
    sources = texts.join(wanted, "text_key")
    one = sources.select("text", F.explode("wanted").alias("w"))
    piece = F.substring("text", F.col("w.start").cast("int") + 1, (F.col("w.strings") + least - 1).cast("int")).alias("piece")
    pieces = saved(one.select("w.anchor", "w.segment", "w.segments", "w.lead", piece), "pieces")
    few = pieces.where(F.col("segments") <= settings.together).repartition("anchor").sortWithinPartitions("anchor", "segment")
    runs = few.select("anchor", "segment", "piece", "lead").mapInArrow(lambda it: compare(it, least), "anchor bigint, segment bigint, runs array<bigint>")
    many = pieces.where(F.col("segments") > settings.together).dropDuplicates(["anchor", "segment"])
    runs = runs.union(count_strings(many, least)).where(F.size("runs") > 0)

    # A segment that occurs twice is repeated as a whole.
    totals = kinds.select("anchor", "segment", F.col("n").alias("total")).join(runs, ["anchor", "segment"], "left").where("total > 1 or runs is not null")
    judged = found.join(totals, ["anchor", "segment"]).withColumn("runs", F.when(F.col("total") > 1, F.array(F.lit(0).cast("bigint"), "strings")).otherwise(F.col("runs")))
    return judged.groupBy("text_key").agg(F.collect_list(F.transform("runs", lambda r: r + F.col("start"))).alias("runs"))


def remove_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings(), passage_words: int | None = None) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept_text in place of text.

    Every byte covered by a string of ``settings.least`` bytes that also starts
    anywhere else is removed, in whichever document; overlaps count, and strings are
    judged on the input.  kept_text is binary: the rest of the UTF-8 bytes in order.
    With ``passage_words``, n_passage_bytes counts the bytes of the input in passages
    of so many words that occur more than once, which may be shorter than such
    strings; that takes a second search.
    Null texts count as empty.  Repeated rows repeat each other, so their long texts go.
    Needs column text; others are returned as they are, unless named like a new one.
    """
    spans = find_repeats(docs.select(text_key(), utf8()), settings)
    strings = lambda text, runs: runs + [0, settings.least - 1]
    if passage_words is None:
        return without(docs, spans, strings)
    return without(docs, spans, strings, find_passages(docs, passage_words), passage_places(passage_words))


def word_starts(text: bytes) -> np.ndarray:
    """Where each word starts, and the text's end.

    Words lie between white space; a Chinese or Japanese character is one by itself.
    """
    b = np.frombuffer(b" " + text, np.uint8)
    space = (b == 32) | (b >= 9) & (b <= 13)
    alone = (b >= 0xE3) & (b <= 0xE9)  # first of three bytes
    new = space[:-1] | alone[1:]
    new[3:] |= alone[1:-3]
    return np.append(np.flatnonzero(new & ~space[1:]), len(text))


def word_digests(text: bytes) -> bytes:
    """The text with BLOCK bytes in place of each word, the same for equal words."""
    start = word_starts(text)
    up, down = powers(len(text))
    b = np.frombuffer(text, np.uint8)
    space = (b == 32) | (b >= 9) & (b <= 13)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(np.where(space, np.uint64(0), b + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix(mix((sums[start[1:]] - sums[start[:-1]]) * down[start[:-1]])).tobytes()


def find_passages(docs: DataFrame, words: int) -> DataFrame:
    """(text_key, runs) of the passages of ``words`` words that occur more than once, in bytes of their digests."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"text_key": batch["text_key"], "text": pa.array(map(word_digests, batch["text"].to_pylist()), pa.binary())})

    texts = docs.select(text_key(), utf8()).mapInArrow(digests, "text_key binary, text binary")
    return find_repeats(texts, RepeatSettings(least=words * BLOCK, gram=8 * BLOCK))


def passage_places(words: int) -> Places:
    def places(text: bytes, runs: np.ndarray) -> np.ndarray:
        first = -(-runs // BLOCK)  # only strings that start with a word count
        first = first[first[:, 0] < first[:, 1]]
        return word_starts(text)[first + [0, words - 1]]

    return places


def remove_passages(docs: DataFrame, words: int = 51) -> DataFrame:
    """``docs`` without the passages of ``words`` words that occur more than once.

    Words are removed whole, with the white space after them; how much white space
    lies between words makes no difference.  Columns are those of remove_repeats().
    """
    return without(docs, find_passages(docs, words), passage_places(words))


def covered(text: bytes, runs: list[list[int]] | None, places: Places) -> np.ndarray:
    """Which bytes of a text lie in its runs."""
    change = np.zeros(len(text) + 1, np.int32)
    ends = places(text, np.array([x for r in runs or [] for x in r], np.int64).reshape(-1, 2))
    np.add.at(change, ends[:, 0], 1)
    np.add.at(change, ends[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def without(docs: DataFrame, spans: DataFrame, places: Places, passages: DataFrame | None = None, passage_places: Places | None = None) -> DataFrame:
    """``docs`` without the bytes in ``spans``, and with the number of those in ``passages`` if given."""
    new = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_text": pa.binary()} | ({"n_passage_bytes": pa.int64()} if passages else {})
    others = [c for c in docs.columns if c != "text" and c not in new]
    names = {c: f"other_{i}" for i, c in enumerate(others)}
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), utf8())
    rows = rows.withColumn("text_key", text_key()).join(spans, "text_key", "left")
    if passages:
        rows = rows.join(passages.withColumnRenamed("runs", "passages"), "text_key", "left")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns: dict[str, list] = {name: [] for name in new}
            texts = batch["text"].to_pylist()
            for text, runs in zip(texts, batch["runs"].to_pylist()):
                gone = covered(text, runs, places)
                columns["n_bytes"].append(len(text))
                columns["n_removed"].append(int(gone.sum()))
                columns["n_spans"].append(len(runs_of(gone)) // 2)
                columns["kept_text"].append(np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text)
            if passage_places:
                columns["n_passage_bytes"] = [int(covered(t, runs, passage_places).sum()) if runs else 0 for t, runs in zip(texts, batch["passages"].to_pylist())]
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in names.values()} | {n: pa.array(c, new[n]) for n, c in columns.items()})

    kinds_of = dict(rows.dtypes)
    kinds = {pa.int64(): "bigint", pa.binary(): "binary"}
    schema = ", ".join([*(f"{n} {kinds_of[n]}" for n in names.values()), *(f"{n} {kinds[t]}" for n, t in new.items())])
    return rows.drop("text_key").mapInArrow(remove, schema).toDF(*others, *new)
