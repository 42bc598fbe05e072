"""Pack documents into sequences of a fixed capacity by harmonic classes.

A document's ids are cut into full sequences, then into halves, quarters and
so on of a sequence down to ``least`` ids, and a last short piece.  All pieces
of one length form a class, of which a fixed number fills a bin.  Workers
number their pieces on their own; a small table of counts turns the numbers
into places, so the pieces themselves are never shuffled.  Only the unfilled
last bin of each class is left, whose pieces share further bins.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved, text_slices, utf8
from rentsignal.llm.subwords import word_ids

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut(tokens: int, capacity: int, least: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece, the longest first."""
    start = 0
    size = capacity
    while size >= least:
        while tokens - start >= size:
            yield start, size
            start += size
        if size % 2:
            break
        size //= 2
    if start < tokens:
        yield start, tokens - start


def leftover_places(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Places of the pieces that fill no bin of their own class.

    ``counts`` has the pieces of each length.  Returns (length, number, bin, offset)
    of each leftover piece and how many bins they take.  There are fewer such
    pieces than ``capacity`` for each length, however large the input.
    """
    bins: list[int] = []
    places = []
    for length in sorted(counts, reverse=True):
        each = capacity // length
        first_open = 0
        for number in range(counts[length] // each * each, counts[length]):
            while first_open < len(bins) and bins[first_open] + length > capacity:
                first_open += 1
            if first_open == len(bins):
                bins.append(0)
            places.append((length, number, first_open, bins[first_open]))
            bins[first_open] += length
    return places, len(bins)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, least: int = 64, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``start`` is the piece's place in its document, ``offset`` that in its sequence.
    ids_crc32 is over the piece's ids as little-endian unsigned 32-bit numbers.
    Each document ends with ``end_id``, so a null or empty text is one piece of one
    id.  Repeated rows are packed each for itself; other columns are ignored.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_ids(tokenizer), end_id.to_bytes(4, "little")
        worker, made = TaskContext.get().partitionId(), Counter()
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = table.encode(text) + end
                for start, length in cut(len(ids) // 4, capacity, least):
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, worker, made[length]))
                    made[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=out)

    names = [*(x.split()[0] for x in PIECE.split(", ")), "worker", "number"]
    out = pa.schema([(n, pa.int64()) for n in names])
    cuts = saved(docs.select("doc_id", utf8()).mapInArrow(pieces, f"{PIECE}, worker bigint, number bigint"), "pieces")

    made = cuts.groupBy("length", "worker").agg(F.count("*").alias("made"))
    before = F.sum("made").over(Window.partitionBy("length").orderBy("worker")) - F.col("made")
    firsts = made.select("length", "worker", before.alias("first"))
    counts = {r["length"]: r["made"] for r in made.groupBy("length").agg(F.sum("made").alias("made")).collect()}

    spark = docs.sparkSession
    bases, total = [], 0
    for length, n in sorted(counts.items(), reverse=True):
        each = capacity // length
        bases.append((length, each, n // each, total))
        total += n // each
    classes = spark.createDataFrame(bases, "length bigint, each bigint, full bigint, base bigint")
    places, _ = leftover_places(counts, capacity)
    rest = spark.createDataFrame([(a, b, c + total, d) for a, b, c, d in places], "length bigint, place bigint, rest_id bigint, rest_offset bigint")

    # Both tables have at most a row per length, or per length and place in a bin.
    placed = cuts.join(firsts, ["length", "worker"]).withColumn("place", F.col("first") + F.col("number"))
    placed = placed.join(F.broadcast(classes), "length").join(F.broadcast(rest), ["length", "place"], "left")
    own = F.floor(F.col("place") / F.col("each")).cast("bigint")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("rest_id", F.col("base") + own).alias("sequence_id"),
        F.coalesce("rest_offset", (F.col("place") % F.col("each")) * F.col("length")).alias("offset"),
    )
