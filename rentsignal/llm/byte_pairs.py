"""Byte-level byte-pair encoding of many pieces at once, in numpy matrices.

Pieces of like length lie below each other in a padded matrix of token ids.
In each round every row merges its leftmost pair of least rank and closes the
gap; rows with no pair left to merge leave the matrix.  Which token a pair
makes is looked up in an open-addressed hash table, for all rows in one go.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import text_slices

#: What texts are split into before merges apply; the pattern belongs to the rank files.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.int32(np.iinfo(np.int32).max)
WIDEST = 256  # bytes of the longest pieces in a matrix
MOST_BYTES = 100_000_000  # of pieces and ids that a task remembers; past that it starts anew


class PairTable:
    """The token that two neighbouring tokens make, or NONE."""

    def __init__(self, pairs: np.ndarray):
        """``pairs`` has rows of left, right and merged token."""
        self.bits = int(4 * len(pairs) + 16).bit_length()
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        keys, merged = pairs[:, 0] << 32 | pairs[:, 1], pairs[:, 2]
        slot = self.slots(keys)
        while len(keys):  # those that find their slot taken go on to the next one
            places, at = np.unique(slot, return_index=True)
            at = at[self.keys[places] < 0]
            self.keys[slot[at]], self.merged[slot[at]] = keys[at], merged[at]
            rest = np.ones(len(keys), bool)
            rest[at] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) % len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self.slots(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.merged[slot], NONE)
        lost = np.flatnonzero((there != keys) & (there >= 0))
        while len(lost):
            slot[lost] = (slot[lost] + 1) % len(self.keys)
            there = self.keys[slot[lost]]
            hit = there == keys[lost]
            found[lost[hit]] = self.merged[slot[lost[hit]]]
            lost = lost[~hit & (there >= 0)]
        return found.reshape(left.shape)


class ByteVocabulary:
    """Tokens by rank; a token's rank is its id and the order of its merge."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.names = {rank: token for token, rank in self.ranks.items()}
        self.decimal = {rank: b"%d" % rank for rank in self.names}
        self.pad = max(self.names) + 1
        find = self.ranks.get
        halves = ((find(t[:i]), find(t[i:]), rank) for t, rank in self.ranks.items() for i in range(1, len(t)))
        self.pairs = PairTable(np.array([h for h in halves if h[0] is not None and h[1] is not None], np.int64).reshape(-1, 3))
        self.of_byte = np.array([find(bytes([b]), self.pad) for b in range(256)], np.int32)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece, all merged side by side."""
        out: list[list[int]] = [[self.ranks[p]] if p in self.ranks else [] for p in pieces]
        left = [i for i, ids in enumerate(out) if not ids and pieces[i]]
        # Buckets of lengths up to 4, 8, 12 ... bytes, so that rows have little padding.
        left.sort(key=lambda i: len(pieces[i]))
        start = 0
        while start < len(left):
            width = -(-len(pieces[left[start]]) // 4) * 4
            if width > WIDEST:
                out[left[start]] = self.merge_alone(pieces[left[start]])
                start += 1
                continue
            end = start
            while end < len(left) and len(pieces[left[end]]) <= width and (end - start) * width < 1 << 20:
                end += 1
            for i, ids in zip(left[start:end], self.merge_rows([pieces[i] for i in left[start:end]], width)):
                out[i] = ids
            start = end
        return out

    def merge_rows(self, pieces: list[bytes], width: int) -> list[list[int]]:
        lengths = np.array([len(p) for p in pieces])
        used = np.arange(width + 1) < lengths[:, None]
        ids = np.full(used.shape, self.pad, np.int32)
        ids[used] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        merged = self.pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = merged.argmin(1)  # the leftmost of the least
            every = np.arange(len(rows))
            token = merged[every, at]
            over = token == NONE
            if over.any():
                for row, own, n in zip(rows[over].tolist(), ids[over].tolist(), lengths[over].tolist()):
                    done[row] = own[:n]
                rows, ids, merged, lengths, at, token = (x[~over] for x in (rows, ids, merged, lengths, at, token))
                width = int(lengths.max(initial=1))
                ids, merged = ids[:, : width + 1], merged[:, :width]
                every = np.arange(len(rows))
            # Close the gap: what lies behind the pair moves up by one.
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = self.pad
            merged[:, :-1] = np.where(behind[:, :-1], merged[:, 1:], merged[:, :-1])
            merged[:, -1] = NONE
            ids[every, at] = token
            lengths = lengths - 1
            before = np.maximum(at - 1, 0)
            merged[every, before] = self.pairs.find(ids[every, before], ids[every, before + 1])
            merged[every, at] = self.pairs.find(ids[every, at], ids[every, at + 1])
        return done

    def merge_alone(self, piece: bytes) -> list[int]:
        """The same merges in the same order, for a piece too long to look through in every round."""
        ids: list[int | None] = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n, find, name = len(ids), self.ranks.get, self.names
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pair = lambda i: find(name[ids[i]] + name[ids[after[i]]]) if i >= 0 and after[i] < n else None
        heap = [(token, i) for i in range(n) if (token := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            token, i = heapq.heappop(heap)
            if ids[i] is None or pair(i) != token:
                continue  # one of the two has merged since
            gone = after[i]
            ids[i], ids[gone], after[i] = token, None, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if (token := pair(j)) is not None:
                    heapq.heappush(heap, (token, j))
        return [i for i in ids if i is not None]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The process's copy of a rank file."""
    return ByteVocabulary(path)


def text_ids(texts: Iterable[list[str]], vocabulary: ByteVocabulary, pattern: str = PIECES) -> Iterator[list[list[int]]]:
    """Ids of each text, a list of texts at a time.  Pieces met before are not merged again."""
    split = regex.compile(pattern).findall
    known: dict[str, bytes] = {}
    held = 0
    for some in texts:
        pieces = [split(t) for t in some]
        if held > MOST_BYTES:
            known, held = {}, 0
        new = list(set().union(*pieces) - known.keys())
        for piece, ids in zip(new, vocabulary.encode([p.encode() for p in new])):
            known[piece] = packed = array("I", ids).tobytes()
            held += 190 + len(piece) + len(packed)
        yield [memoryview(b"".join(map(known.__getitem__, own))).cast("I").tolist() for own in pieces]


def byte_token_roundtrip(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``ranks`` is the path of a file with a token in Base64 and its rank in each line.
    The digests are over the decimal ids joined by commas and over the decoded
    bytes, which are those of the text.  Null and empty texts have no tokens.  Rows
    are returned one for one; other columns are ignored.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(ranks)
        ids_of: list[pa.Array] = []

        def texts() -> Iterator[list[str]]:
            for batch in text_slices(batches):
                ids_of.append(batch["doc_id"])
                yield batch["text"].to_pylist()

        for found in text_ids(texts(), vocabulary):
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids_of.pop(),
                "n_tokens": pa.array(map(len, found), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(b",".join(map(vocabulary.decimal.__getitem__, ids))).hexdigest() for ids in found], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(vocabulary.decode(ids)).hexdigest() for ids in found], pa.string()),
            })

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
