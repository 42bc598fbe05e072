"""Byte-pair encoding as a streaming transducer with bounded lookahead.

No token is longer than the longest entry of the merge list, so a new token
can only start at one of the last so many places.  The transducer keeps how
the text up to each of those places is encoded; what all of them have in
common can no longer change and is emitted.  Memory so depends on the merge
list, not on the text.  Decoding is a state machine from bytes to text that
takes ids one by one.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rentsignal.llm.batches import text_slices, utf8
from rentsignal.llm.subwords import BYTE_CHARACTERS, WordTable

#: What a text is split into before merges apply; the pattern belongs to the vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NO_MERGE = 1 << 62


class MergeList:
    """A byte-level merge list whose pieces end in a marked symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            full = json.load(file)
        model = full["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in full["added_tokens"]}
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        ids = self.vocabulary
        # Rank and result in one number, so that the least is the next merge.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(model["merges"])}
        spelled = {t: self.symbols(t) for t in ids}
        self.lookahead = max(map(len, spelled.values()))
        # Every way in which a token can end, with an id where the merges make that a token.
        self.endings = {t[i:]: -1 for t, symbols in spelled.items() for i in range(len(symbols))}
        self.edges = {ids[t]: edges for t, symbols in spelled.items() if (edges := self.edges_of(symbols))}
        self.endings |= {t: ids[t] for t in ids if ids[t] in self.edges}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.fits = lru_cache(maxsize=200_000)(self._fits)
        self.short_piece = lru_cache(maxsize=100_000)(self._piece)

    def symbols(self, piece: str) -> list[str]:
        """Single characters; the end mark belongs to the last."""
        if self.end and piece.endswith(self.end) and piece != self.end:
            bare = piece[: -len(self.end)]
            return [*bare[:-1], bare[-1] + self.end]
        return list(piece)

    def merge(self, symbols: list[str]) -> list[int]:
        """Apply the merges in their order to a whole piece."""
        ids = [self.vocabulary[s] for s in symbols]
        find = self.merges.get
        next_merges = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while next_merges and (best := min(next_merges)) != NO_MERGE:
            i = next_merges.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del next_merges[i]
            if i:
                next_merges[i - 1] = find((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(next_merges):
                next_merges[i] = find((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def edges_of(self, symbols: list[str]) -> tuple[list[int], list[int], bool] | None:
        """How the first and the last part of a token grow, if the merges make it one.

        Each is a list of parts and of the merges that take them up, in turn.  The
        flag tells whether merges come in the order of their ranks.
        """
        ids = [self.vocabulary[s] for s in symbols]
        first, last, before, ordered = [ids[0]], [ids[-1]], -1, True
        while len(ids) > 1:
            merges = [self.merges.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
            best = min(merges)
            if best == NO_MERGE:
                return None
            i = merges.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            if i == 0:
                first += [best, ids[0]]
            if i == len(ids) - 1:
                last += [best, ids[-1]]
            ordered, before = ordered and before <= best, best
        return [*first, NO_MERGE], [*last, NO_MERGE], ordered

    def _fits(self, before: int, token: int) -> bool:
        """Whether the merges leave ``token`` whole, right after ``before``."""
        (_, left, one), (right, _, other) = self.edges[before], self.edges[token]
        if not (one and other):
            return self.merge(self.symbols(self.names[before]) + self.symbols(self.names[token])) == [before, token]
        i = j = 0
        while True:
            across, own, next_own = self.merges.get((left[i], right[j]), NO_MERGE), left[i + 1], right[j + 1]
            if across < own and across <= next_own:  # of equal merges, the leftmost comes first
                return False
            if own == next_own == NO_MERGE:
                return True
            if own <= next_own:
                i += 2
            else:
                j += 2

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Ids of a piece of any length, each emitted soon after nothing that follows can change it."""
        endings, fits, lookahead = self.endings, self.fits, self.lookahead
        # For each place between symbols: the last token of the text up to it, and the place where that starts.
        tokens, starts, recent = [-1], [0], []
        full = 2 * lookahead
        for symbol in symbols:
            recent.append(symbol)
            text = ""
            for start in range(len(recent) - 1, -1, -1):
                text = recent[start] + text
                token = endings[text]
                if token >= 0 and ((before := tokens[start]) < 0 or fits(before, token)):
                    break
            tokens.append(token)
            starts.append(start)
            if len(recent) >= full:
                # New tokens start at the last places only; what leads to all of them is settled.
                ways = set(range(len(tokens) - lookahead, len(tokens)))
                while len(ways) > 1:
                    ways.add(starts[last := max(ways)])
                    ways.remove(last)
                (settled,) = ways
                yield from self.path(tokens, starts, settled)
                tokens, starts, recent = tokens[settled:], [max(0, s - settled) for s in starts[settled:]], recent[settled:]
                full = len(recent) + lookahead
        yield from self.path(tokens, starts, len(recent))

    @staticmethod
    def path(tokens: list[int], starts: list[int], place: int) -> list[int]:
        """The tokens from the first place to ``place``."""
        found = []
        while place:
            found.append(tokens[place])
            place = starts[place]
        return found[::-1]

    def _piece(self, piece: str) -> list[int]:
        symbols = list(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        symbols[-1] += self.end
        return list(self.stream(symbols))

    def encode_word(self, word: str) -> list[int]:
        """Ids of text without white space at its ends, special tokens included."""
        ids: list[int] = []
        for part in self.splitter.split(word) if self.splitter else [word]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in PIECES.findall(part):
                # Short pieces, such as digits, recur in many words.
                ids += self.short_piece(piece) if len(piece) <= 16 else self._piece(piece)
        return ids


class Decoder:
    """Turns ids into text one by one; bytes of an unfinished character wait for the rest."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.bytes = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token: int) -> str:
        name = self.merges.names[token]
        if name in self.merges.special:
            return self.state.decode(b"", True) + name
        ends = bool(self.merges.end) and name.endswith(self.merges.end)
        bare = name[: -len(self.merges.end)] if ends else name
        return self.state.decode(bytes(self.bytes[c] for c in bare)) + " " * ends

    def finish(self) -> str:
        return self.state.decode(b"", True)


@lru_cache(maxsize=2)
def merge_list(path: str) -> MergeList:
    """The process's copy of a tokenizer file."""
    return MergeList(path)


class MergedWords(WordTable):
    """Ids of words by the merge list.  New words take long, so more of them are kept."""

    most_bytes = 100_000_000

    def __init__(self, path: str):
        self.merges = merge_list(path)
        self.decimal = {i: b"%d" % i for i in self.merges.names}
        self.spelled = {i: t.encode() for i, t in self.merges.names.items()}

    def look_up(self, word: bytes) -> bytes:
        ids = self.merges.encode_word(word.decode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def merged_words(path: str) -> MergedWords:
    """The process's word table for a tokenizer file."""
    return MergedWords(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are over the decimal ids joined by spaces and over the decoded
    text.  A vocabulary without a decoder of its own decodes to its tokens' names
    joined by spaces.  Null and empty texts have no tokens.  Rows are returned one
    for one; other columns are ignored.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = merged_words(tokenizer)
        for batch in text_slices(batches):
            n, ids_digest, text_digest = [], [], []
            for text in batch["text"].to_pylist():
                ids = memoryview(words.encode(text)).cast("I").tolist()
                n.append(len(ids))
                ids_digest.append(hashlib.sha256(b" ".join(map(words.decimal.__getitem__, ids))).hexdigest())
                text_digest.append(hashlib.sha256(b" ".join(map(words.spelled.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids_digest), "decoded_sha256": pa.array(text_digest)})

    return docs.select("doc_id", utf8()).mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
