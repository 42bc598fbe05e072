"""Subword ids of whole texts at the speed of a word lookup.

The tokenizer ignores case, drops white space and splits at it, so a text's
ids are those of its words in a row.  Words recur, so each Python worker keeps
the ids of those it met last, up to a limit in bytes.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: Bytes of words and ids after which those not met since the last time are forgotten, about.
MOST_BYTES = 40_000_000


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the rest for those from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


BYTE_CHARACTERS = byte_characters()


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable(dict[bytes, bytes]):
    """Maps a word to its ids as little-endian unsigned 32-bit numbers."""

    most_bytes = MOST_BYTES
    held = 0
    older: dict[bytes, bytes] = {}

    def look_up(self, word: bytes) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: bytes) -> bytes:
        if self.held > self.most_bytes:
            self.older = dict(self)
            self.clear()
            self.held = 0
        if (ids := self.older.get(word)) is None:
            ids = self.ids_of(word)
        self[word] = ids
        self.held += 170 + len(word) + len(ids)
        return ids

    def ids_of(self, word: bytes) -> bytes:
        end, before = word[-1:], word[-2:-1]
        if end in b".," and b"a" <= before.lower() <= b"z":
            return self[word[:-1]] + self[end]  # punctuation after a letter is a piece of its own
        if b"<|" not in word and (lower := word.lower()) != word:
            return self[lower]
        return self.look_up(word)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class WordIds(WordTable):
    """Ids of words by the tokenizer's own library."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)

    def look_up(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            # Already what the tokenizer makes of it: one piece, of which only the merges are left.
            found = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(found)}I", *found)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The process's copy of a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The process's word table for a tokenizer file."""
    return WordIds(path)
