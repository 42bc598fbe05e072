"""Language identification by prediction by partial matching.

Every language has a variable-order context tree over bytes: counts of each
symbol after the two, one or no symbols before it.  An unseen symbol costs an
escape and is then coded in the next shorter context, without the symbols the
longer one already has.  Once the counts are frozen, the tree is written out
as a table of exact code lengths, and a text's language is the one that codes
the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import text_slices, utf8

#: Symbols: 128 classes of bytes, see symbol_of_byte().
BITS = 7
SIZE = 1 << BITS
UNKNOWN = "und"


def symbol_of_byte() -> np.ndarray:
    """A symbol for each byte value.

    Letters a-z without their case, one symbol each for white space and control
    characters, digits and other ASCII; of multi-byte characters, each following
    byte has its own symbol and the first bytes share 35.
    """
    b = np.arange(256)
    out = np.full(256, 28)
    out[b <= 32] = 0
    out[48:58] = 27
    out[65:91] = out[97:123] = np.arange(1, 27)
    out[128:192] = np.arange(29, 93)
    out[192:] = 93 + (b[192:] - 192) % 35
    return out.astype(np.int32)


SYMBOL = symbol_of_byte()


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol with the two before it, as one number, and where each text starts.

    Texts begin after two white-space symbols, which code the same for all.
    """
    joined = SYMBOL[np.frombuffer(b"  " + b"  ".join(texts) + b" ", np.uint8)]
    codes = (joined[:-2] << 2 * BITS) | (joined[1:-1] << BITS) | joined[2:]
    starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
    return codes, starts


def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's texts by language and code: one row per code seen."""
    counts: dict[str, np.ndarray] = {}
    for batch in text_slices(batches):
        by: dict[str, list[bytes]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            by.setdefault(lang, []).append(text)
        for lang, texts in by.items():
            total = counts.setdefault(lang, np.zeros(SIZE**3, np.int64))
            total += np.bincount(contexts(texts)[0], minlength=SIZE**3)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "code": pa.array(seen), "n": pa.array(total[seen])})


def code_lengths(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits of every symbol after every pair of symbols, given the counts."""
    counts = np.zeros(SIZE**3)
    counts[codes] = n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    chance = np.full(SIZE, 1 / SIZE)
    for own in (counts.sum((0, 1)), counts.sum(0), counts):
        seen = own > 0
        kinds, total = seen.sum(-1, keepdims=True), own.sum(-1, keepdims=True)
        shorter = np.where(seen, 0, chance)
        left = shorter.sum(-1, keepdims=True)
        # Nothing to escape to once all symbols are seen, nothing but that in a new context.
        escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
        escape = np.where(total == 0, 1, escape)
        chance = (1 - escape) * own / np.maximum(total, 1) + escape * shorter / np.where(left > 0, left, 1)
    return -np.log2(chance).reshape(-1)


class LanguageModel:
    """Frozen code lengths of each learned language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.counts = counts
        self.langs = sorted(counts)
        self._table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_table": None}  # tasks get the counts, which are far smaller

    def table(self) -> np.ndarray:
        if self._table is None:
            self._table = np.stack([code_lengths(*self.counts[x]) for x in self.langs], 1).astype(np.float32)
        return self._table

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """What each text costs in each language."""
        codes, starts = contexts(texts)
        table = self.table()
        return np.stack([np.add.reduceat(table[:, k][codes], starts, dtype=np.float64) for k in range(len(self.langs))], 1)

    def recognises(self, texts: list[bytes]) -> np.ndarray:
        """Whether a text has a letter and some language codes it better than no model at all would."""
        if not self.langs or not texts:
            return np.zeros(len(texts), bool)
        return np.array([has_letter(t) for t in texts]) & (self.bits(texts).min(1) < [BITS * (len(t) + 2) for t in texts])

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language and its posterior probability, with all languages equally likely before."""
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.bits(texts)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        lettered = np.array([has_letter(t) for t in texts], bool)
        return [self.langs[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, score, 0.0)


def has_letter(text: bytes) -> bool:
    return text.lower() != text.upper() or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count contexts over all labelled texts of ``docs`` (text, lang).

    Rows without a language teach nothing.  What reaches the driver is bounded by
    the number of languages times the contexts of two symbols, not by the texts.
    """
    rows = (
        docs.where(F.col("lang").isNotNull())
        .select(utf8(), F.col("lang"))
        .mapInArrow(count_contexts, "lang string, code bigint, n bigint")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    lang, code, n = rows["lang"].to_numpy(), rows["code"].to_numpy(), rows["n"].to_numpy()
    return LanguageModel({x: (code[lang == x], n[lang == x]) for x in sorted(set(lang))})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is
    null or has no letter, or nothing was learned.  Only the text is looked at.
    Rows are returned one for one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs, score = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(langs, pa.string()), "score": pa.array(score)})

    return docs.select("doc_id", utf8()).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
