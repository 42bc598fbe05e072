"""Quality rules on repetition inside a document, found with suffix arrays.

The words of a batch of documents are sorted into one suffix array by prefix
doubling; suffixes of different documents never compare equal.  Common
prefixes of neighbours give, for each word, the longest run from there that
occurs again in its document.  The union of these runs is the repeated part
of the text, the longest run is its longest repeat, and both are limited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentsignal.llm.batches import text_slices, utf8

SPACES = bytes([*range(9, 14), 32])
SYMBOLS = b"#*$%&|<>"
NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class RepetitionLimits:
    """Limits of a kept document.

    window: words a run needs to count as a repeat.  max_percent: largest share of
    words in repeats.  max_run: longest repeat in words.  min_words: fewest words.
    """

    window: int = 5
    max_percent: int = 20
    max_run: int = 100
    min_words: int = 10


def repeat_runs(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest run from it that occurs again in its document.

    ``words`` are ids of the words of all documents in a row, ``ends`` each word's
    document end.  Runs shorter than ``least`` count as 0; occurrences may overlap.
    """
    n = len(words)
    runs = np.zeros(n, np.int64)
    if not n:
        return runs
    # rank: place of a suffix's group in the order so far; equal within a group.
    rank = np.zeros(n, np.int64)
    alive, second, depth = np.arange(n), ends * (int(words.max()) + 1) + words, 1
    levels = []
    first = True
    while len(alive):
        if first:
            order = np.argsort(second, kind="stable")
            new_group = np.diff(second[order], prepend=-1) != 0
            old_start = np.zeros(n, np.int64)
            first = False
        else:
            after = alive + depth
            second = np.where(after < ends[alive], rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(rank[alive] * (n + 1) + second, kind="stable")
            a, b = rank[alive][order], second[order]
            old_group = np.diff(a, prepend=-1) != 0
            new_group = old_group | (np.diff(b, prepend=-1) != 0)
            at = np.flatnonzero(old_group)
            old_start = (a[at] - at)[np.cumsum(old_group) - 1]
            depth *= 2
        alive = alive[order]
        starts = np.flatnonzero(new_group)
        rank[alive] = (starts + old_start[starts])[np.cumsum(new_group) - 1]
        levels.append(rank.copy())
        sizes = np.diff(starts, append=len(alive))
        alive = alive[np.repeat(sizes > 1, sizes)]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Neighbours agree on 2**k words exactly if they had one rank at level k.
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    for k in range(len(levels) - 1, -1, -1):
        a, b = left[near] + common[near], right[near] + common[near]
        inside = (a < ends[left[near]]) & (b < ends[right[near]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[near[same]] += 1 << k
    common[common < least] = 0
    runs[left] = common
    runs[right] = np.maximum(runs[right], common)
    return runs


def covered(runs: np.ndarray) -> np.ndarray:
    """Whether each word lies in the union of the runs."""
    at = np.flatnonzero(runs)
    change = np.bincount(at, minlength=len(runs) + 1) - np.bincount(at + runs[at], minlength=len(runs) + 1)
    return np.cumsum(change)[:-1] > 0


def measure(texts: list[bytes], limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The columns of repetition_report() for some texts."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(ids.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    runs = repeat_runs(words, np.repeat(np.cumsum(sizes), sizes), limits.window)
    of = np.repeat(np.arange(len(texts)), sizes)
    repeated = np.bincount(of, covered(runs), len(texts)).astype(np.int64)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, of[at := np.flatnonzero(runs)], runs[at])
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    base_failed = (sizes < limits.min_words) | (100 * repeated > limits.max_percent * sizes)
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t.translate(None, SPACES + NOT_FIRST_BYTES)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated,
        "longest_repeat": longest,
        "base_failed": base_failed,
        "kept": ~base_failed & (longest <= limits.max_run),
    }


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document: doc_id, counts, longest repeat and whether it is kept.

    n_words counts runs of characters other than ASCII white space, word_chars
    their code points, n_symbols the characters ``#*$%&|<>``, n_dup_lines the
    lines with a word that equal an earlier line, and n_repeat_words the words
    inside a run of ``limits.window`` words or more that occurs twice.
    base_failed: too few words, or too large a share of repeated ones.  A kept
    document also has no repeat longer than ``limits.max_run`` words.

    Null and empty texts have no words, so they fail.  Repeated rows and null ids
    are returned as they are; other columns are ignored.
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = measure(batch["text"].to_pylist(), limits)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {k: pa.array(v) for k, v in columns.items()})

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in counts), "base_failed boolean", "kept boolean"])
    return docs.select("doc_id", utf8()).mapInArrow(report, schema)
