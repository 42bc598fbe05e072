"""Repeated strings of a collection by merging Burrows-Wheeler transforms.

Each shard of the collection has its suffixes in order and so its transform:
the symbol before each suffix.  The transforms are merged by refining an
interleave of the shards: every round sorts it stably by the transforms'
symbols, after which the suffixes are in order of one symbol more.  The round
in which two neighbours part tells their common prefix.
"""

from __future__ import annotations

import numpy as np

SHARD = 1 << 16


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable argsort of numbers below 2**32, half by half."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of all strings in order, by prefix doubling.

    ``ends`` has the end of each symbol's string; of equal suffixes the earlier string comes first.
    """
    n = len(symbols)
    at, depth, rank = np.arange(n), 1, symbols.astype(np.int64)
    while True:
        after = np.minimum(at + depth, n - 1)
        pair = np.where(at + depth < ends, rank[after] + 1, 0)
        order = np.lexsort((pair, rank))
        new = np.append(False, (rank[order][1:] != rank[order][:-1]) | (pair[order][1:] != pair[order][:-1]))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        depth *= 2
        if depth >= int((ends - at).max(initial=0)):
            return order


def merged_order(symbols: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` symbols, and how many each shares with the one before.

    ``symbols`` are positive and hold all strings in a row, of which ``starts`` has the
    starts.  A suffix includes its string's end as a last symbol.  Common prefixes
    are counted up to ``depth``.
    """
    # An end symbol (0) is put after each string, and suffixes start at any of its symbols.
    count = len(starts)
    lengths = np.diff(starts, append=len(symbols))
    n = len(symbols) + count
    string = np.repeat(np.arange(count), lengths + 1)
    text = np.zeros(n, np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(count), lengths)] = symbols
    ends = np.cumsum(lengths + 1)
    firsts = ends - lengths - 1

    # Shards of whole strings, each with its own suffix order and transform.
    shard_of_string = firsts // SHARD
    _, shard_of_string = np.unique(shard_of_string, return_inverse=True)
    shard = shard_of_string[string]
    bounds = np.searchsorted(shard, np.arange(shard[-1] + 2 if n else 1))
    suffix = np.concatenate([sorted_suffixes(text[a:b], ends[string[a:b]] - a) + a for a, b in zip(bounds, bounds[1:])] or [np.zeros(0, np.int64)])
    before = np.where(suffix == firsts[string[suffix]], 0, text[suffix - 1])
    shard = shard[suffix].astype(np.uint16)

    # merged: which place of the shards' orders comes next; within a shard the order stays.
    merged, common, group = np.arange(n), np.full(n, -1, np.int64), np.zeros(n, np.int64)
    ordered = np.sort(text)
    # Suffixes part where their first symbols do; strings' ends are never equal.
    new_symbol = np.append(True, ordered[1:] != ordered[:-1])[:n] | (ordered == 0)
    for length in range(depth):
        by_symbol = stable_order(before[merged])
        owner, group = shard[merged[by_symbol]], group[by_symbol]
        parted = new_symbol | np.append(True, group[1:] != group[:-1])[:n]
        fresh = parted & (common < 0)
        if not fresh.any():
            break  # a longer common prefix would need one of this length
        common[fresh] = length
        merged[np.argsort(owner, kind="stable")] = np.arange(n)
        group = np.cumsum(parted)
    common[common < 0] = depth
    order = suffix[merged]
    real = text[order] > 0
    # Ends come first, so dropping them leaves the neighbours as they are.
    return (order - string[order])[real], common[real]
