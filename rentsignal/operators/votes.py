"""Apply a saved random forest to many rows at a time.

The trees are turned into arrays once and shared with all tasks.  Every batch of
rows then walks down a tree together, one level a step.  The votes are those of
``RandomForestClassificationModel.transform``, to the last digit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def descend(codes: np.ndarray, start: np.ndarray, slot: np.ndarray, following: np.ndarray, width: int, levels: int) -> np.ndarray:
    """The node that each row reaches from the root after some ``levels``.

    ``codes`` holds the slots of all rows one after the other, a row's from
    ``start`` on; ``following`` the next node for each node and code.
    """
    node = np.zeros(len(start), np.int64)
    for _ in range(levels):
        at = slot.take(node, mode="clip")
        at += start
        node *= width
        node += codes.take(at, mode="clip")
        node = following.take(node, mode="clip")
    return node


@dataclass
class TreeArrays:
    """All trees, node after node."""

    first: np.ndarray  # where each tree starts, and the end
    slot: np.ndarray  # the slot a node splits on, 0 for leaves
    following: np.ndarray  # (node, code): the child that rows with that code go to, counted from the tree's root; leaves name themselves
    shares: np.ndarray  # (node, class)
    limits: dict[int, np.ndarray]  # for continuous slots: where they are split in any tree
    arities: dict[int, int]
    depth: int

    @classmethod
    def of(cls, nodes: pa.Table) -> TreeArrays:
        """``nodes`` as ``pyspark.ml`` saves them, with a column for each field."""
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        number = lambda name: nodes[name].to_numpy().astype(np.int64)
        old, slot, arity = number("id"), number("featureIndex"), number("numCategories")
        first = np.append(np.flatnonzero(old == 0), len(old))
        root = np.repeat(first[:-1], np.diff(first))
        inner = slot >= 0
        left, right = (np.where(inner, number(name), old) for name in ("leftChild", "rightChild"))

        lists = nodes["leftCategoriesOrThreshold"].combine_chunks()
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(old)), lists.value_lengths().to_numpy())
        ordered, category = inner & (arity < 0), arity[owner] >= 0
        limit = np.zeros(len(old))
        limit[owner[~category]] = values[~category]
        limits = {int(s): np.unique(limit[ordered & (slot == s)]) for s in np.unique(slot[ordered])}
        arities = {int(s): int(arity[inner & (slot == s)][0]) for s in np.unique(slot[inner & (arity >= 0)])}
        codes = np.arange(1 + max([0, *arities.values(), *map(len, limits.values())]))
        turns = np.zeros((len(old), len(codes)), bool)
        for s, between in limits.items():
            own = np.flatnonzero(ordered & (slot == s))
            turns[own] = codes > np.searchsorted(between, limit[own])[:, None]
        for s, n in arities.items():
            own = np.flatnonzero(inner & (slot == s))
            turns[own, :n] = True
            # Values that are no category go to the side that has more of them.
            turns[own, n] = np.bincount(owner, minlength=len(old))[own] <= n // 2
        turns[owner[category], values[category].astype(np.int64)] = False

        stats = nodes["impurityStats"].combine_chunks().flatten().to_numpy().reshape(len(old), -1)
        total = stats.sum(1, keepdims=True)
        shares = np.divide(stats, total, out=np.zeros_like(stats), where=total != 0)
        small = np.min_scalar_type(int(old.max()))
        following = np.where(turns, right.astype(small)[:, None], left.astype(small)[:, None])
        level, depth = np.flatnonzero(inner & (old == 0)), 0
        while len(level):
            depth += 1
            level = np.concatenate([root[level] + side[level] for side in (left, right)])
            level = level[inner[level]]
        return cls(first, np.maximum(slot, 0).astype(np.int16), following, shares, limits, arities, depth)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """(row, slot) values as numbers that tell on which side of every split they lie."""
        codes = np.zeros(values.shape, np.min_scalar_type(self.following.shape[1]))
        for slot, between in self.limits.items():
            codes[:, slot] = np.searchsorted(between, values[:, slot])
        for slot, arity in self.arities.items():
            own = values[:, slot]
            known = (own >= 0) & (own < arity) & (own == np.floor(own))
            codes[:, slot] = np.where(known, own, arity)
        return codes

    def votes(self, values: np.ndarray) -> np.ndarray:
        """(row, class): the sum of the class shares in the leaves that a row reaches."""
        codes, start = self.codes(values).ravel(), np.arange(len(values)) * values.shape[1]
        votes = np.zeros((len(values), self.shares.shape[1]))
        for first, end in zip(self.first[:-1], self.first[1:]):
            following = self.following[first:end].astype(np.int64).ravel()
            leaf = descend(codes, start, self.slot[first:end].astype(np.int64), following, self.following.shape[1], self.depth)
            votes += self.shares[first:end].take(leaf, axis=0)
        return votes


def read_trees(spark: SparkSession, path: str) -> TreeArrays:
    """The trees of a forest saved by ``pyspark.ml``.  Their size depends on the forest's settings, not on any rows."""
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select("*", "split.*").drop("split")
    return TreeArrays.of(nodes.toArrow())


def vote_column(spark: SparkSession, trees: TreeArrays, slots: Column) -> Column:
    """The votes for each class, for an array column of slot values."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("array<double>")
    def votes(rows: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.votes(np.stack(rows.to_numpy()))))

    return votes(slots)


def with_class(scored: DataFrame, votes: str, prediction: str) -> DataFrame:
    """The class with the most votes, the lower one of equals."""
    return scored.withColumn(prediction, (F.array_position(votes, F.array_max(votes)) - 1).cast("double"))
