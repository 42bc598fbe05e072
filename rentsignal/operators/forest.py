"""Grow a random forest level by level from class counts, spread over the rows.

Slot values are cut into bins once, which leaves a byte for each.  For every
level, tasks count the classes of their rows in each bin of the slots that a
node may split on; the counts are added up by tree, and each node takes its
best split.  What is shuffled so depends on the trees, not on the rows, and a
row's node is found anew from the splits so far, so nothing is kept for it.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.operators.votes import descend

#: How many slots a node may choose from, of n.
SUBSETS = {
    "auto": lambda n: math.ceil(math.sqrt(n)),
    "sqrt": lambda n: math.ceil(math.sqrt(n)),
    "log2": lambda n: max(1, math.ceil(math.log2(n))),
    "onethird": lambda n: math.ceil(n / 3),
    "all": lambda n: n,
}

#: How often a tree uses a row, by a 16-bit random number: Poisson with mean 1.
USES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)

#: About how many rows the bin limits of continuous slots are taken from.
LIMIT_ROWS = 50_000


@dataclass(frozen=True)
class Bins:
    """How slot values are cut into bins: categories as they are, other values between ``limits``."""

    slots: list[str]
    arities: dict[str, int]
    limits: dict[str, np.ndarray]
    classes: int

    @property
    def count(self) -> int:
        return max([1, *self.arities.values(), *(len(v) + 1 for v in self.limits.values())])

    @property
    def kind(self) -> np.dtype:
        """The smallest number that holds a bin with a class."""
        return np.min_scalar_type(self.count * self.classes - 1)

    def codes(self, name: str, values: np.ndarray) -> np.ndarray:
        if np.isnan(values).any():
            raise ValueError(f"{name} has rows without a value")
        if name not in self.arities:
            return np.searchsorted(self.limits[name], values)
        if ((values < 0) | (values >= self.arities[name])).any():
            raise ValueError(f"{name} has values outside 0 to {self.arities[name] - 1}")
        return values.astype(np.int64)


@dataclass
class Trees:
    """All trees, each node at a fixed place: the children of node i are 2i + 1 and 2i + 2."""

    slot: np.ndarray  # (tree, inner node): the slot it splits on, -1 for none
    right: np.ndarray  # (tree, inner node, bin): whether that bin goes right
    gain: np.ndarray  # (tree, inner node)
    counts: np.ndarray  # (tree, node, class): rows with repeats

    @classmethod
    def planted(cls, trees: int, depth: int, bins: int, classes: int) -> Trees:
        inner = 2**depth - 1
        return cls(np.full((trees, inner), -1, np.int16), np.zeros((trees, inner, bins), bool), np.zeros((trees, inner)), np.zeros((trees, 2 * inner + 1, classes), np.int64))

    def prune(self) -> None:
        """Take back splits into two leaves of the same class."""
        best = self.counts.argmax(2)
        for node in reversed(range(self.slot.shape[1])):
            left, right = 2 * node + 1, 2 * node + 2
            leaves = (self.slot[:, [left, right]] < 0).all(1) if right < self.slot.shape[1] else True
            self.slot[leaves & (best[:, left] == best[:, right]), node] = -1


def bin_limits(rows: DataFrame, continuous: list[str], bins: int, count: int, seed: int) -> dict[str, np.ndarray]:
    """Between which values each continuous slot is cut into ``bins`` parts of like size, at most.

    They are taken from rows drawn by partition and place, so rows laid out alike have the same limits.
    """
    some = rows.where(F.rand(seed) < LIMIT_ROWS / count).select(*continuous).toPandas()
    limits = {}
    for name in continuous:
        values, n = np.unique(some[name].to_numpy(float), return_counts=True)
        between = (values[:-1] + values[1:]) / 2
        if len(between) >= bins:
            cuts = np.searchsorted(np.cumsum(n), len(some) * np.arange(1, bins) / bins)
            between = between[np.unique(np.minimum(cuts, len(between) - 1))]
        limits[name] = between
    return limits


def binned(rows: DataFrame, label: str, bins: Bins) -> DataFrame:
    """(part, codes): the rows of each partition, for every slot its bin times the number of classes, plus the label."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            labels = batch[label].to_numpy(zero_copy_only=False)
            if not np.isin(labels, np.arange(bins.classes)).all():
                raise ValueError(f"{label} must be a whole number from 0 to {bins.classes - 1}")
            codes = np.empty((batch.num_rows, len(bins.slots)), bins.kind)
            for i, name in enumerate(bins.slots):
                codes[:, i] = bins.codes(name, batch[name].to_numpy(zero_copy_only=False).astype(float)) * bins.classes + labels
            parts.append(codes.tobytes())
        if parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "codes": pa.array([b"".join(parts)], pa.binary())})

    return rows.mapInArrow(pack, "part int, codes binary")


def choices(seed: int, tree: int, level: int, slots: int, size: int) -> np.ndarray:
    """The slots that each node of a level may split on."""
    draws = np.random.default_rng([seed, tree, level]).random((2**level, slots))
    return np.sort(np.argpartition(draws, size - 1, axis=1)[:, :size], axis=1)


def disorder(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Rows times impurity, for class counts along the last axis."""
    n = counts.sum(-1)
    if impurity == "gini":
        return n - (counts * counts).sum(-1) / np.maximum(n, 1)
    bits = lambda x: x * np.log2(np.maximum(x, 1))
    return bits(n) - bits(counts).sum(-1)


def best_splits(counts: np.ndarray, categorical: np.ndarray, impurity: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best split: which of its slots, the bins that go right, the gain and the counts on the left.

    ``counts`` is (node, slot, bin, class).  Bins of categorical slots are put in
    order of their impurity first, empty ones last.
    """
    counts = counts.astype(np.float64)
    nodes, slots, bins, _ = counts.shape
    n = counts.sum(-1)
    mixed = np.where(n > 0, disorder(counts, impurity) / np.maximum(n, 1), np.inf)
    order = np.argsort(np.where(categorical[..., None], mixed, np.arange(bins)), axis=2, kind="stable")
    left = np.cumsum(np.take_along_axis(counts, order[..., None], 2), 2)
    total = left[:, :1, -1:]
    right = total - left
    rest = disorder(left, impurity) + disorder(right, impurity)
    rest[(left.sum(-1) == 0) | (right.sum(-1) == 0)] = np.inf
    at = rest.reshape(nodes, -1).argmin(1)
    slot, last = at // bins, at % bins
    each = np.arange(nodes)
    goes_right = np.empty((nodes, bins), bool)
    np.put_along_axis(goes_right, order[each, slot], np.arange(bins) > last[:, None], 1)
    before = disorder(total[:, 0, 0], impurity)
    gain = (before - rest[each, slot, last]) / total[:, 0, 0].sum(-1)
    return slot, goes_right, gain, left[each, slot, last].astype(np.int64)


def count_classes(codes: np.ndarray, uses: np.ndarray, slot: np.ndarray, right: np.ndarray, open_nodes: np.ndarray, chosen: np.ndarray, bins: Bins, step: int = 8_192) -> np.ndarray:
    """(chosen slot, open node, bin and class): how many rows of one level, counted as often as a tree ``uses`` them."""
    width, levels = bins.count * bins.classes, len(open_nodes).bit_length() - 1
    slot, above = np.maximum(slot, 0).astype(np.int64), len(slot)
    following = (2 * np.arange(above)[:, None] + 1 + np.repeat(right, bins.classes, axis=1)).ravel()
    place, size = (np.cumsum(open_nodes) - 1) * width, int(open_nodes.sum()) * width
    chosen = np.ascontiguousarray(chosen.T)
    rows = np.flatnonzero(uses)
    cells, weights, done = np.empty((len(chosen), len(rows)), np.int64), np.empty(len(rows)), 0
    for first in range(0, len(rows), step):  # few enough to stay in the processor's cache
        some = rows[first : first + step]
        start, n = some * len(bins.slots), uses.take(some)
        node = descend(codes, start, slot, following, width, levels) - above
        stay = open_nodes[node]
        if not stay.all():
            start, node, n = start[stay], node[stay], n[stay]
        cell = place.take(node, mode="clip")
        for i, own in enumerate(chosen):
            at = own.take(node, mode="clip")
            at += start
            np.add(cell, codes.take(at, mode="clip"), out=cells[i, done : done + len(node)])
        weights[done : done + len(node)] = n
        done += len(node)
    return np.array([np.bincount(c[:done], weights[:done], size) for c in cells]).astype(np.uint32)


def without_repeats(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that differ from the one before, and where they were.  Copies of a row lie side by side."""
    rows = codes.reshape(-1, width)
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
    return rows[first].ravel(), first


def grow(parts: DataFrame, bins: Bins, trees: int, depth: int, subset: int, impurity: str, seed: int) -> Trees:
    """Grow all trees at once on the rows of ``parts``, see binned()."""
    forest = Trees.planted(trees, depth, bins.count, bins.classes)
    categorical = np.array([name in bins.arities for name in bins.slots])
    open_nodes = np.ones((trees, 1), bool)  # of the level: those that may split
    for level in range(depth):
        first = 2**level - 1
        shared = parts.sparkSession.sparkContext.broadcast((forest.slot[:, :first], forest.right[:, :first], open_nodes))

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slot, right, open_nodes = shared.value
            for part, packed in ((p, c) for b in batches for p, c in zip(b["part"].to_pylist(), b["codes"])):
                codes = np.frombuffer(packed.as_buffer(), bins.kind)
                draws = np.ones(len(codes) // len(bins.slots), np.uint8)
                codes, places = without_repeats(codes, len(bins.slots))
                for tree in np.flatnonzero(open_nodes.any(1)).tolist():
                    if trees > 1:
                        draws = USES[np.random.default_rng([seed, tree, part]).integers(0, 65536, len(draws), np.uint16)]
                    uses = np.add.reduceat(draws, places, dtype=np.int64)
                    chosen = choices(seed, tree, level, len(bins.slots), subset)
                    found = count_classes(codes, uses, slot[tree], right[tree], open_nodes[tree], chosen, bins)
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": pa.array([found.tobytes()], pa.binary())})

        def split(rows: pd.DataFrame) -> pd.DataFrame:
            tree = int(rows["tree"].iloc[0])
            nodes = np.flatnonzero(shared.value[2][tree])
            counts = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in rows["counts"])
            counts = counts.reshape(subset, len(nodes), bins.count, bins.classes).swapaxes(0, 1)
            chosen = choices(seed, tree, level, len(bins.slots), subset)[nodes]
            which, right, gain, left = best_splits(counts, categorical[chosen], impurity)
            slot = chosen[np.arange(len(nodes)), which].astype(np.int16)
            found = {"slot": slot, "right": right, "gain": gain, "left_rows": left, "all_rows": counts[:, 0].sum(1)}
            return pd.DataFrame({"tree": [tree]} | {name: [np.ascontiguousarray(x).tobytes()] for name, x in found.items()})

        schema = "tree int, slot binary, right binary, gain binary, left_rows binary, all_rows binary"
        following = np.zeros((trees, 2 ** (level + 1)), bool)
        # A row for each tree, whose size depends on its nodes alone.
        for r in parts.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInPandas(split, schema).collect():
            tree, nodes = r["tree"], np.flatnonzero(open_nodes[r["tree"]])
            left, total = (np.frombuffer(r[c], np.int64).reshape(-1, bins.classes) for c in ("left_rows", "all_rows"))
            if level == 0:
                forest.counts[tree, 0] = total[0]
            gain = np.frombuffer(r["gain"])
            won = np.flatnonzero(gain > 1e-12)
            at = first + nodes[won]
            forest.slot[tree, at] = np.frombuffer(r["slot"], np.int16)[won]
            forest.right[tree, at] = np.frombuffer(r["right"], bool).reshape(-1, bins.count)[won]
            forest.gain[tree, at] = gain[won]
            for side, counts in enumerate((left[won], (total - left)[won])):
                forest.counts[tree, 2 * at + 1 + side] = counts
                following[tree, 2 * nodes[won] + side] = (counts > 0).sum(1) > 1
        shared.unpersist()
        open_nodes = following
        if not open_nodes.any():
            break
    forest.prune()
    return forest


def node_table(forest: Trees, tree: int, bins: Bins, impurity: str) -> pa.RecordBatch:
    """The nodes of one tree, parents first."""
    slot, places, rows = forest.slot[tree].tolist(), [0], []
    n = forest.counts[tree].sum(1)
    mixed = disorder(forest.counts[tree].astype(float), impurity) / np.maximum(n, 1)
    for node in places:  # grows on the way
        counts, row = forest.counts[tree, node], (-1.0, -1, -1, -1, [], -1)
        if node < len(slot) and slot[node] >= 0:
            name, right = bins.slots[slot[node]], forest.right[tree, node]
            arity = bins.arities.get(name, -1)
            left = np.flatnonzero(~right[:arity]).tolist() if arity > 0 else [bins.limits[name][right.argmax() - 1]]
            row = (forest.gain[tree, node], len(places), len(places) + 1, slot[node], left, arity)
            places += [2 * node + 1, 2 * node + 2]
        rows.append((tree, len(rows), float(counts.argmax()), mixed[node], counts.tolist(), int(n[node]), *row))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODE_COLUMNS.values())], list(NODE_COLUMNS))


#: Columns of node_table(), named as ``pyspark.ml`` saves them.
NODE_COLUMNS = {
    "treeID": pa.int32(), "id": pa.int32(), "prediction": pa.float64(), "impurity": pa.float64(), "impurityStats": pa.list_(pa.float64()),
    "rawCount": pa.int64(), "gain": pa.float64(), "leftChild": pa.int32(), "rightChild": pa.int32(),
    "featureIndex": pa.int32(), "leftCategoriesOrThreshold": pa.list_(pa.float64()), "numCategories": pa.int32(),
}


def write_forest(spark: SparkSession, forest: Trees, bins: Bins, impurity: str, settings: dict, path: str) -> None:
    """Write the trees in the form in which ``pyspark.ml`` saves a random forest, so that it can load them."""

    def about(kind: str, settings: dict, **more: int) -> str:
        name = f"org.apache.spark.ml.classification.{kind}ClassificationModel"
        return json.dumps({"class": name, "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": f"{kind}_{uuid.uuid4().hex[:12]}", "paramMap": settings, "defaultParamMap": {}} | more)

    trees = len(forest.slot)
    whole = about("RandomForest", settings, numFeatures=len(bins.slots), numClasses=bins.classes, numTrees=trees)
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    own = {k: v for k, v in settings.items() if k not in ("numTrees", "featureSubsetStrategy")}
    each = [(i, about("DecisionTree", own), 1.0) for i in range(trees)]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    shared = spark.sparkContext.broadcast(forest)

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch["id"].to_pylist():
                yield node_table(shared.value, tree, bins, impurity)

    schema = "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"
    names = list(NODE_COLUMNS)
    data = F.struct(*names[1:9], F.struct(*names[9:]).alias("split")).alias("nodeData")
    spark.range(0, trees, 1, min(trees, 16)).mapInArrow(nodes, schema).select("treeID", data).write.parquet(f"{path}/data")
    shared.unpersist()
