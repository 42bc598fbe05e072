"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes them equally long, so the largest
inner products are the nearest neighbours.  Each vector is kept under its
nearest pivot by its distance from it, in rings.  A query starts with the ring
that it lies nearest to, which bounds its k-th score from below; by the
triangle inequality, only rings within that bound can hold better vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved

#: Products of integers below this are exact as doubles.
EXACT = 1 << 53


@dataclass(frozen=True)
class IndexSettings:
    """pivots and rings: how finely the vectors are divided.  sample: vectors that pivots
    and ring edges are chosen from; every vector is indexed.  block and queries: most
    vectors and queries that are multiplied at once, about."""

    pivots: int = 16
    rings: int = 4
    sample: int = 4_000
    block: int = 8_192
    queries: int = 2_048


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(values) else np.zeros((len(column), 0), np.int64)


class Pivots:
    def __init__(self, sample: np.ndarray, longest: float, settings: IndexSettings):
        """Choose pivots far apart and ring edges that split the sample evenly."""
        self.longest = longest  # squared length of the longest vector
        points = self.lifted(sample)
        chosen = points[:1]
        gap = ((points - chosen[0]) ** 2).sum(1)
        while len(chosen) < min(settings.pivots, len(points)) and gap.max() > 0:
            chosen = np.vstack([chosen, points[gap.argmax()]])
            gap = np.minimum(gap, ((points - chosen[-1]) ** 2).sum(1))
        for _ in range(5):  # then move each to the middle of its vectors
            own = self.distances(points, chosen).argmin(1)
            chosen = np.stack([points[own == p].mean(0) if (own == p).any() else c for p, c in enumerate(chosen)])
        self.points = chosen
        away = self.distances(points, chosen)
        own, away = away.argmin(1), away.min(1)
        steps = np.linspace(0, 1, settings.rings + 1)[1:-1]
        self.edges = [np.quantile(away[own == p], steps) if (own == p).any() else np.zeros(len(steps)) for p in range(len(chosen))]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them as long as the longest."""
        vectors = vectors.astype(np.float64)
        rest = np.maximum(self.longest - (vectors**2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest pivot, ring and distance of each vector."""
        away = self.distances(self.lifted(vectors), self.points)
        own, away = away.argmin(1), away.min(1)
        ring = np.array([np.searchsorted(self.edges[p], d) for p, d in zip(own, away)], np.int64)
        return own, ring, away

    def bounds(self, queries: np.ndarray, rings: np.ndarray) -> np.ndarray:
        """Largest inner product that each query can have in each ring (pivot, nearest, farthest)."""
        flat = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        away = self.distances(flat, self.points)[:, rings[:, 0].astype(int)]
        least = np.maximum(0, np.maximum(rings[:, 1] - away, away - rings[:, 2]))
        size = (flat**2).sum(1)[:, None] + self.longest
        return (size - least**2) / 2 + 1e-6 * (1 + size)  # the slack covers rounding


def top_k(vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """The ``k`` best other vectors of each query: query_id, rank, vec_id and score.

    Both tables have vec_id and an integer list ``vector``, all of one length.  The
    score is the inner product; ties go to the smaller vec_id.  A query's own
    vec_id is never among its results.  Repeated queries count once, repeated
    vectors each for itself.  With fewer than ``k`` others all are returned.  Rows
    without an id or vector take no part; other columns are ignored.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector")).dropna()
    vectors, queries = pick(vectors), pick(queries).dropDuplicates(["vec_id"])
    output = "query_id bigint, rank int, vec_id bigint, score bigint"
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    facts = vectors.agg(F.max(square), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if facts[0] is None:
        return spark.createDataFrame([], output)
    if facts[1] != facts[2]:
        raise ValueError(f"vectors have {facts[2]} to {facts[1]} components; all need as many")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).select("vector").toArrow()
    pivots = Pivots(matrix(sample["vector"].combine_chunks()), facts[0], settings)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pivot, ring, away = pivots.place(matrix(batch["vector"]))
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "vector": batch["vector"], "pivot": pa.array(pivot), "ring": pa.array(ring), "away": pa.array(away)})

    index = saved(vectors.mapInArrow(place, "vec_id bigint, vector array<bigint>, pivot bigint, ring bigint, away double"), "pivot-index")
    # At most pivots x rings rows, whatever the number of vectors.
    found = index.groupBy("pivot", "ring").agg(F.min("away"), F.max("away"), F.count("*")).orderBy("pivot", "ring").collect()
    rings = np.array([(r[0], r[2], r[3]) for r in found])
    keys = [(r[0], r[1]) for r in found]
    parts = [-(-r[4] // settings.block) for r in found]  # large rings are split
    sizes = np.array([r[4] for r in found])

    def visits(batches: Iterable[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        """The parts of rings that each query has to look at."""
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                best = pivots.bounds(matrix(batch["vector"]), rings)
                if first:
                    looks = np.zeros_like(best, bool)
                    looks[np.arange(len(best)), np.where(sizes > k, best, best - 1e300).argmax(1)] = True
                else:
                    looks = best >= batch["least"].to_numpy(zero_copy_only=False)[:, None]
                rows = [(q, *keys[r], part) for q, r in zip(*np.nonzero(looks)) for part in range(1 if first else parts[r])]
                if rows:
                    q, pivot, ring, part = (pa.array(x, pa.int64()) for x in zip(*rows))
                    yield pa.RecordBatch.from_pydict({"query_id": batch["vec_id"].take(q), "query": batch["vector"].take(q), "least": batch["least"].take(q), "pivot": pivot, "ring": ring, "part": part})

    split = F.create_map(*(F.lit(x) for (p, r), n in zip(keys, parts) for x in (f"{p} {r}", n)))
    blocks = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), split[F.concat_ws(" ", "pivot", "ring")]))
    groups = max(1, -(-queries.count() // settings.queries))
    key = ["pivot", "ring", "part", "chunk"]

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of a block of vectors for each query of a chunk."""
        q_id, v_id, rows = right["query_id"].to_numpy(), left["vec_id"].to_numpy(), []
        if len(v_id) and len(q_id):
            a, b = matrix(right["query"].combine_chunks()), matrix(left["vector"].combine_chunks())
            small = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < EXACT
            order = np.argsort(v_id, kind="stable")
            v_id, b = v_id[order], b[order].T
            b, least = b.astype(np.float64) if small else b, right["least"].to_numpy(zero_copy_only=False)
            for start in range(0, len(a), 256):
                some = a[start : start + 256]
                scores = (some.astype(np.float64) if small else some) @ b
                for q, row, bound in zip(q_id[start : start + 256], scores, least[start : start + 256]):
                    at = np.flatnonzero((row >= bound) & (v_id != q))
                    if len(at) > k:
                        kth = np.partition(row[at], len(at) - k)[len(at) - k]
                        at = at[row[at] >= kth]
                        at = at[np.argsort(-row[at], kind="stable")][:k]  # ties stay in order of vec_id
                    rows.append((np.full(len(at), q), v_id[at], row[at].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*rows)] if rows else [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    def scores(queries: DataFrame, first: bool) -> DataFrame:
        looks = queries.mapInArrow(lambda it: visits(it, first), "query_id bigint, query array<bigint>, least double, pivot bigint, ring bigint, part bigint")
        looks = looks.withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
        wanted = blocks.join(looks.select(key).distinct(), key[:3]) if groups > 1 else blocks.withColumn("chunk", F.lit(0).cast("bigint"))
        wanted = wanted.toDF(*wanted.columns)  # its own columns, though both sides come from the visits
        return wanted.groupBy(key).cogroup(looks.groupBy(key)).applyInArrow(multiply, "query_id bigint, vec_id bigint, score bigint")

    start = queries.withColumn("least", F.lit(float("-inf")))
    # The k-th best score of one ring: no vector below it can be among the results.
    kth = F.when(F.count("*") >= k, F.min("score").cast("double"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bound = scores(start, True).groupBy(F.col("query_id").alias("vec_id")).agg(kth.alias("least"))
    bounded = queries.join(bound, "vec_id", "left").fillna(float("-inf"), ["least"])
    ranked = scores(saved(bounded, "bounded-queries"), False).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
