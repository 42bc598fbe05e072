"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); the root is the component's smallest node.

    Each round points every node's larger neighbours at its smallest one, then its
    smaller neighbours, which shortens chains and keeps one link per node.  The
    number of rounds grows with the logarithm of the longest chain; each round is a
    few joins on nodes, so no component is ever gathered in one place.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = saved(links.select(larger.alias("a"), smaller.alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of each node move to its smallest neighbour (or itself) ...
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... then its smaller ones do, with the node itself.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low, "a")
        edges = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b"))).distinct()
        edges = saved(edges, "links")
        # Nothing moved: every node points at its root.
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
