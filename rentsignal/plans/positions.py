"""Dense 1..N positions in a global sort order, without a single-task window.

A window with no partition would pull every row into one task.  Instead the
rows are range-partitioned and sorted, each row takes its partition id and
offset within the partition, that state is checkpointed (so both passes see
the same partitioning, and lost executors recompute from it), and a small
per-partition count table turns offsets into global positions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSET_BITS = 33


def dense_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1..N following ``order`` (ties broken by the given columns only)."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["count"] for r in placed.groupBy("_pid").count().collect()}
    starts = [0] + list(accumulate(counts.get(p, 0) for p in range(max(counts, default=-1) + 1)))
    offset = F.element_at(F.array(*[F.lit(s) for s in starts] or [F.lit(0)]), F.col("_pid") + 1)
    within = F.col("_mid").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
    return placed.withColumn(name, (offset + within + 1).cast("bigint")).drop("_pid", "_mid")
