"""A Parquet table holding the latest version of every key, merged in batches.

Merges are append-only: each batch writes its rows (latest per key within
the batch) into its own ``batch=<id>`` partition with dynamic partition
overwrite, so rewriting a batch under the same id replaces exactly what it
wrote before.  Reading keeps the latest version per key over all batches
(ties are identical copies), which makes the result independent of
batching, order and repeats: merging a batch twice changes nothing.

The cost of a merge is the size of the batch, never the size of the table;
reads that only need some keys scan the table with a size-checked broadcast
semi-join.  ``compact`` writes a new table with one batch when the version log
has grown long.  On a lakehouse format the same step is a ``MERGE INTO``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentsignal.operators.lookups import sized_broadcast
from rentsignal.operators.rows import latest_per_key

BATCH = "batch"


def batch_label(number: int) -> str:
    """A batch id that sorts in numeric order (for ordered streams)."""
    return f"{int(number):012d}"


def _stored(batch_id: str) -> str:
    # A letter in front keeps partition values strings when they are read back.
    return f"b{batch_id}"


class KeyedTable:
    """``schema`` is what a table without any rows yet is read as."""

    def __init__(self, spark: SparkSession, path: str, key: str | list[str] = "row_id", order: str = "received_at", schema: T.StructType | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.order = order
        self.schema = schema

    def versions(self) -> DataFrame | None:
        """Every stored version with its ``batch`` id; before the first, none or, without a schema, None."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.schema and self.spark.createDataFrame([], self.schema).withColumn(BATCH, F.lit(""))

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> str:
        """Write ``batch`` as one more version batch; returns its id.

        Without an id a fresh one is taken; merging the same rows again then
        only adds identical versions, which reads collapse.
        """
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        rows = latest_per_key(batch, self.key, self.order).withColumn(BATCH, F.lit(_stored(batch_id)))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )
        return batch_id

    def read(self, up_to: str | None = None) -> DataFrame | None:
        """Current rows (latest version per key), optionally as of batch ``up_to``."""
        versions = self.versions()
        if versions is None:
            return None
        if up_to is not None:
            versions = versions.where(F.col(BATCH) <= _stored(up_to))
        return latest_per_key(versions, self.key, self.order).drop(BATCH)

    def read_keys(self, keys: DataFrame, up_to: str | None = None, before: str | None = None) -> DataFrame | None:
        """Current rows of the keys in ``keys`` (a one-column frame of key values).

        ``up_to`` includes batches up to that id, ``before`` only earlier ones.
        """
        versions = self.versions()
        if versions is None:
            return None
        if up_to is not None:
            versions = versions.where(F.col(BATCH) <= _stored(up_to))
        if before is not None:
            versions = versions.where(F.col(BATCH) < _stored(before))
        wanted = sized_broadcast(keys.select(F.col(keys.columns[0]).alias(self.key)).distinct())
        return latest_per_key(versions.join(wanted, self.key, "left_semi"), self.key, self.order).drop(BATCH)

    def compact(self, path: str) -> KeyedTable:
        """A new table at ``path`` with the current rows as one batch.

        This table stays as it is, so that a stop loses nothing; jobs switch to
        the new one once it is returned.
        """
        folded = KeyedTable(self.spark, path, self.key, self.order, self.schema)
        current = self.read()
        if current is not None:
            folded.merge(current, batch_id="")
        return folded
