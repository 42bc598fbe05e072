"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.session import work_root


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most_bytes`` of text (one text at least).

    Memory then follows the slice size, whatever the batch size; a text is never cut.
    What Arrow holds of past batches is given back, as Python workers outlive their tasks.
    """
    for batch in batches:
        start = held = 0
        for i, size in enumerate(pc.binary_length(batch[text]).to_pylist()):
            if held and held + (size or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def keep_texts(docs: DataFrame, judge: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, with all their columns.

    Rows are judged each for itself, where they are; null texts count as empty.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(judge(batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that no other run uses."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
