"""Amenity tags: occurrences, vocabulary, multi-hot flags, heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentsignal.functions.columns import normalize_tag, normalized_tags

#: Number of amenity flags in a feature row.
VOCABULARY_SIZE = 20

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("n", T.LongType(), False),
    ]
)


def tag_entries(df: DataFrame, tags: str = "features", key: str = "row_id") -> DataFrame:
    """One row per list entry: key, 0-based position, raw tag and normalised tag."""
    return df.select(key, F.posexplode(tags).alias("position", "tag")).select(
        key, F.col("position").cast("int").alias("position"), "tag", normalize_tag("tag").alias("norm")
    )


def tag_frequency(df: DataFrame, tags: str = "features") -> DataFrame:
    """Occurrences of each normalised tag; a tag repeated in one list counts twice."""
    return (
        df.select(F.explode(normalized_tags(tags)).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_tags(frequency: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent tags, ties broken by ascending tag, ranked from 1.

    Runs as a take-ordered of ``k`` rows; the ranked rows are bounded by ``k``.
    """
    rows = frequency.orderBy(F.col("n").desc(), F.col("tag").asc()).limit(k).collect()
    spark = frequency.sparkSession
    return spark.createDataFrame(
        [(i + 1, r["tag"], int(r["n"])) for i, r in enumerate(rows)], VOCABULARY_SCHEMA
    )


def vocabulary_tags(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a list ordered by rank (bounded by its size)."""
    return [r["tag"] for r in vocabulary.orderBy("rank").select("tag").collect()]


def flag_name(slot: int) -> str:
    return f"tag_{slot:02d}"


FLAG_COLUMNS = [flag_name(i) for i in range(VOCABULARY_SIZE)]


def multi_hot_columns(vocabulary: list[str], tags: str = "features", width: int = VOCABULARY_SIZE) -> list:
    """``width`` 0/1 flags, one per vocabulary rank, by whole-tag equality.

    The list is normalised once; a rank the vocabulary lacks gives 0.
    """
    norm = normalized_tags(tags)
    cols = []
    for slot in range(width):
        if slot < len(vocabulary):
            flag = F.coalesce(F.array_contains(norm, F.lit(vocabulary[slot])), F.lit(False)).cast("double")
        else:
            flag = F.lit(0.0)
        cols.append(flag.alias(flag_name(slot)))
    return cols


# -- approximate heavy hitters -------------------------------------------------


def _misra_gries(counters: int):
    """Per-partition summary of at most ``counters`` tags.

    Batches are folded in as they arrive; whenever the summary grows past
    ``counters`` entries, the (counters + 1)-th largest count is subtracted
    from all and non-positive entries are dropped.  Each tag is undercounted
    by at most (entries seen) / (counters + 1).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["tag"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"tag": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarise


def approx_top_tags(df: DataFrame, k: int = VOCABULARY_SIZE, relative_error: float = 0.001, tags: str = "features") -> DataFrame:
    """Approximate top-``k`` normalised tags in one pass with bounded memory.

    Each partition keeps a Misra-Gries summary of ``ceil(1 / relative_error)``
    counters; summed summaries undercount any tag by at most
    ``relative_error * N`` in total.  Only the summaries are shuffled, and
    only ``k`` rows reach the Spark driver.
    """
    counters = int(math.ceil(1.0 / relative_error))
    entries = df.select(F.explode(normalized_tags(tags)).alias("tag")).where(F.col("tag").isNotNull())
    summaries = entries.mapInPandas(_misra_gries(counters), "tag string, n long")
    merged = summaries.groupBy("tag").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.col("n").desc(), F.col("tag").asc()).limit(k).collect()
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame([(i + 1, r["tag"], int(r["n"])) for i, r in enumerate(top)], VOCABULARY_SCHEMA)
