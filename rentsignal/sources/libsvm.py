"""LibSVM text export and import of feature rows.

Lines are ``label index:value ...`` with 1-based ascending indices and zero
values left out.  The writer builds each line with Spark SQL expressions
(so a dense or sparse vector makes no difference and zeros never print);
the reader is Spark's own ``libsvm`` source with the width always declared,
because an inferred width shrinks when trailing slots are zero everywhere.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.operators.model import SLOT_COLUMNS, WIDTH


def libsvm_line(label: Column, slots: list[str] | None = None) -> Column:
    """One LibSVM line from a label and the slot columns, zeros omitted."""
    slots = slots or SLOT_COLUMNS
    values = F.array(*[F.col(c).cast("double") for c in slots])
    indexed = F.arrays_zip(F.sequence(F.lit(1), F.lit(len(slots))).alias("i"), values.alias("v"))
    nonzero = F.filter(indexed, lambda p: p["v"] != 0.0)
    pairs = F.transform(nonzero, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("string")))
    return F.concat_ws(" ", label.cast("double").cast("string"), F.array_join(pairs, " "))


def write_libsvm(df: DataFrame, path: str, label: str = "label", order: list[str] | None = None) -> None:
    """Write feature rows as LibSVM text, replacing ``path``.

    With ``order`` the rows are range-partitioned and sorted by those columns
    (label first, then a unique key, so no single label becomes one
    partition); part files then hold the lines in that order.
    """
    lines = df
    if order:
        lines = lines.orderBy(*order)
    lines.select(libsvm_line(F.col(label)).alias("value")).write.mode("overwrite").text(path)


def read_libsvm_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse LibSVM lines back into (label, indices, values), in file order per part."""
    tokens = F.split(F.trim(F.col("value")), " +")
    pairs = F.filter(F.slice(tokens, 2, F.size(tokens)), lambda t: t != "")
    return (
        spark.read.text(path)
        .where(F.trim(F.col("value")) != "")
        .select(
            tokens.getItem(0).cast("double").alias("label"),
            F.transform(pairs, lambda p: F.split(p, ":").getItem(0).cast("int")).alias("indices"),
            F.transform(pairs, lambda p: F.split(p, ":").getItem(1).cast("double")).alias("values"),
        )
    )


def read_libsvm(spark: SparkSession, path: str, width: int = WIDTH) -> DataFrame:
    """Read a LibSVM folder at a declared width: (label, dense features array)."""
    df = spark.read.format("libsvm").option("numFeatures", width).load(path)
    return df.select(F.col("label").cast("double"), vector_to_array(F.col("features")).alias("features"))


def expand_slots(features: Column, slots: list[str] | None = None) -> list[Column]:
    """Columns named after the slots from a dense features array."""
    slots = slots or SLOT_COLUMNS
    return [features.getItem(i).alias(name) for i, name in enumerate(slots)]
