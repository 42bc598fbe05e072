"""Class rebalancing and train/holdout splits, reproducible by key.

Every draw is :func:`rentsignal.functions.draws.uniform` of a seed and the
row (or copy) key, so samples are the same however the data is partitioned
and no step shuffles: copies come from one ``explode`` in the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentsignal.functions.draws import keep_with_probability, uniform

#: Copies per class when oversampling: label -> copies (low is sampled once).
COPIES = {2.0: 6, 1.0: 2, 0.0: 1}
LOW_RATE = 0.55
LOW_SEED = 123456
MEDIUM_RATE = 0.35
MEDIUM_SEED = 111111
TRAIN_RATE = 0.7
SPLIT_SEED = 11


def filter_by_class(df: DataFrame, label: float, label_col: str = "label") -> DataFrame:
    return df.where(F.col(label_col) == F.lit(float(label)))


def downsample(df: DataFrame, label: float, rate: float, seed: int, key: str = "row_id", label_col: str = "label") -> DataFrame:
    """Keep each row of class ``label`` with probability ``rate``; others untouched."""
    keep = keep_with_probability(seed, F.col(key), rate)
    return df.where((F.col(label_col) != F.lit(float(label))) | keep)


def downsample_class(df: DataFrame, rate: float = LOW_RATE, seed: int = LOW_SEED, label: float = 0.0, key: str = "row_id") -> DataFrame:
    """The kept rows of one class only (the sampled low class by default)."""
    return downsample(filter_by_class(df, label), label, rate, seed, key)


def rebalance(
    df: DataFrame,
    copies: dict[float, int] | None = None,
    low_rate: float = LOW_RATE,
    low_seed: int = LOW_SEED,
    key: str = "row_id",
    label_col: str = "label",
) -> DataFrame:
    """Oversample by copying rows per class and sample the low class once.

    Adds ``copy_no`` (1-based).  Equivalent to a union of repeated class
    filters, but a single pass: ``explode(sequence(1, copies))``.
    """
    copies = copies or COPIES
    label = F.col(label_col)
    n_copies = F.lit(1)
    for value, count in copies.items():
        n_copies = F.when(label == F.lit(float(value)), F.lit(int(count))).otherwise(n_copies)
    sampled = downsample(df, 0.0, low_rate, low_seed, key, label_col)
    return sampled.withColumn("copy_no", F.explode(F.sequence(F.lit(1), n_copies))).withColumn(
        "copy_no", F.col("copy_no").cast("int")
    )


def copy_key(key: str = "row_id", copy_col: str = "copy_no") -> Column:
    return F.concat_ws(":", F.col(key), F.col(copy_col).cast("string"))


def assign_side(df: DataFrame, key: Column, rate: float = TRAIN_RATE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side``: 'train' with probability ``rate`` by the draw of ``key``, else 'holdout'."""
    return df.withColumn("side", F.when(uniform(seed, key) < F.lit(float(rate)), F.lit("train")).otherwise(F.lit("holdout")))


def split_copies(df: DataFrame, rate: float = TRAIN_RATE, seed: int = SPLIT_SEED, key: str = "row_id") -> DataFrame:
    """Split rebalanced copies independently, as the copies stand."""
    return assign_side(df, copy_key(key), rate, seed)


def split_rows(df: DataFrame, rate: float = TRAIN_RATE, seed: int = SPLIT_SEED, key: str = "row_id") -> DataFrame:
    """Split by listing, so all copies of a row_id fall on one side."""
    return assign_side(df, F.col(key), rate, seed)


def undersample(
    df: DataFrame,
    low_rate: float = LOW_RATE,
    low_seed: int = LOW_SEED,
    medium_rate: float = MEDIUM_RATE,
    medium_seed: int = MEDIUM_SEED,
    key: str = "row_id",
    label_col: str = "label",
) -> DataFrame:
    """Undersampling only: low and medium rows sampled, high rows kept once."""
    step = downsample(df, 0.0, low_rate, low_seed, key, label_col)
    return downsample(step, 1.0, medium_rate, medium_seed, key, label_col)


def two_class(label: Column) -> Column:
    """Merge high into medium: 0 for low, 1 for the rest."""
    return F.when(label == 2.0, F.lit(1.0)).otherwise(label)
