"""Reproducible uniform draws keyed by row, for sampling and splitting.

``uniform(seed, key)`` is the first 8 hex digits of ``md5(seed + ":" + key)``
read as an unsigned integer and divided by 2^32.  It depends only on the
seed and the key, never on partitioning or row order, so a sample or split
is the same on every rerun and every cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, key: Column) -> Column:
    """A draw in [0, 1) fixed by ``seed`` and the string value of ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


def keep_with_probability(seed: int, key: Column, rate: float) -> Column:
    """True for about ``rate`` of the keys, decided by :func:`uniform`."""
    return uniform(seed, key) < F.lit(float(rate))
