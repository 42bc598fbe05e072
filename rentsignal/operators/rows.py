"""Row selection: one training row per listing, the current fresh version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most repeated keys that are sent to every task to tell repeats from other rows.
MAX_REPEATED_KEYS = 500_000


def among_repeats(df: DataFrame, choose: Callable[[DataFrame], DataFrame], key: str = "row_id", max_keys: int = MAX_REPEATED_KEYS) -> DataFrame:
    """``choose(df)``, where ``choose`` picks one row for every key.

    Whole listings are wide, and most have a key of their own.  Those stay where
    they are; only rows with a repeated key are shuffled and sorted.  With more than
    ``max_keys`` repeated keys all rows are.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated")
    if repeated.limit(max_keys + 1).count() > max_keys:
        return choose(df)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    lone, others = (df.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return lone.unionByName(choose(others))


def training_rows(rentals: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per key.  Repeats of a labelled listing are identical copies."""
    return rentals.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str | list[str] = "row_id", order: str = "received_at") -> DataFrame:
    """The row with the largest ``order`` value for every key.

    Rows equal in (key, order) are copies, so any of them may win.  The
    ``row_number() == 1`` filter lets Spark insert a partial group limit
    before the shuffle, so re-deliveries and superseded versions are thinned
    on the map side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_rows(fresh: DataFrame, key: str = "row_id", order: str = "received_at") -> DataFrame:
    """Current fresh listings: the latest received version of each row_id."""
    return latest_per_key(fresh, key, order)
