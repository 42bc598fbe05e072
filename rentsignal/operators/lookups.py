"""Joining fitted lookup tables onto listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup (in rows) shipped to every task as a broadcast.  Lookups
#: grow with the number of managers and buildings, so above this the join
#: stays a shuffle join and AQE splits skewed partitions (the hot manager).
MAX_BROADCAST_ROWS = 500_000


def sized_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only when its row count is within ``max_rows``.

    The count stops at ``max_rows + 1``.  It is made anew each time, since a saved
    lookup can grow under the same plan.
    """
    return F.broadcast(lookup) if lookup.limit(max_rows + 1).count() <= max_rows else lookup


def attach_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    values: dict[str, tuple[str, object]],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join lookup values onto ``facts`` in one join.

    ``values`` maps an output column to (lookup column, default); a key with
    no match, or a null key, takes the default.
    """
    picked = [F.col(src).alias(f"_lookup_{i}") for i, (src, _) in enumerate(values.values())]
    side = lookup.select(F.col(lookup_key).alias("_lookup_key"), *picked)
    side = sized_broadcast(side, max_broadcast_rows)
    joined = facts.join(side, facts[fact_key] == side["_lookup_key"], "left")
    for i, (alias, (src, default)) in enumerate(values.items()):
        typ = lookup.schema[src].dataType
        joined = joined.withColumn(alias, F.coalesce(F.col(f"_lookup_{i}"), F.lit(default).cast(typ)))
    return joined.drop("_lookup_key", *[f"_lookup_{i}" for i in range(len(values))])


def flag_seen(facts: DataFrame, ids: DataFrame, fact_key: str, id_key: str, alias: str) -> DataFrame:
    """Add a boolean ``alias``: true when ``facts.fact_key`` occurs among ``ids``."""
    side = sized_broadcast(ids.select(F.col(id_key).alias("_seen_key")).distinct().withColumn("_seen", F.lit(True)))
    joined = facts.join(side, facts[fact_key] == side["_seen_key"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_seen"), F.lit(False))).drop("_seen_key", "_seen")
