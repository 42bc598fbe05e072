"""Manager and building encodings from earlier listings only.

Encodings fitted on all training rows hold each row's own label.  Here a row
sees only rows received strictly before it, so features and label stay apart.

Running counts need the rows of an id in order of time, and one manager can
hold a large share of all rows.  Time is therefore cut into blocks: class
counts per id and block are added up over the blocks before, which are few,
and only the rows of one id in one block are ever put in order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentsignal.operators.encoders import UNSEEN_CODE, manager_code_expr, mean_label_score

COUNTS = ("n0", "n1", "n2")
#: Means are added up as decimals, so that their sum doesn't depend on the order.
MEAN = "decimal(38,18)"


def time_blocks(rows: DataFrame, time: str = "received_at", rows_per_block: int = 100_000) -> Column:
    """The block of each row: equal spans of time, one for every ``rows_per_block`` rows."""
    n, first, last = rows.agg(F.count("*"), F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first()
    if not n:
        return F.lit(0).cast("bigint")
    width = (last - first) // max(1, n // rows_per_block) + 1
    return F.floor((F.unix_micros(time) - first) / width).cast("bigint")


def before(column: str, keys: list[str], order: str) -> Column:
    """Sum over the rows of ``keys`` that come earlier in ``order``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def running(rows: DataFrame, keys: list[str], columns: tuple[str, ...], time: str) -> DataFrame:
    """``rows``, one per key and time, with ``past_<column>``: sums over earlier times of the same key.

    Needs a column ``block``.  Without keys the sums run over all rows; only the
    blocks' totals then share a task.
    """
    blocks = rows.groupBy(*keys, "block").agg(*(F.sum(c).alias(c) for c in columns))
    if not keys:
        blocks = blocks.withColumn("everything", F.lit(1))
    totals = blocks.select(*(F.col(k).alias(f"total_{k}") for k in [*keys, "block"]), *(before(c, keys or ["everything"], "block").alias(f"total_{c}") for c in columns))
    same = F.lit(True)
    for k in [*keys, "block"]:
        same = same & F.col(k).eqNullSafe(F.col(f"total_{k}"))
    joined = rows.join(totals, same)
    return joined.select(*rows.columns, *((F.col(f"total_{c}") + before(c, [*keys, "block"], time)).alias(f"past_{c}") for c in columns))


def past_counts(labelled: DataFrame, key: str, time: str = "received_at") -> DataFrame:
    """(key, time, past_n0, past_n1, past_n2, fallback) for each id and time it has rows at.

    The counts are of its rows with label 0, 1 and 2 at earlier times.  ``fallback``
    is the mean of all ids' mean labels at that time, each id counted once; null
    where nothing came earlier.  Needs a column ``block``.
    """
    counts = [F.count_if(F.col("label") == float(i)).alias(c) for i, c in enumerate(COUNTS)]
    moments = running(labelled.groupBy(key, time, "block").agg(*counts), [key], COUNTS, time)

    # An id's mean moves with each of its rows; the sum of all means is the sum of all moves.
    past = [F.col(f"past_{c}") for c in COUNTS]
    seen = sum(past, F.lit(0)) > 0
    old = F.when(seen, mean_label_score(*past)).otherwise(0.0).cast(MEAN)
    new = mean_label_score(*(p + F.col(c) for p, c in zip(past, COUNTS))).cast(MEAN)
    moves = moments.select(time, "block", (new - old).alias("move"), F.when(seen, 0).otherwise(1).alias("ids"))
    moves = moves.groupBy(time, "block").agg(F.sum("move").cast(MEAN).alias("move"), F.sum("ids").alias("ids"))
    line = running(moves, [], ("move", "ids"), time)
    mean = F.when(F.col("past_ids") > 0, F.col("past_move").cast("double") / F.col("past_ids"))
    fallbacks = line.select(F.col(time).alias("moment"), mean.alias("fallback"))
    joined = moments.join(fallbacks, moments[time].eqNullSafe(fallbacks["moment"]), "left")
    return joined.select(key, time, *(f"past_{c}" for c in COUNTS), "fallback")


def point_in_time(labelled: DataFrame, keys: dict[str, str], time: str = "received_at", rows_per_block: int = 100_000) -> DataFrame:
    """``labelled`` with, for each name and id column of ``keys``, ``<name>_seen``, ``_score`` and ``_code``.

    They are the number, mean label and label mix of the earlier rows with the same
    id.  Without any, the code is ``UNSEEN_CODE`` and the score the mean of the ids
    seen so far.  Rows at the same time don't see each other.  Null ids count as one
    id, and null times as earlier than all others.
    """
    rows = labelled.withColumn("block", F.coalesce(time_blocks(labelled, time, rows_per_block), F.lit(-1)))
    for name, key in keys.items():
        own = past_counts(rows, key, time).withColumnsRenamed({key: "own_id", time: "own_time"})
        rows = rows.join(own, rows[key].eqNullSafe(own["own_id"]) & rows[time].eqNullSafe(own["own_time"]))
        past = [F.col(f"past_{c}") for c in COUNTS]
        seen = sum(past, F.lit(0))
        rows = rows.withColumns({
            f"{name}_seen": seen.cast("bigint"),
            f"{name}_score": F.when(seen > 0, mean_label_score(*past)).otherwise(F.col("fallback")),
            f"{name}_code": F.when(seen > 0, manager_code_expr(*past)).otherwise(UNSEEN_CODE).cast("int"),
        }).drop("own_id", "own_time", "fallback", *(f"past_{c}" for c in COUNTS))
    return rows.drop("block")
