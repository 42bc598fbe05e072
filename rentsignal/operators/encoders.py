"""Manager and building encodings learned from training labels.

Per entity the encoders need only three counts (low, medium and high
listings), which Spark computes with a partial (map-side) aggregation, so a
hot manager holding a tenth of all rows costs one counter per task rather
than one oversized group.  Scores and codes are expressions over the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentsignal.functions.columns import encode_label

#: Entities encoded from labels, and the id column of each.
ENTITY_KEYS = {"building": "building_id", "manager": "manager_id"}

#: Lookups written by the encoder fit: name, entity, value column.
LOOKUPS = [
    ("building_score", "building", "score"),
    ("manager_code", "manager", "code"),
    ("manager_score", "manager", "score"),
]

#: Code given to a manager with no training row.
UNSEEN_CODE = -1


def attach_label(train: DataFrame) -> DataFrame:
    """Training rows reduced to their ids and encoded label."""
    return train.select("row_id", "building_id", "manager_id", encode_label("interest_level").alias("label"))


def class_counts(labelled: DataFrame, key: str) -> DataFrame:
    """``n0``, ``n1``, ``n2``: an id's rows with label 0, 1 and 2."""
    return labelled.groupBy(key).agg(
        F.count_if(F.col("label") == 0.0).alias("n0"),
        F.count_if(F.col("label") == 1.0).alias("n1"),
        F.count_if(F.col("label") == 2.0).alias("n2"),
    )


def mean_label_score(n0: Column, n1: Column, n2: Column) -> Column:
    """The plain mean label ``(n1 + 2 n2) / (n0 + n1 + n2)``, unsmoothed."""
    return (n1 + F.lit(2) * n2).cast("double") / (n0 + n1 + n2).cast("double")


def manager_code_expr(n0: Column, n1: Column, n2: Column) -> Column:
    """A manager's label mix as one of 12 codes; the first matching rule wins.

    The rules, in order: only low 0; only medium 6; only high 11; low and
    medium 1 if n0 > n1 else 4; low and high 3 if n0 > n2 else 8; medium and
    high 7 if n1 > n2 else 9; all three with low strictly largest 2; with
    medium strictly largest 5; otherwise 10 (also when low ties medium).
    """
    return (
        F.when((n1 == 0) & (n2 == 0), F.lit(0))
        .when((n0 == 0) & (n2 == 0), F.lit(6))
        .when((n0 == 0) & (n1 == 0), F.lit(11))
        .when(n2 == 0, F.when(n0 > n1, F.lit(1)).otherwise(F.lit(4)))
        .when(n1 == 0, F.when(n0 > n2, F.lit(3)).otherwise(F.lit(8)))
        .when(n0 == 0, F.when(n1 > n2, F.lit(7)).otherwise(F.lit(9)))
        .when((n0 > n1) & (n0 > n2), F.lit(2))
        .when((n1 > n0) & (n1 > n2), F.lit(5))
        .otherwise(F.lit(10))
        .cast("int")
    )


def entity_counts(labelled: DataFrame) -> DataFrame:
    """Class counts of every building and manager, tagged by entity."""
    parts = [
        class_counts(labelled, key).select(
            F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "n0", "n1", "n2"
        )
        for entity, key in ENTITY_KEYS.items()
    ]
    return parts[0].unionByName(parts[1])


def score_table(labelled: DataFrame, key: str) -> DataFrame:
    """``(key, score)``: the mean label per id."""
    counts = class_counts(labelled, key)
    return counts.select(key, mean_label_score(F.col("n0"), F.col("n1"), F.col("n2")).alias("score"))


def code_table(labelled: DataFrame, key: str = "manager_id") -> DataFrame:
    """``(key, code)``: the manager code per id."""
    counts = class_counts(labelled, key)
    return counts.select(key, manager_code_expr(F.col("n0"), F.col("n1"), F.col("n2")).alias("code"))


def fallback_value(scores: DataFrame, column: str = "score") -> float | None:
    """Unweighted mean of per-entity scores: each entity counts once.

    A single scalar, so it is computed as one aggregate and returned to the
    Spark driver to be used as a literal.
    """
    value = scores.agg(F.avg(column)).first()[0]
    return None if value is None else float(value)


def encoder_table(counts: DataFrame) -> DataFrame:
    """Counts, score and code per (entity, entity_id); code is null for buildings."""
    n0, n1, n2 = F.col("n0"), F.col("n1"), F.col("n2")
    return counts.select(
        "entity",
        "entity_id",
        "n0",
        "n1",
        "n2",
        mean_label_score(n0, n1, n2).alias("score"),
        F.when(F.col("entity") == "manager", manager_code_expr(n0, n1, n2)).cast("int").alias("code"),
    )


def with_fallbacks(table: DataFrame, fallbacks: dict[str, float | None]) -> DataFrame:
    """Attach each entity's fallback score to its rows."""
    expr = F.lit(None).cast("double")
    for entity, value in fallbacks.items():
        expr = F.when(F.col("entity") == entity, F.lit(value).cast("double")).otherwise(expr)
    return table.withColumn("fallback", expr)


def fallbacks_of(table: DataFrame) -> dict[str, float | None]:
    """Fallback score of each entity from an encoder table (one small aggregate)."""
    rows = table.groupBy("entity").agg(F.avg("score").alias("fallback")).collect()
    found = {r["entity"]: (None if r["fallback"] is None else float(r["fallback"])) for r in rows}
    return {entity: found.get(entity) for entity in ENTITY_KEYS}
