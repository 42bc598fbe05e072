"""How much a forest relies on each slot: the accuracy lost when the slot's values are shuffled."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.functions.draws import uniform
from rentsignal.operators.model import SLOT_COLUMNS, predict
from rentsignal.plans.positions import dense_positions


def shuffle_slots(rows: DataFrame, seed: int = 7, key: str = "row_id") -> DataFrame:
    """``rows`` with ``shuffled``: for each slot, the value of another row drawn at random.

    Rows are put in a random order once.  Each slot's values then move on along it
    by a distance of their own, past the end to the start, so every value is used
    once.  All slots travel in a single shuffle.
    """
    placed = dense_positions(rows, [uniform(seed, F.col(key)), key], "position").withColumn("position", F.col("position") - 1)
    n = placed.count()
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(SLOT_COLUMNS)))).alias("p")
    distance = 1 + F.floor(uniform(seed, F.concat(F.lit("slot "), F.col("p.slot").cast("string"))) * F.lit(max(n - 1, 1)))
    moved = placed.select("position", pairs).select(((F.col("position") + distance) % max(n, 1)).cast("bigint").alias("position"), "p")
    values = F.transform(F.sort_array(F.collect_list("p")), lambda p: p["value"]).alias("shuffled")
    return placed.join(moved.groupBy("position").agg(values), "position").drop("position")


def slot_importance(model: RandomForestClassificationModel, rows: DataFrame, seed: int = 7) -> DataFrame:
    """(slot, feature, accuracy, shuffled_accuracy, accuracy_drop) over labelled feature rows.

    Each row is predicted once as it is and once per slot with that slot shuffled.
    The same rows and seed give the same result.
    """
    slot = F.explode(F.sequence(F.lit(-1), F.lit(len(SLOT_COLUMNS) - 1))).alias("slot")
    variants = shuffle_slots(rows.select("row_id", "label", *SLOT_COLUMNS), seed).select("*", slot)
    changed = [F.when(F.col("slot") == i, F.col("shuffled")[i]).otherwise(F.col(c)).alias(c) for i, c in enumerate(SLOT_COLUMNS)]
    scored = predict(model, variants.select("slot", "label", *changed), keep=["slot", "label"])
    right = scored.groupBy("slot").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("share"))
    whole = right.where("slot = -1").select(F.col("share").alias("accuracy"))
    names = F.array(*map(F.lit, SLOT_COLUMNS))
    # One row beside one per slot.
    joined = right.where("slot >= 0").join(F.broadcast(whole))
    return joined.select("slot", names[F.col("slot")].alias("feature"), "accuracy", F.col("share").alias("shuffled_accuracy"), (F.col("accuracy") - F.col("share")).alias("accuracy_drop"))
