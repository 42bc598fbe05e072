"""The 35-slot feature vector, the random forest and its evaluation."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentsignal.operators import forest
from rentsignal.operators.tags import FLAG_COLUMNS
from rentsignal.operators.votes import read_trees, vote_column, with_class
from rentsignal.session import work_root
from rentsignal.sources.artifacts import load_table, save_table

#: Feature slots in vector order; slot i is LibSVM index i + 1.
SLOT_COLUMNS = (
    ["neighborhood", "manager_code", "created_month", "created_day", "created_hour", "bathrooms", "bedrooms"]
    + FLAG_COLUMNS
    + ["num_tags", "price", "price_per_unit", "description_tokens", "num_photos", "listing_id", "manager_score", "building_score"]
)
WIDTH = len(SLOT_COLUMNS)

#: Categorical slots the forest is trained with, by column name, and their
#: arities.  Months run 1-12, so the month takes 13 values; bathrooms come in
#: halves and stay continuous.
FOREST_ARITIES = {
    "neighborhood": 21,
    "created_month": 13,
    "created_day": 32,
    "created_hour": 24,
    "bedrooms": 9,
    **{name: 2 for name in FLAG_COLUMNS},
}

#: A categorical declaration by 0-based slot position, audited by
#: ``declared_categoricals``: slot 0 (21), 2 (12), 3 (32), 4 (24), 5 (15),
#: 6 (9) and 7 to 25 (2 each).  Month 12, half bathrooms and 9 or more
#: bedrooms do not fit it, which is why training uses ``FOREST_ARITIES``.
DECLARED_ARITIES = {0: 21, 2: 12, 3: 32, 4: 24, 5: 15, 6: 9, **{slot: 2 for slot in range(7, 26)}}

NUM_CLASSES = 3
CLASSES = [0.0, 1.0, 2.0]
VECTOR = "slots"


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings: 500 trees of depth 10, 32 bins, Gini, square-root subsets."""

    num_trees: int = 500
    max_depth: int = 10
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    seed: int = 42
    arities: dict = field(default_factory=lambda: dict(FOREST_ARITIES))
    #: The rows are spread over a multiple of this many partitions, with about as many rows in one at most.
    partitions: int = 12
    partition_rows: int = 1_000_000


def with_categorical_metadata(df: DataFrame, arities: dict[str, int], label: str | None = "label") -> DataFrame:
    """Declare categorical slots (and a 3-class label) through ML attribute metadata."""
    for name, n in arities.items():
        df = df.withMetadata(name, {"ml_attr": {"type": "nominal", "num_vals": int(n), "name": name}})
    if label and label in df.columns:
        df = df.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES, "name": label}})
    return df


def assemble(df: DataFrame, arities: dict[str, int] | None = None, output: str = VECTOR, label: str | None = "label") -> DataFrame:
    """Pack the slot columns into one vector column, categorical metadata attached."""
    if arities:
        df = with_categorical_metadata(df, arities, label)
    return VectorAssembler(inputCols=SLOT_COLUMNS, outputCol=output, handleInvalid="error").transform(df)


def slot_array(df: DataFrame, vector: str = VECTOR, alias: str = "features") -> DataFrame:
    return df.withColumn(alias, vector_to_array(F.col(vector)))


def train_forest(train: DataFrame, params: ForestParams = ForestParams(), label: str = "label") -> RandomForestClassificationModel:
    """Fit the forest on rows holding the slot columns and a label.

    Bootstrap draws depend on which rows share a partition and in which order.
    Both follow from the rows alone, so the same rows and seed give the same
    forest on any cluster.
    """
    spark = train.sparkSession
    rows = train.select(label, *SLOT_COLUMNS)
    count = rows.count()
    if not count:
        raise ValueError("there are no rows to train on")
    partitions = params.partitions * max(1, -(-count // (params.partitions * params.partition_rows)))
    rows = rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns).persist()
    continuous = [name for name in SLOT_COLUMNS if name not in params.arities]
    limits = forest.bin_limits(rows, continuous, params.max_bins, count, params.seed)
    bins = forest.Bins(SLOT_COLUMNS, params.arities, limits, NUM_CLASSES)
    folder = f"{work_root(spark)}/rentsignal/forests/{uuid.uuid4().hex}"
    save_table(forest.binned(rows, label, bins), f"{folder}/rows")
    rows.unpersist()
    subset = forest.SUBSETS[params.feature_subset](WIDTH)
    trees = forest.grow(load_table(spark, f"{folder}/rows"), bins, params.num_trees, params.max_depth, subset, params.impurity, params.seed)
    settings = {
        "featuresCol": VECTOR,
        "labelCol": label,
        "numTrees": params.num_trees,
        "maxDepth": params.max_depth,
        "maxBins": params.max_bins,
        "impurity": params.impurity,
        "featureSubsetStrategy": params.feature_subset,
        "seed": params.seed,
    }
    forest.write_forest(spark, trees, bins, params.impurity, settings, f"{folder}/model")
    return load_forest(f"{folder}/model")


def with_votes(model: RandomForestClassificationModel, data: DataFrame, votes: str = "votes") -> DataFrame:
    """Add the forest's votes for each class, and its ``prediction``, to rows with packed slots."""
    spark = data.sparkSession
    if not hasattr(model, "tree_arrays"):  # not from load_forest()
        folder = f"{work_root(spark)}/rentsignal/forests/{uuid.uuid4().hex}/model"
        save_forest(model, folder)
        model.tree_arrays = read_trees(spark, folder)
    return with_class(data.withColumn(votes, vote_column(spark, model.tree_arrays, vector_to_array(VECTOR))), votes, "prediction")


def predict(model: RandomForestClassificationModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The forest's class for every row, with the ``keep`` columns carried along."""
    keep = keep or []
    data = assemble(df.select(*keep, *[c for c in SLOT_COLUMNS if c not in keep]))
    return with_votes(model, data).select(*keep, "prediction")


def class_chances(model: RandomForestClassificationModel, df: DataFrame, weights: list[float], keep: list[str]) -> DataFrame:
    """Each row's chances of low, medium and high interest, and the forest's class.

    ``weights`` says how often training used a row of each class; the forest's
    shares are divided by them, which undoes the rebalancing.
    """
    data = assemble(df.select(*keep, *[c for c in SLOT_COLUMNS if c not in keep]))
    by_class = F.array(*map(F.lit, weights))
    parts = F.transform(shares_of("votes"), lambda share, i: share / by_class[i])
    total = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    scored = with_votes(model, data).withColumn("parts", parts)
    return scored.select(*keep, *((F.col("parts")[i] / total).alias(name) for i, name in enumerate(("low", "medium", "high"))), "prediction")


def shares_of(votes: str) -> Column:
    """Votes as shares of their sum."""
    total = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
    return F.transform(votes, lambda v: v / total)


def log_loss(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: the mean of ``-ln(p)``, where p is the chance given to a row's own label, at least 1e-15."""
    own = F.array("low", "medium", "high")[F.col(label).cast("int")]
    return scored.agg(F.avg(-F.log(F.greatest(own, F.lit(1e-15)))).alias("log_loss"))


def tree_summary(model: RandomForestClassificationModel) -> list[tuple[int, int, int]]:
    """(tree_id, depth, nodes) for every tree of the forest."""
    return [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]


def save_forest(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    model = RandomForestClassificationModel.load(path)
    model.tree_arrays = read_trees(SparkSession.active(), path)
    return model


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n`` for every (label, prediction) pair of the 3 classes, zeros included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(a, b) for a in CLASSES for b in CLASSES],
        T.StructType([T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType())]),
    )
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        F.broadcast(grid)
        .join(counts, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def evaluation_table(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The 9 confusion cells with the holdout accuracy repeated on each."""
    cells = confusion_counts(scored, label, prediction).persist()
    total = cells.agg(F.sum("n").alias("total"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("hit")).first()
    accuracy = (total["hit"] / total["total"]) if total["total"] else None
    return cells.withColumn("accuracy", F.lit(accuracy).cast("double"))


def accuracy_row(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: holdout size, correct predictions and their share."""
    return scored.agg(
        F.count(F.lit(1)).alias("holdout"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).select(
        F.col("holdout").cast("bigint"),
        F.col("correct").cast("bigint"),
        (F.col("correct").cast("double") / F.col("holdout").cast("double")).alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Three rows, one per actual class, with counts per predicted class."""
    cells = confusion_counts(scored, label, prediction)
    pivot = cells.groupBy("label").agg(
        *[F.sum(F.when(F.col("prediction") == c, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(f"pred_{int(c)}") for c in CLASSES]
    )
    return pivot.select("label", "pred_0", "pred_1", "pred_2")


def declared_categoricals(features: DataFrame, declared: dict[int, int] | None = None) -> DataFrame:
    """Per declared categorical slot: its column, arity and values it cannot hold.

    A value fits a declaration of arity ``a`` when it is a whole number in
    [0, a).  All slots are counted in one aggregate pass.
    """
    declared = declared or DECLARED_ARITIES
    checks = []
    for slot, arity in sorted(declared.items()):
        v = F.col(SLOT_COLUMNS[slot])
        fits = (v >= 0) & (v < arity) & (v == F.floor(v))
        checks.append(F.count_if(~F.coalesce(fits, F.lit(False))).alias(f"s{slot}"))
    totals = features.agg(*checks)
    stack = ", ".join(
        f"{slot}, '{SLOT_COLUMNS[slot]}', {arity}, s{slot}" for slot, arity in sorted(declared.items())
    )
    return totals.selectExpr(f"stack({len(declared)}, {stack}) as (slot, column, arity, out_of_range)").select(
        F.col("slot").cast("int"), "column", F.col("arity").cast("int"), F.col("out_of_range").cast("bigint")
    )
