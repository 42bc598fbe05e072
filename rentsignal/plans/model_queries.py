"""Jobs around the feature chain: fitted features, the forest, its checks.

Each ``run_*`` function takes a session and a data folder and returns a
DataFrame.  Jobs that need another job's saved outputs ask the
:class:`~rentsignal.plans.chain.Chain` to make sure they are current first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.functions.columns import encode_label
from rentsignal.operators import model as mdl
from rentsignal.operators import sampling
from rentsignal.operators.importance import slot_importance
from rentsignal.operators.rows import current_rows, training_rows
from rentsignal.plans.chain import Chain, ChainParams
from rentsignal.plans.features import featurize, fit_state, load_state, save_state
from rentsignal.plans.pipeline import interest_model, score_with_model
from rentsignal.plans.positions import dense_positions
from rentsignal.plans.workspace import Workspace
from rentsignal.sources.artifacts import load_table, save_table
from rentsignal.sources.libsvm import read_libsvm, read_libsvm_lines, write_libsvm
from rentsignal.sources.tables import read_fresh_rentals, read_rentals

# -- the four jobs and the whole chain -----------------------------------------------


def run_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature state on rentals and return the training feature rows."""
    chain = Chain(spark, data_dir)
    chain.run("fit_features")
    return chain.table("train_features")


def run_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise the current fresh listings with the saved state."""
    chain = Chain(spark, data_dir)
    chain.run("transform_features")
    return chain.table("fresh_features")


def run_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on rebalanced copies and return the holdout confusion cells."""
    chain = Chain(spark, data_dir)
    chain.run("train_and_evaluate")
    return chain.table("evaluation")


def run_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every featurised fresh listing with the saved forest."""
    chain = Chain(spark, data_dir)
    chain.run("score_listings")
    return chain.table("predictions")


def run_interest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of low, medium and high interest for each fresh listing, written with their keys."""
    chain = Chain(spark, data_dir)
    chain.ensure("transform_features")
    chain.ensure("train_and_evaluate")
    weights = [chain.params.low_rate, *(float(chain.params.copies[c]) for c in (1.0, 2.0))]
    forest = mdl.load_forest(chain.out("forest"))
    save_table(mdl.class_chances(forest, chain.table("fresh_features"), weights, ["row_id", "listing_id"]).drop("prediction"), chain.out("chances"))
    return chain.table("chances")


def run_train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four jobs in order, resuming from the last complete one."""
    return Chain(spark, data_dir).run_all()


# -- views of the fitted features ------------------------------------------------------


def _train_features(spark: SparkSession, data_dir: str) -> tuple[Chain, DataFrame]:
    chain = Chain(spark, data_dir)
    chain.ensure("fit_features")
    return chain, chain.table("train_features")


def run_assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35 slots of each training row packed into one vector, shown as an array."""
    _, feats = _train_features(spark, data_dir)
    packed = mdl.slot_array(mdl.assemble(feats, label=None))
    nonzeros = F.size(F.filter("features", lambda v: v != 0.0)).cast("int")
    return packed.select("row_id", "label", "features", nonzeros.alias("nonzeros"))


def run_declare_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position-based categorical declaration and the training values it cannot hold."""
    _, feats = _train_features(spark, data_dir)
    return mdl.declared_categoricals(feats)


def run_sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in export order: ascending label, positions 1..N."""
    _, feats = _train_features(spark, data_dir)
    return dense_positions(feats.select("row_id", "label"), ["label", "row_id"]).select("row_id", "label", "position")


def run_placeholder_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 0 for every featurised fresh row, for the labelled export layout."""
    chain = Chain(spark, data_dir)
    chain.ensure("transform_features")
    return chain.table("fresh_features").select("row_id", F.lit(0.0).alias("label"))


def run_write_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training features as LibSVM sorted by label and read the lines back."""
    chain, feats = _train_features(spark, data_dir)
    path = chain.out("train_libsvm")
    write_libsvm(feats, path, order=["label", "row_id"])
    return read_libsvm_lines(spark, path)


def run_read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training LibSVM export at the declared width of 35."""
    chain, _ = _train_features(spark, data_dir)
    return read_libsvm(spark, chain.out("train_libsvm"))


def run_save_rebalanced_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rebalanced copies as LibSVM and read them back at width 35.

    Later training runs of the same chain read the saved copies instead of
    drawing new ones.
    """
    chain = Chain(spark, data_dir)
    chain.run("save_rebalanced_set")
    return read_libsvm(spark, chain.out("rebalanced_libsvm"))


# -- the forest ---------------------------------------------------------------------------


def _trained(spark: SparkSession, data_dir: str) -> Chain:
    chain = Chain(spark, data_dir)
    chain.ensure("train_and_evaluate")
    return chain


def run_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (and save) the forest; one row per tree with its depth and node count."""
    chain = Chain(spark, data_dir)
    chain.run("train_and_evaluate")
    return chain.table("forest_trees")


def run_predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's class for every holdout copy."""
    return _trained(spark, data_dir).table("holdout_predictions").select("row_id", "copy_no", "label", "prediction")


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of holdout copies predicted correctly."""
    return mdl.accuracy_row(_trained(spark, data_dir).table("holdout_predictions"))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout copies by actual and predicted class."""
    return mdl.confusion_matrix(_trained(spark, data_dir).table("holdout_predictions"))


def run_forest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the forest as trained and of its saved-and-loaded copy on fresh rows."""
    chain = Chain(spark, data_dir)
    chain.ensure("transform_features")
    chain.run("train_and_evaluate")
    fresh = chain.table("fresh_features")
    loaded = mdl.load_forest(chain.out("forest"))
    if len(loaded.trees) != len(chain.forest.trees):
        raise AssertionError("reloaded forest has a different number of trees")
    before = mdl.predict(chain.forest, fresh, keep=["row_id"]).withColumnRenamed("prediction", "before")
    after = mdl.predict(loaded, fresh, keep=["row_id"]).withColumnRenamed("prediction", "after")
    return before.join(after, "row_id")


def run_score_with_saved_model(spark: SparkSession, data_dir: str, params: ChainParams = ChainParams()) -> DataFrame:
    """Save feature state and forest as one model, load it and score raw fresh listings with it alone.

    ``before`` is the class that the model predicted before it was saved.
    """
    chain = Chain(spark, data_dir, params)
    chain.run("train_and_evaluate")
    model = interest_model(load_state(spark, chain.out("state"), params.features), chain.forest)
    save_table(current_rows(read_fresh_rentals(spark, data_dir)), chain.out("fresh_listings"))
    listings = load_table(spark, chain.out("fresh_listings"))
    save_table(model.transform(listings).select("row_id", F.col("prediction").alias("before")), chain.out("unsaved_model_predictions"))
    model.write().overwrite().save(chain.out("interest_model"))
    after = score_with_model(spark, chain.out("interest_model"), listings).withColumnRenamed("prediction", "after")
    return after.join(chain.table("unsaved_model_predictions"), "row_id").select("row_id", *mdl.SLOT_COLUMNS, "before", "after")


def run_write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed predictions (and a bare one-per-line form) and read them back."""
    chain = Chain(spark, data_dir)
    chain.ensure("score_listings")
    preds = chain.table("predictions")
    save_table(preds, chain.out("predictions_export"))
    preds.select(F.col("prediction").cast("string").alias("value")).write.mode("overwrite").text(
        chain.out("predictions_text")
    )
    return load_table(spark, chain.out("predictions_export"))


# -- evaluation variants -----------------------------------------------------------------


def run_holdout_first_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings first, rebalance only the training side, evaluate on the rest."""
    chain, feats = _train_features(spark, data_dir)
    split = sampling.split_rows(feats)
    train = sampling.rebalance(split.where("side = 'train'"))
    holdout = split.where("side = 'holdout'")
    forest = mdl.train_forest(train, mdl.ForestParams())
    mdl.save_forest(forest, chain.out("holdout_first_forest"))
    scored = mdl.predict(forest, holdout, keep=["row_id", "label"])
    return mdl.evaluation_table(scored)


def leak_free_parts(spark: SparkSession, data_dir: str) -> Workspace:
    """Features and forest fitted on one side of a split of raw listings.

    No label of the other side reaches any fitted state.  The workspace holds
    ``fit_features``, ``holdout_features`` and ``forest``.
    """
    ws = Workspace.for_data(spark, data_dir, purpose="leak_free")
    if ws.is_current("leak_free", []):
        return ws
    ws.begin("leak_free")
    save_table(sampling.split_rows(training_rows(read_rentals(spark, data_dir))), ws.path("split_rows"))
    split = load_table(spark, ws.path("split_rows"))
    fit_side = split.where("side = 'train'").drop("side")
    holdout = split.where("side = 'holdout'").drop("side")
    state = fit_state(fit_side)
    save_state(state, ws.path("state"))
    state = load_state(spark, ws.path("state"))
    save_table(featurize(fit_side, state, with_label=True), ws.path("fit_features"))
    labels = holdout.select("row_id", encode_label("interest_level").alias("label"))
    save_table(featurize(holdout, state).join(labels, "row_id"), ws.path("holdout_features"))
    train = sampling.rebalance(load_table(spark, ws.path("fit_features")))
    mdl.save_forest(mdl.train_forest(train, mdl.ForestParams()), ws.path("forest"))
    ws.complete("leak_free")
    return ws


def run_leak_free_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw listings first so no holdout label reaches any fitted state."""
    ws = leak_free_parts(spark, data_dir)
    scored = mdl.predict(mdl.load_forest(ws.path("forest")), load_table(spark, ws.path("holdout_features")), keep=["row_id", "label"])
    return mdl.evaluation_table(scored)


def run_slot_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy that the forest loses on unseen listings when one slot's values are shuffled."""
    ws = leak_free_parts(spark, data_dir)
    save_table(slot_importance(mdl.load_forest(ws.path("forest")), load_table(spark, ws.path("holdout_features"))), ws.path("slot_importance"))
    return load_table(spark, ws.path("slot_importance"))


#: Ways to rebalance training classes: how, and how often a low, medium and high row is used.
SCHEMES = {
    "none": (lambda rows: rows, (1.0, 1.0, 1.0)),
    "oversample": (sampling.rebalance, (sampling.LOW_RATE, float(sampling.COPIES[1.0]), float(sampling.COPIES[2.0]))),
    "undersample": (sampling.undersample, (sampling.LOW_RATE, sampling.MEDIUM_RATE, 1.0)),
}


def compare_schemes(
    train: DataFrame, holdout: DataFrame, params: mdl.ForestParams, folder: str, trained: dict[str, RandomForestClassificationModel] | None = None
) -> DataFrame:
    """Confusion cells, accuracy and log loss on ``holdout`` of a forest per scheme, trained on ``train``.

    Chances are corrected for the scheme's class mix before they are judged.  The
    scored rows of each scheme are written under ``folder``.  ``trained`` holds the
    forests of schemes that were trained on the same rows with ``params`` before.
    """
    spark, results, trained = train.sparkSession, [], trained or {}
    for name, (rebalance, weights) in SCHEMES.items():
        forest = trained.get(name) or mdl.train_forest(rebalance(train), params)
        save_table(mdl.class_chances(forest, holdout, list(weights), ["row_id", "label"]), f"{folder}/{name}")
        scored = load_table(spark, f"{folder}/{name}")
        loss = mdl.log_loss(scored).first()["log_loss"]
        results.append(mdl.evaluation_table(scored).select(F.lit(name).alias("scheme"), "*", F.lit(loss).cast("double").alias("log_loss")))
    return reduce(DataFrame.unionByName, results)


def run_compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ways to rebalance the training classes, judged on the same unseen listings."""
    ws = leak_free_parts(spark, data_dir)
    train, holdout = (load_table(spark, ws.path(f"{side}_features")) for side in ("fit", "holdout"))
    oversampled = mdl.load_forest(ws.path("forest"))
    return compare_schemes(train, holdout, mdl.ForestParams(), ws.path("schemes"), {"oversample": oversampled})


# -- reports -----------------------------------------------------------------------------


def neighborhood_interest(features: DataFrame) -> DataFrame:
    """Per neighbourhood id: listings, class shares and price-per-unit median.

    One partial aggregation over the feature table; the id 20 collects
    every point outside the city box.
    """
    label = F.col("label")
    agg = features.groupBy(F.col("neighborhood").cast("int").alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg((label == 0.0).cast("double")).alias("low_share"),
        F.avg((label == 1.0).cast("double")).alias("medium_share"),
        F.avg((label == 2.0).cast("double")).alias("high_share"),
        F.avg("label").alias("mean_label"),
        F.percentile_approx("price_per_unit", 0.5, 10000).alias("median_price_per_unit"),
    )
    return agg.select(
        "neighborhood", F.col("listings").cast("bigint"), "low_share", "medium_share", "high_share", "mean_label", "median_price_per_unit"
    )


def run_neighborhood_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest mix and typical price per unit of every fitted neighbourhood."""
    _, feats = _train_features(spark, data_dir)
    return neighborhood_interest(feats)


def slot_profile(features: DataFrame, prefix: str) -> DataFrame:
    """Per slot: mean, standard deviation and share of zeros, in one aggregate pass."""
    aggs = []
    for name in mdl.SLOT_COLUMNS:
        v = F.col(name)
        aggs += [F.avg(v).alias(f"{name}__mean"), F.stddev_pop(v).alias(f"{name}__std"), F.avg((v == 0.0).cast("double")).alias(f"{name}__zero")]
    wide = features.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stack = ", ".join(f"{i}, '{n}', `{n}__mean`, `{n}__std`, `{n}__zero`" for i, n in enumerate(mdl.SLOT_COLUMNS))
    return wide.selectExpr(
        "rows", f"stack({len(mdl.SLOT_COLUMNS)}, {stack}) as (slot, column, mean, std, zero_share)"
    ).select(
        F.col("slot").cast("int"),
        "column",
        F.col("rows").cast("bigint").alias(f"{prefix}_rows"),
        F.col("mean").alias(f"{prefix}_mean"),
        F.col("std").alias(f"{prefix}_std"),
        F.col("zero_share").alias(f"{prefix}_zero_share"),
    )


def feature_drift(train: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per slot, training against fresh statistics and the standardised mean shift.

    ``shift`` is the difference of means over the pooled standard deviation
    (null when both are constant); large values flag slots whose fresh
    distribution moved away from what the forest was trained on.
    """
    a = slot_profile(train, "train")
    b = slot_profile(fresh, "fresh").drop("column")
    joined = a.join(b, "slot")
    pooled = F.sqrt((F.col("train_std") * F.col("train_std") + F.col("fresh_std") * F.col("fresh_std")) / 2.0)
    shift = F.when(pooled > 0, (F.col("fresh_mean") - F.col("train_mean")) / pooled)
    return joined.withColumn("shift", shift).orderBy("slot")


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature slot of the current fresh listings drifted from training."""
    chain = Chain(spark, data_dir)
    chain.ensure("transform_features")
    return feature_drift(chain.table("train_features"), chain.table("fresh_features"))


def prediction_mix(predictions: DataFrame, current: DataFrame) -> DataFrame:
    """Predicted classes per arrival month of the current fresh listings, with shares."""
    months = current.select("row_id", F.date_format("received_at", "yyyy-MM").alias("month"))
    counts = predictions.join(months, "row_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.count_if(F.col("prediction") == c).alias(f"pred_{int(c)}") for c in mdl.CLASSES],
    )
    return counts.select(
        "month",
        F.col("scored").cast("bigint"),
        *[F.col(f"pred_{int(c)}").cast("bigint") for c in mdl.CLASSES],
        (F.col("pred_2") / F.col("scored")).alias("high_share"),
    )


def run_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the scored fresh listings split into low, medium and high by month received."""
    chain = Chain(spark, data_dir)
    chain.ensure("score_listings")
    return prediction_mix(chain.table("predictions"), current_rows(read_fresh_rentals(spark, data_dir)))


def manager_drift(predictions: DataFrame, current: DataFrame, managers: DataFrame) -> DataFrame:
    """Per manager with scored fresh listings: their mean predicted class against
    the manager's training score, and the gap between the two.

    A large gap flags a manager whose encoding no longer describes their
    listings.  Unseen managers have no training score and a null gap.
    """
    owners = current.select("row_id", "manager_id")
    per_manager = predictions.join(owners, "row_id").groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("fresh_listings"), F.avg("prediction").alias("mean_prediction")
    )
    scores = managers.select("manager_id", F.col("score").alias("training_score"), F.col("code").alias("code"))
    joined = per_manager.join(scores, "manager_id", "left")
    return joined.select(
        "manager_id",
        F.col("fresh_listings").cast("bigint"),
        "mean_prediction",
        "training_score",
        "code",
        (F.col("mean_prediction") - F.col("training_score")).alias("gap"),
    )


def run_manager_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each manager's scored fresh listings sit from their training score."""
    chain = Chain(spark, data_dir)
    chain.ensure("score_listings")
    state = load_state(spark, chain.out("state"))
    return manager_drift(chain.table("predictions"), current_rows(read_fresh_rentals(spark, data_dir)), state.managers)
