"""The four batch jobs and the chain that runs them in order.

0. ``fit_neighborhoods``: cluster the training coordinates, once for all jobs.
1. ``fit_features``: fit the feature state on labelled listings, write the
   state, the training feature table, its quarantine and a LibSVM export.
2. ``transform_features``: apply the saved state to the current fresh
   listings, write their feature table, quarantine and LibSVM export.
3. ``train_and_evaluate``: rebalance, split, train the forest, evaluate it
   on the holdout, save it.
4. ``score_listings``: score the fresh feature rows with the saved forest.

Each job reads only the saved outputs of the jobs before it.  ``ensure``
runs a job only when its outputs are not complete for the current inputs,
which is how :func:`train_then_score` resumes after a stop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.operators import model as mdl
from rentsignal.operators import geo, sampling
from rentsignal.operators.rows import among_repeats, current_rows, training_rows
from rentsignal.operators.validation import problems
from rentsignal.plans.features import FeatureParams, featurize, fit_neighborhoods, fit_state, load_state, save_state
from rentsignal.plans.workspace import Workspace, input_state
from rentsignal.sources.artifacts import load_table, save_table
from rentsignal.sources.libsvm import write_libsvm
from rentsignal.sources.tables import read_fresh_rentals, read_rentals


@dataclass(frozen=True)
class ChainParams:
    features: FeatureParams = FeatureParams()
    forest: mdl.ForestParams = mdl.ForestParams()
    copies: dict = field(default_factory=lambda: dict(sampling.COPIES))
    low_rate: float = sampling.LOW_RATE
    low_seed: int = sampling.LOW_SEED
    train_rate: float = sampling.TRAIN_RATE
    split_seed: int = sampling.SPLIT_SEED


UPSTREAM = {
    "fit_neighborhoods": [],
    "fit_features": ["fit_neighborhoods"],
    "transform_features": ["fit_features"],
    "train_and_evaluate": ["fit_features"],
    "score_listings": ["transform_features", "train_and_evaluate"],
    "save_rebalanced_set": ["fit_features"],
}


class Chain:
    """The jobs of one data folder, with outputs in one workspace."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        params: ChainParams = ChainParams(),
        workspace: Workspace | None = None,
        labelled: Callable[[], DataFrame] | None = None,
        fresh: Callable[[], DataFrame] | None = None,
    ):
        """``labelled`` and ``fresh`` override where listings come from.

        By default training rows are ``rentals`` (one per row_id) and fresh
        rows are the current versions of ``fresh_rentals``.  New fresh rows
        are featurised and scored with the forest there is; only new training
        rows train another.  A given ``workspace`` must change with its inputs.
        """
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        parameters = "" if params == ChainParams() else repr(params)
        self.ws = workspace or Workspace.for_data(spark, data_dir, inputs=("rentals",), parameters=parameters)
        self._given = workspace is not None
        self.forest: RandomForestClassificationModel | None = None  # as trained by this object
        self._labelled = labelled or (lambda: among_repeats(read_rentals(spark, data_dir), training_rows))
        self._fresh = fresh or (lambda: among_repeats(read_fresh_rentals(spark, data_dir), current_rows))

    # -- output locations ---------------------------------------------------

    def out(self, name: str) -> str:
        return self.ws.path(name)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.out(name))

    # -- jobs -----------------------------------------------------------------

    def fit_neighborhoods(self) -> None:
        """Cluster the training coordinates and save the centres."""
        geo.save_kmeans(fit_neighborhoods(self._labelled(), self.params.features), self.out("neighborhoods"))
        self.ws.complete("fit_neighborhoods")

    def centres(self) -> list[tuple[float, float]]:
        """The neighbourhood centres that all jobs share, fitted first if need be."""
        self.ensure("fit_neighborhoods")
        return geo.centres_of(geo.load_kmeans(self.out("neighborhoods")))

    def fit_features(self) -> None:
        """Fit the state on rentals and write the training features."""
        save_table(self._labelled(), self.out("train_rows"))
        train = self.table("train_rows")
        state = fit_state(train, self.params.features, geo.load_kmeans(self.out("neighborhoods")))
        save_state(state, self.out("state"))
        state = load_state(self.spark, self.out("state"), self.params.features)
        save_table(problems(train, "rentals", check_label=True), self.out("train_quarantine"))
        save_table(featurize(train, state, with_label=True), self.out("train_features"))
        write_libsvm(self.table("train_features"), self.out("train_libsvm"), order=["label", "row_id"])
        self.ws.complete("fit_features", self.ws.upstream_ids(UPSTREAM["fit_features"]), info={"vocabulary": state.tags, "centres": state.centres})

    def transform_features(self) -> None:
        """Apply the saved state to the current fresh listings."""
        fresh_state = self._fresh_state()
        state = load_state(self.spark, self.out("state"), self.params.features)
        current = self._fresh()
        save_table(problems(current, "fresh_rentals", check_label=False), self.out("fresh_quarantine"))
        save_table(featurize(current, state), self.out("fresh_features"))
        fresh = self.table("fresh_features").withColumn("label", F.lit(0.0))
        write_libsvm(fresh, self.out("fresh_libsvm"))
        self.ws.complete("transform_features", self.ws.upstream_ids(UPSTREAM["transform_features"]), info={"fresh": fresh_state})

    def save_rebalanced_set(self) -> None:
        """Write the rebalanced copies (keyed Parquet and LibSVM) for later training runs."""
        p = self.params
        copies = sampling.rebalance(self.table("train_features"), p.copies, p.low_rate, p.low_seed)
        save_table(copies, self.out("rebalanced_copies"))
        write_libsvm(self.table("rebalanced_copies"), self.out("rebalanced_libsvm"))
        self.ws.complete("save_rebalanced_set", self.ws.upstream_ids(UPSTREAM["save_rebalanced_set"]))

    def rebalanced_split(self) -> DataFrame:
        """Training copies with their side.

        A rebalanced set saved from the current training features is read
        as it is; otherwise the copies are drawn from the feature table.
        """
        p = self.params
        if self.ws.is_current("save_rebalanced_set", UPSTREAM["save_rebalanced_set"]):
            copies = self.table("rebalanced_copies")
        else:
            copies = sampling.rebalance(self.table("train_features"), p.copies, p.low_rate, p.low_seed)
        return sampling.split_copies(copies, p.train_rate, p.split_seed)

    def train_and_evaluate(self) -> None:
        """Rebalance, split, train, evaluate on the holdout and save the forest."""
        split = self.rebalanced_split()
        save_table(split, self.out("split_copies"))
        split = self.table("split_copies")
        forest = self.forest = mdl.train_forest(split.where("side = 'train'"), self.params.forest)
        mdl.save_forest(forest, self.out("forest"))
        holdout = split.where("side = 'holdout'")
        scored = mdl.predict(forest, holdout, keep=["row_id", "copy_no", "label"])
        save_table(scored, self.out("holdout_predictions"))
        save_table(mdl.evaluation_table(self.table("holdout_predictions")), self.out("evaluation"))
        trees = self.spark.createDataFrame(mdl.tree_summary(forest), "tree_id int, depth int, nodes int")
        save_table(trees.coalesce(1), self.out("forest_trees"))
        self.ws.complete("train_and_evaluate", self.ws.upstream_ids(UPSTREAM["train_and_evaluate"]))

    def score_listings(self) -> None:
        """Predict every fresh feature row with the saved forest; keys kept."""
        forest = mdl.load_forest(self.out("forest"))
        fresh = self.table("fresh_features")
        scored = mdl.predict(forest, fresh, keep=["row_id", "listing_id"])
        save_table(scored.select("row_id", "listing_id", "prediction"), self.out("predictions"))
        self.ws.complete("score_listings", self.ws.upstream_ids(UPSTREAM["score_listings"]))

    # -- running --------------------------------------------------------------

    def run(self, stage: str) -> None:
        for name in UPSTREAM[stage]:
            self.ensure(name)
        self._start(stage)

    def _start(self, stage: str) -> None:
        self.ws.begin(stage)
        getattr(self, stage)()

    def ensure(self, stage: str) -> None:
        """Run ``stage`` (and what it needs) unless its outputs are current."""
        for name in UPSTREAM[stage]:
            self.ensure(name)
        if not self.ws.is_current(stage, UPSTREAM[stage]) or (stage == "transform_features" and self._fresh_changed()):
            self._start(stage)

    def _fresh_state(self) -> str | None:
        return None if self._given else input_state(self.spark, self.data_dir, ("fresh_rentals",))

    def _fresh_changed(self) -> bool:
        return not self._given and self.ws.marker("transform_features")["info"].get("fresh") != self._fresh_state()

    def run_all(self) -> DataFrame:
        """The whole chain, resuming from the last complete job."""
        self.ensure("score_listings")
        return self.table("predictions")
