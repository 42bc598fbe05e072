"""Feature state and forest as stages of one ``pyspark.ml`` pipeline.

``ListingFeatures().fit(train)`` fits vocabulary, centres and encoders; the
returned model's ``transform`` adds the 35 slots to any listing rows.  It
composes with other stages and is saved with them:

    model = Pipeline(stages=[ListingFeatures(with_label=True), slot_assembler(), forest]).fit(train)
    model.write().overwrite().save(path)
    PipelineModel.load(path).transform(listings)     # needs nothing but ``path``

``interest_model`` makes such a model of parts fitted before.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from rentsignal.operators.geo import Box
from rentsignal.operators.model import SLOT_COLUMNS, VECTOR, load_forest, save_forest, shares_of, with_votes
from rentsignal.plans.features import FeatureParams, FeatureState, featurize, fit_state, load_state, save_state


class ListingFeatures(Estimator):
    """Fits the feature state on training rows (one per row_id)."""

    def __init__(self, params: FeatureParams = FeatureParams(), with_label: bool = False):
        super().__init__()
        self.params_ = params
        self.with_label = with_label

    def _fit(self, dataset: DataFrame) -> "ListingFeaturesModel":
        return ListingFeaturesModel(fit_state(dataset, self.params_), self.with_label)


class ListingFeaturesModel(Model, MLWritable, MLReadable["ListingFeaturesModel"]):
    """Adds the 35 slots (and optionally the label) to valid listing rows."""

    def __init__(self, state: FeatureState, with_label: bool = False):
        super().__init__()
        self.state = state
        self.with_label = with_label

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return featurize(dataset, self.state, with_label=self.with_label)

    def write(self) -> MLWriter:
        return FeaturesWriter(self)

    @classmethod
    def read(cls) -> "FeaturesReader":
        return FeaturesReader()


class FeaturesWriter(MLWriter):
    """Writes the state's tables and centres, with the settings they were fitted with."""

    def __init__(self, model: ListingFeaturesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        settings = {"features": asdict(self.model.state.params), "with_label": self.model.with_label}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=settings)
        save_state(self.model.state, f"{path}/state")


class FeaturesReader(MLReader[ListingFeaturesModel]):
    def load(self, path: str) -> ListingFeaturesModel:
        settings = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        features = settings["features"]
        params = FeatureParams(**features | {"box": Box(**features["box"])})
        return ListingFeaturesModel(load_state(self.sparkSession, f"{path}/state", params), settings["with_label"])


class InterestForest(Model, MLWritable, MLReadable["InterestForest"]):
    """Adds a forest's votes, class shares and ``prediction`` to rows with packed slots."""

    def __init__(self, forest: RandomForestClassificationModel):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        voted = with_votes(self.forest, dataset)
        return voted.withColumns({"rawPrediction": array_to_vector("votes"), "probability": array_to_vector(shares_of("votes"))}).drop("votes")

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> "ForestReader":
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: InterestForest):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_forest(self.model.forest, f"{path}/forest")


class ForestReader(MLReader[InterestForest]):
    def load(self, path: str) -> InterestForest:
        return InterestForest(load_forest(f"{path}/forest"))


def slot_assembler(output: str = VECTOR) -> VectorAssembler:
    """Packs the slot columns into one vector, in slot order."""
    return VectorAssembler(inputCols=SLOT_COLUMNS, outputCol=output)


def interest_model(state: FeatureState, forest: RandomForestClassificationModel) -> PipelineModel:
    """One model from raw listings to ``prediction``, with the slots on the way."""
    return PipelineModel([ListingFeaturesModel(state), slot_assembler(), InterestForest(forest)])


def score_with_model(spark: SparkSession, path: str, listings: DataFrame) -> DataFrame:
    """Slots and predicted class of every valid listing, by the model saved at ``path`` alone."""
    return PipelineModel.load(path).transform(listings).select("row_id", *SLOT_COLUMNS, "prediction")
