"""Keeping current tables up to date as fresh listings arrive in batches.

The current-listings table holds the latest received version of every
row_id.  Incremental scoring re-featurises and re-scores only the row_ids of
each delivery, with the saved feature state and forest.  Files are recorded
once they are merged, so a run without new files changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentsignal.functions.columns import row_is_valid
from rentsignal.operators import model as mdl
from rentsignal.plans.chain import Chain
from rentsignal.plans.deliveries import Deliveries, delivery_id
from rentsignal.plans.features import FeatureState, featurize, load_state
from rentsignal.plans.workspace import Workspace
from rentsignal.sources.keyed_table import KeyedTable
from rentsignal.sources.tables import FRESH_RENTALS_SCHEMA

CURRENT_COLUMNS = [
    "row_id",
    "listing_id",
    "manager_id",
    "building_id",
    "bedrooms",
    "bathrooms",
    "price",
    "features",
    "photos",
    "description",
    "display_address",
    "street_address",
    "latitude",
    "longitude",
    "created",
    "received_at",
]


def merge_deliveries(deliveries: Deliveries, merge: Callable[[str, DataFrame], object]) -> None:
    """Hand all files that are new or rewritten to ``merge``, as one batch, and record them."""
    files = deliveries.arrived()
    if files:
        merge(delivery_id(files), deliveries.rows(files))
        deliveries.record(files)


def run_upsert_fresh_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table, with fresh listings that have arrived since the last run merged in by row_id.

    The table outlasts the files: listings stay when a later delivery takes the
    place of the one they came in.
    """
    ws = Workspace.for_data(spark, data_dir, purpose="upsert", inputs=())
    table = KeyedTable(spark, ws.path("current_rentals"), schema=FRESH_RENTALS_SCHEMA)
    merge_deliveries(Deliveries(ws, data_dir, "fresh_rentals"), lambda batch_id, batch: table.merge(batch, batch_id))
    return table.read().select(*CURRENT_COLUMNS)


# -- incremental scoring -----------------------------------------------------------------

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("listing_id", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


def score_versions(rows: DataFrame, state: FeatureState, forest) -> DataFrame:
    """Prediction rows for listing versions; invalid versions carry ``valid = false``."""
    valid = rows.where(row_is_valid("description", "created"))
    scored = mdl.predict(forest, featurize(valid, state, carry=("received_at",)), keep=["row_id", "received_at", "listing_id"])
    invalid = rows.where(~row_is_valid("description", "created")).select(
        "row_id",
        F.col("listing_id").cast("double").alias("listing_id"),
        F.lit(None).cast("double").alias("prediction"),
        "received_at",
    )
    return scored.withColumn("valid", F.lit(True)).unionByName(invalid.withColumn("valid", F.lit(False)))


class IncrementalScorer:
    """Merges deliveries into the current table and rescores only their row_ids.

    Each trained forest has its own predictions.  A new forest first scores
    every current listing, from then on only what arrives.
    """

    def __init__(self, spark: SparkSession, data_dir: str, ws: Workspace | None = None, chain: Chain | None = None):
        self.spark = spark
        self.chain = chain or Chain(spark, data_dir)
        self.ws = ws or Workspace.for_data(spark, data_dir, purpose="incremental", inputs=())
        self.current = KeyedTable(spark, self.ws.path("current_rentals"), schema=FRESH_RENTALS_SCHEMA)
        self.chain.ensure("train_and_evaluate")
        model = self.chain.ws.run_id("train_and_evaluate")
        self.predictions = KeyedTable(spark, self.ws.path("predictions", model), schema=PREDICTION_SCHEMA)
        self._model = None
        if self.predictions.versions().isEmpty() and not self.current.versions().isEmpty():
            self._score(self.current.read(), "")

    def _score(self, rows: DataFrame, batch_id: str) -> None:
        if self._model is None:
            self._model = load_state(self.spark, self.chain.out("state")), mdl.load_forest(self.chain.out("forest"))
        self.predictions.merge(score_versions(rows, *self._model), batch_id)

    def process(self, batch_id: str, batch: DataFrame) -> None:
        """Merge and score one batch; the same batch again changes nothing."""
        self.current.merge(batch.select(*CURRENT_COLUMNS), batch_id)
        versions = self.current.read_keys(batch.select("row_id")).persist()
        try:
            self._score(versions, batch_id)
        finally:
            versions.unpersist()

    def table(self) -> DataFrame:
        return self.predictions.read().where("valid").select("row_id", "listing_id", "prediction")


def score_deliveries(scorer: IncrementalScorer, data_dir: str) -> DataFrame:
    """Score the fresh listings in files that have arrived since the last run."""
    merge_deliveries(Deliveries(scorer.ws, data_dir, "fresh_rentals"), scorer.process)
    return scorer.table()


def run_incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of all current listings, of which only new deliveries are scored."""
    return score_deliveries(IncrementalScorer(spark, data_dir), data_dir)
