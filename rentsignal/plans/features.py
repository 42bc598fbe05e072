"""Feature state: fit it on labelled listings, save it, load it, apply it.

The state is everything a feature row needs beyond the row itself: the
amenity vocabulary, the neighbourhood centres and the manager and building
encodings with their fallbacks.  Fitting and applying are separate, so
scoring never refits, and applying the saved state to the training rows
reproduces the training features exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.functions.columns import (
    created_part,
    description_tokens,
    encode_label,
    list_size,
    price_per_unit,
    row_is_valid,
)
from rentsignal.operators import encoders as enc
from rentsignal.operators import geo, tags
from rentsignal.operators.lookups import attach_lookup
from rentsignal.operators.model import SLOT_COLUMNS
from rentsignal.sources.artifacts import load_table, save_table


@dataclass(frozen=True)
class FeatureParams:
    """Fit settings: vocabulary size, cluster count, k-means limits and the city box."""

    vocabulary_size: int = tags.VOCABULARY_SIZE
    k: int = geo.K
    max_iter: int = geo.MAX_ITER
    tol: float = geo.TOLERANCE
    seed: int = geo.SEED
    box: geo.Box = geo.CITY_BOX


@dataclass
class FeatureState:
    vocabulary: DataFrame  # rank, tag, n
    kmeans: KMeansModel
    building_scores: DataFrame  # building_id, score
    manager_codes: DataFrame  # manager_id, code
    manager_scores: DataFrame  # manager_id, score
    params: FeatureParams = FeatureParams()
    managers: DataFrame | None = None  # manager_id, code, score

    def __post_init__(self):
        if self.managers is None:
            self.managers = self.manager_codes.join(self.manager_scores, "manager_id", "full_outer")

    @cached_property
    def tags(self) -> list[str]:
        """Vocabulary tags in rank order."""
        return tags.vocabulary_tags(self.vocabulary)

    @cached_property
    def centres(self) -> list[tuple[float, float]]:
        return geo.centres_of(self.kmeans)

    @cached_property
    def fallbacks(self) -> dict[str, float | None]:
        """Score of an unseen building or manager: the mean of that table's scores."""
        return {
            "building": enc.fallback_value(self.building_scores),
            "manager": enc.fallback_value(self.manager_scores),
        }


def fit_neighborhoods(train: DataFrame, params: FeatureParams = FeatureParams()) -> KMeansModel:
    """Neighbourhood centres of the training rows inside the city box."""
    points = geo.in_box_points(train.select("longitude", "latitude"), params.box)
    return geo.fit_kmeans(points, params.k, params.max_iter, params.seed, params.tol)


def fit_state(train: DataFrame, params: FeatureParams = FeatureParams(), kmeans: KMeansModel | None = None) -> FeatureState:
    """Fit vocabulary, centres and encoders on training rows (one per row_id).

    Centres fitted before can be given as ``kmeans``.
    """
    vocabulary = tags.top_tags(tags.tag_frequency(train), params.vocabulary_size)
    kmeans = kmeans or fit_neighborhoods(train, params)
    labelled = enc.attach_label(train)
    counts = enc.class_counts(labelled, "manager_id")
    n0, n1, n2 = F.col("n0"), F.col("n1"), F.col("n2")
    managers = counts.select(
        "manager_id",
        enc.manager_code_expr(n0, n1, n2).alias("code"),
        enc.mean_label_score(n0, n1, n2).alias("score"),
    )
    return FeatureState(
        vocabulary=vocabulary,
        kmeans=kmeans,
        building_scores=enc.score_table(labelled, "building_id"),
        manager_codes=managers.select("manager_id", "code"),
        manager_scores=managers.select("manager_id", "score"),
        params=params,
        managers=managers,
    )


# -- persistence --------------------------------------------------------------

STATE_PARTS = ("vocabulary", "kmeans", "building_score", "manager_code", "manager_score", "manager_lookup")


def save_state(state: FeatureState, folder: str) -> None:
    """Write the vocabulary, centres and lookups under ``folder``, replacing them.

    The manager table is written once; the code and score lookups are
    projections of the written table, so manager counts are aggregated once.
    """
    spark = state.vocabulary.sparkSession
    save_table(state.vocabulary.coalesce(1), f"{folder}/vocabulary")
    geo.save_kmeans(state.kmeans, f"{folder}/kmeans")
    save_table(state.building_scores, f"{folder}/building_score")
    save_table(state.managers, f"{folder}/manager_lookup")
    managers = load_table(spark, f"{folder}/manager_lookup")
    save_table(managers.select("manager_id", "code"), f"{folder}/manager_code")
    save_table(managers.select("manager_id", "score"), f"{folder}/manager_score")


def load_state(spark: SparkSession, folder: str, params: FeatureParams = FeatureParams()) -> FeatureState:
    """Read saved state; fallbacks are recomputed as the mean of each score table."""
    return FeatureState(
        vocabulary=load_table(spark, f"{folder}/vocabulary"),
        kmeans=geo.load_kmeans(f"{folder}/kmeans"),
        building_scores=load_table(spark, f"{folder}/building_score"),
        manager_codes=load_table(spark, f"{folder}/manager_code"),
        manager_scores=load_table(spark, f"{folder}/manager_score"),
        params=params,
        managers=load_table(spark, f"{folder}/manager_lookup"),
    )


# -- applying the state -------------------------------------------------------


def stateless_columns() -> list:
    """Slot expressions that need no fitted state, as doubles."""
    return [
        created_part("created", "month").alias("created_month"),
        created_part("created", "day").alias("created_day"),
        created_part("created", "hour").alias("created_hour"),
        F.col("bathrooms").cast("double").alias("bathrooms"),
        F.col("bedrooms").cast("double").alias("bedrooms"),
        list_size("features").cast("double").alias("num_tags"),
        F.col("price").cast("double").alias("price"),
        price_per_unit("price", "bedrooms", "bathrooms").alias("price_per_unit"),
        description_tokens("description").cast("double").alias("description_tokens"),
        list_size("photos").cast("double").alias("num_photos"),
        F.col("listing_id").cast("double").alias("listing_id"),
    ]


def featurize(listings: DataFrame, state: FeatureState, with_label: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 35 slots of every valid listing, in slot order (plus ``label`` if asked).

    ``carry`` names extra input columns passed through after the key.

    Invalid rows (no description, or a creation time that is not a real
    ``yyyy-MM-dd HH:mm:ss``) are left out; see
    :func:`rentsignal.operators.validation.problems` for the quarantine.
    """
    keep = ["row_id", *carry, "manager_id", "building_id"]
    label = [encode_label("interest_level").alias("label")] if with_label else []
    rows = listings.where(row_is_valid("description", "created")).select(
        *keep,
        *label,
        geo.neighborhood(state.centres, "longitude", "latitude", state.params.box, state.params.k)
        .cast("double")
        .alias("neighborhood"),
        *stateless_columns(),
        *tags.multi_hot_columns(state.tags, "features"),
    )
    rows = attach_lookup(
        rows,
        state.managers,
        "manager_id",
        "manager_id",
        {
            "manager_code": ("code", enc.UNSEEN_CODE),
            "manager_score": ("score", state.fallbacks["manager"]),
        },
    )
    rows = attach_lookup(
        rows,
        state.building_scores,
        "building_id",
        "building_id",
        {"building_score": ("score", state.fallbacks["building"])},
    )
    out = ["row_id", *carry] + (["label"] if with_label else [])
    return rows.select(*out, *[F.col(c).cast("double").alias(c) for c in SLOT_COLUMNS])

