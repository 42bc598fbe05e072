"""Neighbourhoods: the city box, k-means centres and nearest-centre ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Box:
    """Open bounding box in degrees; points on an edge are outside."""

    min_lon: float = -74.05
    max_lon: float = -73.75
    min_lat: float = 40.55
    max_lat: float = 40.95

    def contains(self, lon: Column, lat: Column) -> Column:
        return F.coalesce(
            (lon > self.min_lon) & (lon < self.max_lon) & (lat > self.min_lat) & (lat < self.max_lat),
            F.lit(False),
        )


#: The city's box, from which clustering points are taken.
CITY_BOX = Box()

#: Neighbourhood count; the id ``K`` marks points outside the box.
K = 20
MAX_ITER = 10_000
#: Convergence tolerance in degrees: centres stop when no centre moves more.
TOLERANCE = 1e-9
SEED = 20
#: Partitions that points are clustered in.  The start of a fit and its rounding
#: depend on the layout, so it doesn't follow the session's settings.
PARTITIONS = 4

CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("latitude", T.DoubleType(), False),
    ]
)


def in_box_points(df: DataFrame, box: Box = CITY_BOX, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows strictly inside ``box``; equal points of different rows all stay."""
    return df.where(box.contains(F.col(lon), F.col(lat)))


def nearest_centre(centres: list[tuple[float, float]], lon: Column, lat: Column) -> Column:
    """Id of the nearest centre by squared Euclidean distance, ties to the lowest id.

    The centres are literals (at most ``K`` of them), so the expression is a
    small array of (distance, id) structs whose minimum orders by distance
    first and id second.
    """
    if not centres:
        return F.lit(None).cast("int")
    pairs = [
        F.struct(
            ((lon - F.lit(float(cx))) * (lon - F.lit(float(cx))) + (lat - F.lit(float(cy))) * (lat - F.lit(float(cy)))).alias("d"),
            F.lit(i).alias("id"),
        )
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*pairs)).getField("id")


def nearest_distance(centres: list[tuple[float, float]], lon: Column, lat: Column) -> Column:
    """Squared distance to the nearest centre."""
    dists = [
        (lon - F.lit(float(cx))) * (lon - F.lit(float(cx))) + (lat - F.lit(float(cy))) * (lat - F.lit(float(cy)))
        for cx, cy in centres
    ]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def neighborhood(
    centres: list[tuple[float, float]],
    lon: str | Column = "longitude",
    lat: str | Column = "latitude",
    box: Box = CITY_BOX,
    outside_id: int = K,
) -> Column:
    """Nearest-centre id inside the box, ``outside_id`` everywhere else."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return F.when(box.contains(lon_c, lat_c), nearest_centre(centres, lon_c, lat_c)).otherwise(F.lit(outside_id)).cast("int")


def _vectors(points: DataFrame, lon: str, lat: str) -> DataFrame:
    """Distinct points with their number as weight, laid out alike however ``points`` are.

    Coordinates have four decimals, so a city has a bounded number of them.
    """
    places = points.groupBy(lon, lat).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    places = places.repartition(PARTITIONS, lon, lat).sortWithinPartitions(lon, lat)
    return VectorAssembler(inputCols=[lon, lat], outputCol="point").transform(places)


def _assignment_sizes(points: DataFrame, centres: list[tuple[float, float]], lon: str, lat: str) -> dict[int, int]:
    rows = (
        points.select(nearest_centre(centres, F.col(lon), F.col(lat)).alias("cid"))
        .groupBy("cid")
        .count()
        .collect()
    )
    return {r["cid"]: r["count"] for r in rows}


def fit_kmeans(
    points: DataFrame,
    k: int = K,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
    tol: float = TOLERANCE,
    lon: str = "longitude",
    lat: str = "latitude",
    attempts: int = 5,
) -> KMeansModel:
    """Euclidean k-means on raw (longitude, latitude) degrees.

    A fit whose centres are not distinct or leave a centre with no nearest
    point is refitted with the next seed, so every returned centre is the
    mean of a non-empty set of points.  The same points give the same centres
    in whichever order and partitions they come.
    """
    if points.limit(1).count() == 0:
        raise ValueError("no points strictly inside the box to cluster")
    vectors = _vectors(points, lon, lat).persist()
    try:
        model = None
        for attempt in range(attempts):
            estimator = KMeans(
                k=k, maxIter=max_iter, seed=seed + attempt, tol=tol, featuresCol="point", weightCol="weight", initMode="k-means||"
            )
            model = estimator.fit(vectors)
            centres = centres_of(model)
            sizes = _assignment_sizes(vectors, centres, lon, lat)
            distinct = len(set(centres)) == len(centres)
            if distinct and all(sizes.get(i, 0) > 0 for i in range(len(centres))):
                return model
        raise ValueError(f"{attempts} fits left a centre without points; there may be fewer than {k} distinct places")
    finally:
        vectors.unpersist()


def centres_of(model: KMeansModel) -> list[tuple[float, float]]:
    """Centres as (longitude, latitude) pairs, in cluster-id order."""
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def centres_frame(spark: SparkSession, centres: list[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(i, lon, lat) for i, (lon, lat) in enumerate(centres)], CENTRES_SCHEMA)


def save_kmeans(model: KMeansModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_kmeans(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def cluster_cost(points: DataFrame, centres: list[tuple[float, float]], lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per centre: its coordinates, points assigned and their squared distances."""
    spark = points.sparkSession
    lon_c, lat_c = F.col(lon), F.col(lat)
    assigned = points.select(
        nearest_centre(centres, lon_c, lat_c).alias("cluster_id"),
        nearest_distance(centres, lon_c, lat_c).alias("d"),
    )
    per_centre = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"), F.sum("d").alias("cost"))
    frame = F.broadcast(centres_frame(spark, centres))
    return (
        frame.join(per_centre, "cluster_id", "left")
        .select(
            "cluster_id",
            "longitude",
            "latitude",
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )
