"""Fits that don't depend on how rows are laid out."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentsignal.operators import geo
from rentsignal.operators import model as mdl
from rentsignal.operators.rows import training_rows
from rentsignal.plans import listing_queries as lq
from rentsignal.plans.chain import Chain
from rentsignal.sources.tables import read_rentals


def test_repartitioned_points_have_the_same_centres(spark, data_root):
    points = geo.in_box_points(training_rows(read_rentals(spark, f"{data_root}/sf0.01")).select("longitude", "latitude"))
    one = geo.centres_of(geo.fit_kmeans(points.repartition(3)))
    other = geo.centres_of(geo.fit_kmeans(points.orderBy(F.desc("latitude")).repartition(11)))
    assert [(round(a, 9), round(b, 9)) for a, b in one] == [(round(a, 9), round(b, 9)) for a, b in other]
    # Each centre is the mean of its points, repeats counted.
    means = points.groupBy(geo.nearest_centre(one, F.col("longitude"), F.col("latitude")).alias("id")).agg(F.avg("longitude"), F.avg("latitude")).collect()
    assert all(abs(r[1] - one[r[0]][0]) < 1e-6 and abs(r[2] - one[r[0]][1]) < 1e-6 for r in means)


def test_all_jobs_share_the_centres(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    chain = Chain(spark, data_dir)
    chain.ensure("fit_features")
    fitted = {r["row_id"]: r["neighborhood"] for r in chain.table("train_features").collect()}
    assigned = {r["row_id"]: r["neighborhood"] for r in lq.run_assign_neighborhood(spark, data_dir).collect()}
    assert fitted and all(assigned[i] == n for i, n in fitted.items())
    assert [tuple(r)[1:] for r in lq.run_fit_neighborhoods(spark, data_dir).orderBy("cluster_id").collect()] == chain.centres()


def test_repartitioned_rows_grow_the_same_forest(spark, data_root):
    chain = Chain(spark, f"{data_root}/sf0.001")
    chain.ensure("fit_features")
    rows, params = chain.table("train_features"), mdl.ForestParams(num_trees=8)
    one = mdl.train_forest(rows.repartition(2), params)
    other = mdl.train_forest(rows.orderBy(F.desc("price")).repartition(9), params)
    assert one.toDebugString.split("\n", 1)[1] == other.toDebugString.split("\n", 1)[1]
