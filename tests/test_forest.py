"""The forest's trees against counts taken row by row."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rentsignal.operators import forest
from rentsignal.operators import model as mdl
from rentsignal.plans.pipeline import InterestForest


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up slot rows whose label follows price and hour, with some noise."""
    draw, rows = random.Random(4), []
    for i in range(900):
        values = dict.fromkeys(mdl.SLOT_COLUMNS, 0.0)
        values |= {"price": float(draw.randrange(40)), "created_hour": float(draw.randrange(24)), "tag_03": float(i % 2), "listing_id": float(i)}
        label = float((values["price"] > 25) + (values["created_hour"] in (3, 9, 20))) if draw.random() < 0.9 else float(draw.randrange(3))
        rows.append((label, *values.values()))
    return spark.createDataFrame(rows, ["label", *mdl.SLOT_COLUMNS])


def test_leaves_count_the_rows_that_reach_them(rows):
    one = mdl.train_forest(rows, mdl.ForestParams(num_trees=1, max_depth=5, feature_subset="all"))
    # A lone tree uses every row once, so each leaf holds the classes of its rows.
    tree = one.trees[0].setFeaturesCol(mdl.VECTOR)
    reached = Counter((tuple(r["rawPrediction"]), r["label"]) for r in tree.transform(mdl.assemble(rows)).collect())
    leaves = {counts for counts, _ in reached}
    assert len(leaves) > 4
    for counts in leaves:
        assert [reached[counts, float(c)] for c in range(3)] == list(counts)


def test_the_first_split_is_the_best_one(rows):
    data = rows.select("label", "price", "tag_03").collect()
    plain = rows.withColumns({c: rows["label"] * 0 for c in ("created_hour", "listing_id")})
    stump = mdl.train_forest(plain, mdl.ForestParams(num_trees=1, max_depth=1, max_bins=64, arities={"tag_03": 2, "created_hour": 24}, feature_subset="all"))

    def spread(some: list) -> float:
        return len(some) - sum(n * n for n in Counter(r["label"] for r in some).values()) / max(1, len(some))

    best = min(range(39), key=lambda p: spread([r for r in data if r["price"] <= p]) + spread([r for r in data if r["price"] > p]))
    assert f"(feature {mdl.SLOT_COLUMNS.index('price')} <= {best + 0.5})" in stump.toDebugString


def test_votes_are_those_of_the_saved_model_and_tasks_don_t_carry_it(rows):
    model = mdl.train_forest(rows, mdl.ForestParams(num_trees=20, max_depth=6))
    # Some values lie on a limit, others are no category.
    odd = rows.withColumn("created_hour", F.col("created_hour") * 1.5).withColumn("tag_03", F.col("tag_03") * 2).withColumn("price", F.col("price") + 0.5)
    data = mdl.assemble(rows.unionByName(odd), label=None)
    want = model.setFeaturesCol(mdl.VECTOR).transform(data).select("listing_id", "price", vector_to_array("rawPrediction"), "prediction")
    scored = mdl.with_votes(model, data).select("listing_id", "price", "votes", "prediction")
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, want.collect()))
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()


def test_the_pipeline_stage_adds_what_the_saved_model_adds(rows, tmp_path):
    model = mdl.train_forest(rows, mdl.ForestParams(num_trees=5, max_depth=4))
    InterestForest(model).write().save(f"{tmp_path}/stage")
    data, names = mdl.assemble(rows), ["listing_id", "rawPrediction", "probability", "prediction"]
    want = model.setFeaturesCol(mdl.VECTOR).transform(data).select(names).collect()
    assert sorted(InterestForest.load(f"{tmp_path}/stage").transform(data).select(names).collect()) == sorted(want)


def test_copies_of_a_row_are_counted_together():
    bins = forest.Bins(["a", "b"], {"a": 3, "b": 3}, {}, 2)
    codes = np.array([[0, 2], [0, 2], [0, 2], [5, 3], [0, 2]], np.uint8)
    once, places = forest.without_repeats(codes.ravel(), 2)
    assert once.tolist() == [0, 2, 5, 3, 0, 2] and places.tolist() == [0, 3, 4]
    uses = np.add.reduceat(np.array([200, 100, 0, 1, 2], np.uint8), places, dtype=np.int64)
    found = forest.count_classes(once, uses, np.empty(0, np.int16), np.empty((0, 3), bool), np.array([True]), np.array([[0, 1]]), bins)
    assert found.tolist() == [[302, 0, 0, 0, 0, 1], [0, 0, 302, 1, 0, 0]]
