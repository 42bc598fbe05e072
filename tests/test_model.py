"""Sampling, positions, tag sketches and the forest: laws that must hold."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentsignal.operators import model as mdl
from rentsignal.operators import sampling, tags
from rentsignal.plans.positions import dense_positions


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(f"r{i}", float(i % 3 if i % 7 else 0)) for i in range(3000)]
    return spark.createDataFrame(rows, "row_id string, label double")


def _ids(df):
    return sorted(tuple(r) for r in df.collect())


def test_sampling_ignores_partitioning(labelled):
    a = sampling.split_copies(sampling.rebalance(labelled))
    b = sampling.split_copies(sampling.rebalance(labelled.repartition(7).orderBy(F.rand(3))))
    assert _ids(a) == _ids(b)


def test_rebalance_counts_and_rates(labelled):
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    copies = {r["label"]: r["count"] for r in sampling.rebalance(labelled).groupBy("label").count().collect()}
    assert copies[2.0] == 6 * counts[2.0] and copies[1.0] == 2 * counts[1.0]
    n = counts[0.0]
    assert abs(copies[0.0] - 0.55 * n) <= 4 * math.sqrt(0.2475 * n)


def test_split_is_complete_and_disjoint(labelled):
    split = sampling.split_copies(sampling.rebalance(labelled))
    total = split.count()
    assert split.select("row_id", "copy_no").distinct().count() == total
    train = split.where("side = 'train'").count()
    assert abs(train - 0.7 * total) <= 4 * math.sqrt(0.21 * total)


def test_split_by_row_keeps_copies_together(labelled):
    rows = sampling.split_rows(labelled)
    copies = sampling.rebalance(rows)
    sides = copies.groupBy("row_id").agg(F.countDistinct("side").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_undersample_rates(labelled):
    kept = {r["label"]: r["count"] for r in sampling.undersample(labelled).groupBy("label").count().collect()}
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    assert kept[2.0] == counts[2.0]
    for label, rate in [(0.0, 0.55), (1.0, 0.35)]:
        n = counts[label]
        assert abs(kept[label] - rate * n) <= 4 * math.sqrt(rate * (1 - rate) * n)


def test_dense_positions_follow_label(spark, labelled):
    pos = dense_positions(labelled, ["label", "row_id"]).collect()
    assert sorted(r["position"] for r in pos) == list(range(1, len(pos) + 1))
    ordered = sorted(pos, key=lambda r: r["position"])
    assert [r["label"] for r in ordered] == sorted(r["label"] for r in ordered)


def test_approx_top_tags_within_error(spark):
    # One tag holds a third of all entries; a long tail follows.
    lists = [["elevator"] * 3 + [f"t{i % 50}", f"u{i % 997}", f"v{i}"] for i in range(4000)]
    df = spark.createDataFrame([(x,) for x in lists], "features array<string>").repartition(5)
    exact = {r["tag"]: r["n"] for r in tags.tag_frequency(df).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    approx = tags.approx_top_tags(df, 20, 0.001).collect()
    assert len(approx) == 20
    for r in approx:
        assert abs(r["n"] - exact[r["tag"]]) <= e
    true_sorted = sorted(exact.values(), reverse=True)
    twentieth = true_sorted[19]
    names = {r["tag"] for r in approx}
    for tag, n in exact.items():
        if n > twentieth + 2 * e:
            assert tag in names
        if n < twentieth - 2 * e:
            assert tag not in names


def test_metrics_from_pairs(spark):
    pairs = [(0, 0), (0, 0), (1, 0), (1, 1), (0, 1), (2, 2), (1, 2), (2, 2)]
    df = spark.createDataFrame([(float(p), float(a)) for p, a in pairs], "prediction double, label double")
    acc = mdl.accuracy_row(df).first()
    assert (acc["holdout"], acc["correct"], acc["accuracy"]) == (8, 5, 0.625)
    matrix = {r["label"]: (r["pred_0"], r["pred_1"], r["pred_2"]) for r in mdl.confusion_matrix(df).collect()}
    assert matrix == {0.0: (2, 1, 0), 1.0: (1, 1, 0), 2.0: (0, 1, 2)}
    cells = mdl.evaluation_table(df).collect()
    assert len(cells) == 9 and all(r["accuracy"] == 0.625 for r in cells)


def test_empty_class_still_has_a_row(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "prediction double, label double")
    matrix = {r["label"]: (r["pred_0"], r["pred_1"], r["pred_2"]) for r in mdl.confusion_matrix(df).collect()}
    assert matrix[2.0] == (0, 0, 0)


def _planted(spark, n=600):
    """Made-up slot rows whose label is decided by price alone."""
    rows = []
    for i in range(n):
        label = float(i % 3)
        values = {c: 0.0 for c in mdl.SLOT_COLUMNS}
        values.update(price=1000.0 + 1000.0 * label + (i % 17), neighborhood=float(i % 21), created_month=float(1 + i % 12),
                      created_day=float(1 + i % 31), created_hour=float(i % 24), bedrooms=float(i % 9), tag_00=float(i % 2))
        rows.append((f"r{i}", label, *[values[c] for c in mdl.SLOT_COLUMNS]))
    schema = "row_id string, label double, " + ", ".join(f"{c} double" for c in mdl.SLOT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_forest_laws(spark, tmp_path):
    data = _planted(spark)
    params = mdl.ForestParams(num_trees=12, max_depth=4)
    forest = mdl.train_forest(data, params)
    summary = mdl.tree_summary(forest)
    assert len(summary) == 12
    assert all(depth <= 4 and nodes % 2 == 1 and nodes <= 2 ** 5 - 1 for _, depth, nodes in summary)
    scored = mdl.predict(forest, data, keep=["row_id", "label"])
    assert {r[0] for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0, 2.0}
    assert mdl.accuracy_row(scored).first()["accuracy"] > 0.95
    chances = mdl.class_chances(forest, data, [0.55, 2.0, 6.0], ["row_id"]).join(scored, "row_id").collect()
    for r in chances:
        weighted = [0.55 * r["low"], 2 * r["medium"], 6 * r["high"]]
        assert r["low"] + r["medium"] + r["high"] == pytest.approx(1, abs=1e-9)
        assert weighted[int(r["prediction"])] == pytest.approx(max(weighted))
    path = str(tmp_path / "forest")
    mdl.save_forest(forest, path)
    loaded = mdl.load_forest(path)
    again = mdl.predict(loaded, data, keep=["row_id"])
    assert _ids(scored.select("row_id", "prediction")) == _ids(again)
    assert mdl.tree_summary(mdl.train_forest(data, params)) == summary


def test_december_trains(spark):
    data = _planted(spark, 120).withColumn("created_month", F.lit(12.0))
    forest = mdl.train_forest(data, mdl.ForestParams(num_trees=3, max_depth=3))
    assert forest.numClasses == 3


def test_declared_categoricals_count_misfits(spark):
    data = _planted(spark, 60).withColumn("created_month", F.lit(12.0)).withColumn("bathrooms", F.lit(1.5))
    rows = {r["column"]: r for r in mdl.declared_categoricals(data).collect()}
    assert len(rows) == 25
    assert rows["created_month"]["out_of_range"] == 60
    assert rows["bathrooms"]["out_of_range"] == 60
    assert rows["neighborhood"]["out_of_range"] == 0
    assert rows["tag_18"]["slot"] == 25 and "tag_19" not in rows


def test_approx_top_tags_on_listings(spark, data_root):
    from rentsignal.plans import listing_queries as lq

    data_dir = f"{data_root}/sf0.01"
    exact = {r["tag"]: r["n"] for r in lq.run_tag_frequency(spark, data_dir).collect()}
    e = 0.001 * sum(exact.values())
    approx = lq.run_approx_top_tags(spark, data_dir).collect()
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    assert all(abs(r["n"] - exact[r["tag"]]) <= e for r in approx)
    twentieth = sorted(exact.values(), reverse=True)[19]
    names = {r["tag"] for r in approx}
    assert all(tag in names for tag, n in exact.items() if n > twentieth + 2 * e)
