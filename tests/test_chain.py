"""The job chain on the smallest tables: fitted laws, reuse of state, resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle_helpers import spark_rows
from rentsignal.plans.workspace import Workspace
from rentsignal.operators import geo
from rentsignal.operators.rows import training_rows
from rentsignal.plans import io_queries as io
from rentsignal.plans import listing_queries as lq
from rentsignal.plans import model_queries as mo
from rentsignal.plans.chain import Chain
from rentsignal.plans.features import featurize, load_state
from rentsignal.sources.tables import read_rentals


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_centres_are_local_optimum(spark, small):
    centres = [(r["longitude"], r["latitude"]) for r in lq.run_fit_neighborhoods(spark, small).orderBy("cluster_id").collect()]
    assert 1 <= len(centres) <= 20 and len(set(centres)) == len(centres)
    box = geo.CITY_BOX
    assert all(box.min_lon < x < box.max_lon and box.min_lat < y < box.max_lat for x, y in centres)
    points = geo.in_box_points(training_rows(read_rentals(spark, small)))
    means = (
        points.select(geo.nearest_centre(centres, F.col("longitude"), F.col("latitude")).alias("cid"), "longitude", "latitude")
        .groupBy("cid")
        .agg(F.avg("longitude").alias("x"), F.avg("latitude").alias("y"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(means) == len(centres)
    for r in means:
        cx, cy = centres[r["cid"]]
        assert abs(r["x"] - cx) <= 1e-6 and abs(r["y"] - cy) <= 1e-6


def test_assignment_rules(spark, small):
    ids = lq.run_assign_neighborhood(spark, small)
    train = training_rows(read_rentals(spark, small))
    joined = ids.join(train, "row_id")
    outside = joined.where(~geo.CITY_BOX.contains(F.col("longitude"), F.col("latitude")))
    assert outside.where("neighborhood <> 20").count() == 0
    assert joined.where(geo.CITY_BOX.contains(F.col("longitude"), F.col("latitude")) & (F.col("neighborhood") >= 20)).count() == 0
    costs = lq.run_cluster_cost(spark, small).agg(F.sum("points")).first()[0]
    assert costs == geo.in_box_points(train).count()


def test_kmeans_roundtrip_assigns_the_same(spark, small):
    rows = spark_rows(io.run_kmeans_roundtrip(spark, small))
    assert rows and all(before == after for _, before, after in rows)


def test_saved_state_reproduces_training_slots(spark, small):
    chain = Chain(spark, small)
    chain.ensure("fit_features")
    state = load_state(spark, chain.out("state"))
    fitted = chain.table("train_features").drop("label")
    applied = featurize(chain.table("train_rows"), state)
    assert spark_rows(fitted) == spark_rows(applied)


def test_chain_resumes_and_never_mixes(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    chain = Chain(spark, tiny)
    first = spark_rows(chain.run_all())
    ids = {stage: chain.ws.run_id(stage) for stage in ("fit_features", "transform_features", "train_and_evaluate", "score_listings")}
    # A second run finds every job complete and reruns nothing.
    assert spark_rows(mo.run_train_then_score(spark, tiny)) == first
    assert {stage: chain.ws.run_id(stage) for stage in ids} == ids
    # Refitting the features makes every later job stale.
    chain.run("fit_features")
    assert not chain.ws.is_current("transform_features", ["fit_features"])
    assert not chain.ws.is_current("train_and_evaluate", ["fit_features"])
    chain.run_all()
    assert chain.ws.run_id("score_listings") != ids["score_listings"]


def test_evaluation_laws(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    cells = mo.run_train_and_evaluate(spark, tiny).collect()
    assert len(cells) == 9
    total = sum(r["n"] for r in cells)
    hits = sum(r["n"] for r in cells if r["label"] == r["prediction"])
    assert cells[0]["accuracy"] == pytest.approx(hits / total)
    per_label = {}
    for r in cells:
        per_label[r["label"]] = per_label.get(r["label"], 0) + r["n"]
    assert cells[0]["accuracy"] > max(per_label.values()) / total
    trees = mo.run_train_forest(spark, tiny).collect()
    assert len(trees) == 500 and all(r["depth"] <= 10 and r["nodes"] % 2 == 1 and r["nodes"] <= 2047 for r in trees)


def _transform_sql(state_dir: str, centres: list[tuple[float, float]]) -> str:
    """DuckDB statement of the fresh feature rows, given the saved state."""
    centre_rows = ", ".join(f"({i}, {x!r}::DOUBLE, {y!r}::DOUBLE)" for i, (x, y) in enumerate(centres))
    norm = lq.NORM_EXPR
    flags = ",\n".join(
        f"CASE WHEN list_contains({norm}, (SELECT tag FROM vocab WHERE rank = {i + 1})) THEN 1.0 ELSE 0.0 END::DOUBLE AS tag_{i:02d}"
        for i in range(20)
    )
    return f"""
WITH {lq.CURRENT_CTE.strip()},
vocab AS (SELECT * FROM read_parquet('{state_dir}/vocabulary/*.parquet')),
managers AS (SELECT * FROM read_parquet('{state_dir}/manager_lookup/*.parquet')),
buildings AS (SELECT * FROM read_parquet('{state_dir}/building_score/*.parquet')),
centres(cid, cx, cy) AS (VALUES {centre_rows}),
valid AS (SELECT * FROM current_rows WHERE description IS NOT NULL AND {lq.CREATED_VALID_EXPR}),
nearest AS (
    SELECT row_id, arg_min(cid, [(longitude - cx) * (longitude - cx) + (latitude - cy) * (latitude - cy), cid::DOUBLE]) AS cid
    FROM valid, centres GROUP BY row_id
)
SELECT v.row_id,
       CASE WHEN {lq.BOX_SQL.replace('longitude', 'v.longitude').replace('latitude', 'v.latitude')} THEN n.cid ELSE 20 END::DOUBLE AS neighborhood,
       coalesce(m.code, -1)::DOUBLE AS manager_code,
       substr(created, 6, 2)::DOUBLE AS created_month,
       substr(created, 9, 2)::DOUBLE AS created_day,
       substr(created, 12, 2)::DOUBLE AS created_hour,
       bathrooms, bedrooms,
       {flags},
       len(features)::DOUBLE AS num_tags, price,
       price / (1.0::DOUBLE
                + CASE WHEN bedrooms > 4 THEN 4.0 WHEN bedrooms < 1 THEN 1.0 ELSE bedrooms END::DOUBLE
                + 0.5::DOUBLE * CASE WHEN bathrooms > 2 THEN 2.0 ELSE bathrooms END::DOUBLE) AS price_per_unit,
       ({lq.DESCRIPTION_TOKENS_EXPR})::DOUBLE AS description_tokens,
       len(photos)::DOUBLE AS num_photos,
       listing_id::DOUBLE AS listing_id,
       coalesce(m.score, (SELECT avg(score) FROM managers)) AS manager_score,
       coalesce(b.score, (SELECT avg(score) FROM buildings)) AS building_score
FROM valid v
LEFT JOIN nearest n USING (row_id)
LEFT JOIN managers m ON m.manager_id = v.manager_id
LEFT JOIN buildings b ON b.building_id = v.building_id"""


def test_fresh_features_match_duckdb_given_saved_state(spark, small):
    from oracle_helpers import duck_rows, duck_views

    chain = Chain(spark, small)
    chain.ensure("transform_features")
    state = load_state(spark, chain.out("state"))
    want = duck_rows(duck_views(small), _transform_sql(chain.out("state"), state.centres))
    got = spark_rows(chain.table("fresh_features"))
    assert len(got) == len(want)
    assert got == want


def test_feature_drift_profiles_every_slot(spark, small):
    drift = mo.run_feature_drift(spark, small).collect()
    assert [r["slot"] for r in drift] == list(range(35))
    chain = Chain(spark, small)
    fresh = chain.table("fresh_features")
    price = next(r for r in drift if r["column"] == "price")
    assert price["fresh_mean"] == pytest.approx(fresh.agg(F.avg("price")).first()[0])
    assert price["fresh_rows"] == fresh.count()


def test_neighborhood_interest_adds_up(spark, small):
    rows = mo.run_neighborhood_interest(spark, small).collect()
    chain = Chain(spark, small)
    feats = chain.table("train_features")
    assert sum(r["listings"] for r in rows) == feats.count()
    for r in rows:
        assert r["low_share"] + r["medium_share"] + r["high_share"] == pytest.approx(1.0)
        assert 0 <= r["neighborhood"] <= 20


def test_prediction_mix_adds_up(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    rows = mo.run_prediction_mix(spark, tiny).collect()
    preds = mo.run_score_listings(spark, tiny).count()
    assert sum(r["scored"] for r in rows) == preds
    assert all(r["pred_0"] + r["pred_1"] + r["pred_2"] == r["scored"] for r in rows)


def test_manager_drift_covers_scored_listings(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    rows = mo.run_manager_drift(spark, tiny).collect()
    assert sum(r["fresh_listings"] for r in rows) == mo.run_score_listings(spark, tiny).count()
    for r in rows:
        assert 0.0 <= r["mean_prediction"] <= 2.0
        if r["training_score"] is None:
            assert r["gap"] is None and r["code"] is None
        else:
            assert r["gap"] == pytest.approx(r["mean_prediction"] - r["training_score"])


def test_new_or_changed_input_gets_its_own_workspace(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(3).write.parquet(f"{folder}/fresh_rentals.parquet")
    before = Workspace.for_data(spark, folder).root
    assert Workspace.for_data(spark, folder).root == before
    assert Workspace.for_data(spark, folder, parameters="other").root != before
    spark.range(2).write.mode("append").parquet(f"{folder}/fresh_rentals.parquet")
    assert Workspace.for_data(spark, folder).root != before


def test_a_stage_that_began_anew_is_not_current(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.complete("fit_features")
    assert ws.is_current("fit_features", [])
    ws.begin("fit_features")
    assert not ws.is_current("fit_features", [])
