"""Chains and models that work from saved or given files alone."""

from __future__ import annotations

import json
import math
import os
import subprocess
import sys
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rentsignal.operators import model as mdl
from rentsignal.operators import sampling
from rentsignal.operators.importance import shuffle_slots, slot_importance
from rentsignal.operators.rows import current_rows
from rentsignal.plans.chain import Chain, ChainParams
from rentsignal.plans.features import featurize, load_state
from rentsignal.plans.model_queries import compare_schemes
from rentsignal.plans.pipeline import interest_model
from rentsignal.sources.artifacts import import_text_vocabulary, write_text_vocabulary
from rentsignal.sources.tables import read_fresh_rentals

SMALL = ChainParams(forest=mdl.ForestParams(num_trees=6, max_depth=5))

SCORE_ALONE = """
import sys
from rentsignal.plans.pipeline import score_with_model
from rentsignal.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2, conf={"spark.driver.memory": "1g"})
score_with_model(spark, sys.argv[1], spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


@pytest.fixture(scope="module")
def chain(spark, data_root):
    chain = Chain(spark, f"{data_root}/sf0.001", SMALL)
    chain.run("train_and_evaluate")
    chain.ensure("score_listings")
    return chain


def as_set(df):
    return sorted(map(tuple, df.collect()))


def test_a_fresh_process_scores_with_the_saved_model_alone(spark, chain, data_root, tmp_path):
    model = interest_model(load_state(spark, chain.out("state")), chain.forest)
    model.write().overwrite().save(f"{tmp_path}/model")
    current_rows(read_fresh_rentals(spark, f"{data_root}/sf0.001")).write.parquet(f"{tmp_path}/listings")
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k not in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")} | {"PYTHONPATH": folder}
    subprocess.run([sys.executable, "-c", SCORE_ALONE, f"{tmp_path}/model", f"{tmp_path}/listings", f"{tmp_path}/scored"], check=True, env=env, timeout=300)
    scored = spark.read.parquet(f"{tmp_path}/scored")
    assert as_set(scored.select("row_id", "prediction")) == as_set(chain.table("predictions").select("row_id", "prediction"))
    assert as_set(scored.select("row_id", *mdl.SLOT_COLUMNS)) == as_set(chain.table("fresh_features").select("row_id", *mdl.SLOT_COLUMNS))


def write_columns(df, folder, split, names, files):
    rows = df.select("row_id", *names).collect()
    for name in names:
        os.makedirs(f"{folder}/{split}/{split}_{name}")
        for i in range(files):
            with open(f"{folder}/{split}/{split}_{name}/part-{i}", "w", encoding="utf-8") as file:
                json.dump({r["row_id"]: r[name] for r in rows[i::files]}, file)


def test_shuffled_slots_keep_their_values(spark, chain):
    rows = chain.table("train_features")
    shuffled = shuffle_slots(rows).collect()
    for i, name in enumerate(mdl.SLOT_COLUMNS):
        assert sorted(r["shuffled"][i] for r in shuffled) == sorted(r[name] for r in shuffled)
    price = mdl.SLOT_COLUMNS.index("price")
    assert sum(r["shuffled"][price] == r["price"] for r in shuffled) < len(shuffled) / 5


def test_a_constant_slot_matters_nothing(spark, chain):
    rows = chain.table("train_features").withColumn("price", F.lit(1.0))
    found = {r["feature"]: r for r in slot_importance(chain.forest, rows).collect()}
    assert len(found) == 35 and found["price"]["accuracy_drop"] == 0
    assert max(r["accuracy_drop"] for r in found.values()) > 0.02
    assert found == {r["feature"]: r for r in slot_importance(chain.forest, rows.repartition(7)).collect()}


def test_vocabulary_lines_keep_their_order_over_files(spark, chain, tmp_path):
    parts = {"part-00001": "b\n b\u00a0\n\n", "part-00000": "É*\r\na\na\n", "part-00002": "", "part-00010": "last"}
    for name, text in parts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    tags = ["É*", "a", "a", "b", " b\u00a0", "", "last"]
    assert as_set(import_text_vocabulary(spark, str(tmp_path))) == [(i, t) for i, t in enumerate(tags, 1)]

    # Feature jobs work with an imported vocabulary.
    state = load_state(spark, chain.out("state"))
    write_text_vocabulary(state.vocabulary, f"{tmp_path}/text")
    imported = replace(state, vocabulary=import_text_vocabulary(spark, f"{tmp_path}/text"))
    listings = chain.table("train_rows")
    assert as_set(featurize(listings, imported)) == as_set(featurize(listings, state))


def test_schemes_are_judged_on_the_same_rows(spark, chain, tmp_path):
    rows = chain.table("train_features")
    train, holdout = rows.where("hash(row_id) % 3 != 0"), rows.where("hash(row_id) % 3 = 0")
    cells = compare_schemes(train, holdout, SMALL.forest, str(tmp_path)).collect()
    assert len(cells) == 27
    labels = {r["label"]: r["count"] for r in holdout.groupBy("label").count().collect()}
    for scheme in ("none", "oversample", "undersample"):
        own = [r for r in cells if r["scheme"] == scheme]
        assert {k: sum(r["n"] for r in own if r["label"] == k) for k in labels} == labels
        scored = spark.read.parquet(f"{tmp_path}/{scheme}").collect()
        chance = [max((r["low"], r["medium"], r["high"])[int(r["label"])], 1e-15) for r in scored]
        assert own[0]["log_loss"] == pytest.approx(-sum(map(math.log, chance)) / len(chance))
        assert own[0]["accuracy"] == pytest.approx(sum(r["label"] == r["prediction"] for r in scored) / len(scored))


def test_a_trained_scheme_is_not_trained_again(spark, chain, tmp_path, monkeypatch):
    rows = chain.table("train_features")
    train, holdout = rows.where("hash(row_id) % 3 != 0"), rows.where("hash(row_id) % 3 = 0")
    want = as_set(compare_schemes(train, holdout, SMALL.forest, f"{tmp_path}/all"))
    forest = mdl.train_forest(sampling.rebalance(train), SMALL.forest)
    trained, fit = [], mdl.train_forest
    monkeypatch.setattr(mdl, "train_forest", lambda *given: trained.append(1) or fit(*given))
    assert as_set(compare_schemes(train, holdout, SMALL.forest, f"{tmp_path}/two", {"oversample": forest})) == want
    assert len(trained) == 2
