"""Physical plans: no Python in the hot path, pruned scans, map-side thinning."""

from __future__ import annotations

import contextlib
import io

import pytest

from rentsignal.plans import listing_queries as lq
from rentsignal.plans import model_queries as mo
from rentsignal.plans.chain import Chain
from rentsignal.plans.features import featurize, load_state
from rentsignal.operators.rows import current_rows
from rentsignal.sources.tables import read_fresh_rentals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_feature_rows_stay_in_the_jvm(spark, data_dir):
    chain = Chain(spark, data_dir)
    chain.ensure("fit_features")
    state = load_state(spark, chain.out("state"))
    plan = plan_of(featurize(current_rows(read_fresh_rentals(spark, data_dir)), state))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WindowGroupLimit" in plan  # superseded versions are dropped before the shuffle
    assert "BroadcastHashJoin" in plan  # the small lookups were size-checked and broadcast


@pytest.mark.parametrize(
    "job",
    [lq.run_class_counts, lq.run_fresh_manager_encoding, lq.run_description_tfidf, lq.run_tag_frequency, lq.run_lookup_score],
)
def test_jobs_have_no_python_nodes(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_terms_are_counted_where_their_description_lies(spark):
    texts = [("a", "b a b, B <b>a</b>"), ("b", "..."), ("c", ""), ("d", None), ("e", "a")]
    weights = lq.description_tfidf(spark.createDataFrame(texts, "row_id string, description string"))
    assert "hashpartitioning(row_id" not in plan_of(weights)
    got = {(r["row_id"], r["term"]): (r["tf"], r["df"]) for r in weights.collect()}
    assert got == {("a", "b"): (4, 1), ("a", "a"): (2, 2), ("a", "B"): (1, 1), ("e", "a"): (1, 2)}


def test_counts_read_only_the_columns_they_need(spark, data_dir):
    plan = plan_of(lq.run_class_counts(spark, data_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "photos" not in s for s in schemas)
    assert "partial_count" in plan  # counts are combined map-side


def test_positions_need_no_single_task_window(spark, data_dir):
    plan = plan_of(mo.run_sort_by_label(spark, data_dir))
    assert "Window" not in plan


def test_large_lookups_are_not_broadcast(spark):
    from rentsignal.operators.lookups import attach_lookup

    facts = spark.range(50).selectExpr("cast(id % 7 as string) as k")
    lookup = spark.range(20).selectExpr("cast(id as string) as k", "cast(id as double) as v")
    small = attach_lookup(facts, lookup, "k", "k", {"v": ("v", -1.0)}, max_broadcast_rows=100)
    large = attach_lookup(facts, lookup, "k", "k", {"v": ("v", -1.0)}, max_broadcast_rows=5)
    assert "BroadcastHashJoin" in plan_of(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_of(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.collect())
