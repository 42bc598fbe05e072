"""Feature semantics on hand-built listings: every value worked out by hand."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import six_listings
from rentsignal.functions import columns as C
from rentsignal.operators import encoders as enc
from rentsignal.operators import geo, sampling, tags
from rentsignal.operators.rows import among_repeats, current_rows, training_rows
from rentsignal.plans.features import FeatureParams, featurize, fit_state, load_state, save_state

SIX_PARAMS = FeatureParams(vocabulary_size=3, k=2)


@pytest.fixture(scope="module")
def six(spark):
    return six_listings(spark).cache()


@pytest.fixture(scope="module")
def six_state(six):
    return fit_state(six, SIX_PARAMS)


def test_vocabulary_orders_ties_by_tag(six):
    freq = {r["tag"]: r["n"] for r in tags.tag_frequency(six).collect()}
    assert freq == {"elevator": 3, "prewar": 3, "doorman": 2, "pre war": 1}
    vocab = tags.top_tags(tags.tag_frequency(six), 3).collect()
    assert [(r["rank"], r["tag"], r["n"]) for r in vocab] == [(1, "elevator", 3), (2, "prewar", 3), (3, "doorman", 2)]


def test_six_listing_features(spark, six, six_state):
    rows = {r["row_id"]: r for r in featurize(six, six_state, with_label=True).collect()}
    expected = {
        # row: label, ppu, tokens, num_tags, flags, manager_score, building_score, code, (m, d, h)
        "1": (0, 1000, 2, 2, (1, 1, 0), 1.0, 0.5, 10, (6, 24, 7)),
        "2": (1, 800, 1, 3, (0, 1, 1), 1.0, 0.5, 10, (4, 1, 0)),
        "3": (2, 1500, 3, 2, (1, 0, 0), 1.0, 2.0, 10, (12, 31, 23)),
        "4": (2, 900, 0, 0, (0, 0, 0), 2.0, 2.0, 11, (3, 13, 2)),
        "5": (0, 1000, 2, 1, (0, 0, 1), 0.0, 0.0, 0, (5, 15, 12)),
        "6": (0, 1000, 4, 1, (1, 0, 0), 0.0, 0.0, 0, (2, 29, 18)),
    }
    for row_id, (label, ppu, tokens, ntags, flags, mscore, bscore, code, parts) in expected.items():
        r = rows[row_id]
        assert r["label"] == label
        assert r["price_per_unit"] == pytest.approx(ppu)
        assert r["description_tokens"] == tokens
        assert r["num_tags"] == ntags
        assert (r["tag_00"], r["tag_01"], r["tag_02"]) == flags
        assert all(r[f"tag_{i:02d}"] == 0.0 for i in range(3, 20))
        assert r["manager_score"] == pytest.approx(mscore)
        assert r["building_score"] == pytest.approx(bscore)
        assert r["manager_code"] == code
        assert (r["created_month"], r["created_day"], r["created_hour"]) == parts
    assert rows["1"]["num_photos"] == 2 and rows["2"]["num_photos"] == 0
    assert rows["1"]["listing_id"] == 6800001
    # Rows 1, 2 share a centre, rows 3, 4 the other; 5 sits on the edge and 6 at (0, 0).
    assert rows["1"]["neighborhood"] == rows["2"]["neighborhood"]
    assert rows["3"]["neighborhood"] == rows["4"]["neighborhood"]
    assert {rows["1"]["neighborhood"], rows["3"]["neighborhood"]} == {0.0, 1.0}
    assert rows["5"]["neighborhood"] == 2.0 and rows["6"]["neighborhood"] == 2.0


def test_centres_and_cost(spark, six, six_state):
    centres = sorted(six_state.centres)
    assert centres[0] == pytest.approx((-73.985, 40.735))
    assert centres[1] == pytest.approx((-73.805, 40.895))
    cost = geo.cluster_cost(geo.in_box_points(six), six_state.centres).agg(F.sum("cost"), F.sum("points")).first()
    assert cost[0] == pytest.approx(0.0002)
    assert cost[1] == 4


def test_unseen_fallbacks_are_means_of_means(six_state):
    assert six_state.fallbacks["manager"] == pytest.approx(1.0)
    assert six_state.fallbacks["building"] == pytest.approx(0.625)


def test_saved_state_reproduces_training_features(spark, six, six_state, tmp_path):
    save_state(six_state, str(tmp_path / "state"))
    loaded = load_state(spark, str(tmp_path / "state"), SIX_PARAMS)
    fitted = sorted(tuple(r) for r in featurize(six, six_state).collect())
    applied = sorted(tuple(r) for r in featurize(six, loaded).collect())
    assert fitted == applied


def test_unseen_ids_get_fallbacks(spark, six, six_state):
    fresh = six.where("row_id = '1'").withColumn("manager_id", F.lit("nobody")).withColumn("building_id", F.lit(None).cast("string"))
    r = featurize(fresh, six_state).first()
    assert r["manager_code"] == -1.0
    assert r["manager_score"] == pytest.approx(1.0)
    assert r["building_score"] == pytest.approx(0.625)


def test_rebalancing_six(spark, six):
    labelled = six.withColumn("label", C.encode_label())
    counts = {r["label"]: r["count"] for r in sampling.rebalance(labelled).groupBy("label").count().collect()}
    assert counts[2.0] == 12 and counts[1.0] == 2 and counts.get(0.0, 0) <= 3


# -- manager codes -------------------------------------------------------------

CODES = [
    (3, 0, 0, 0), (2, 1, 0, 1), (3, 1, 1, 2), (2, 0, 1, 3), (1, 1, 0, 4), (1, 3, 1, 5), (0, 2, 0, 6),
    (0, 2, 1, 7), (1, 0, 1, 8), (0, 1, 1, 9), (1, 1, 3, 10), (2, 2, 1, 10), (0, 0, 1, 11),
]


def test_manager_codes(spark):
    rows = []
    for i, (n0, n1, n2, _) in enumerate(CODES):
        rows += [(f"m{i}", 0.0)] * n0 + [(f"m{i}", 1.0)] * n1 + [(f"m{i}", 2.0)] * n2
    labelled = spark.createDataFrame(rows, "manager_id string, label double")
    got = {r["manager_id"]: r["code"] for r in enc.code_table(labelled).collect()}
    assert got == {f"m{i}": code for i, (*_, code) in enumerate(CODES)}


# -- labels, tokens, dates ------------------------------------------------------


def test_labels(spark):
    df = spark.createDataFrame([("low",), ("high",), ("medium",), ("LOW",), ("",), (None,), (" low",), ("med",)], "interest_level string")
    assert [r[0] for r in df.select(C.encode_label()).collect()] == [0.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


TOKEN_CASES = {"": 1, " ": 0, "a b.": 2, " a b": 3, "...a": 2, "a_b": 2, "café—bar": 1, "a b": 1, "x\ty\n": 2}

PUNCT = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
JAVA_DELIMS = re.compile(f"[{PUNCT} \t\n\x0b\f\r]+")


def java_split_count(text: str) -> int:
    """Number of pieces Java's String.split returns for the delimiter pattern."""
    if JAVA_DELIMS.search(text) is None:
        return 1
    parts = JAVA_DELIMS.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def test_description_token_cases(spark):
    df = spark.createDataFrame([(k,) for k in TOKEN_CASES] + [(None,)], "description string")
    got = [r[0] for r in df.select(C.description_tokens()).collect()]
    assert got == list(TOKEN_CASES.values()) + [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab é—.,! \t_-<>/' ")), max_size=12), min_size=1, max_size=20))
def test_description_tokens_match_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    got = [r[0] for r in df.select(C.description_tokens()).collect()]
    assert got == [java_split_count(t) for t in texts]


CREATED = {
    "2025-03-09 02:30:00": (3.0, 9.0, 2.0),  # inside a spring-forward gap: still valid
    "2024-02-29 10:00:00": (2.0, 29.0, 10.0),
    "2025-12-31 23:59:59": (12.0, 31.0, 23.0),
    "2025-02-29 10:00:00": None,
    "2025-04-31 10:00:00": None,
    "2025-01-32 10:00:00": None,
    "2025-01-01 24:00:00": None,
    "2025-01-01 10:60:00": None,
    "2025-01-01T10:00:00": None,
    "2025-1-01 10:00:00": None,
    "2025-01-01 10:00:00 ": None,
    "2025-13-01 10:00:00": None,
    "2025-00-10 10:00:00": None,
}


def test_created_parts(spark):
    df = spark.createDataFrame([(k,) for k in CREATED] + [(None,)], "created string")
    got = df.select(
        C.created_part("created", "month"), C.created_part("created", "day"), C.created_part("created", "hour"), C.created_valid()
    ).collect()
    for (text, want), row in zip(list(CREATED.items()) + [(None, None)], got):
        if want is None:
            assert row[3] is False and row[0] is None, text
        else:
            assert row[3] is True and tuple(row[:3]) == want, text


def test_normalize_keeps_spaces_and_other_dashes(spark):
    df = spark.createDataFrame([(["Pre-War", "PREWAR", "Pre War", "Elevator ", "**Doorman**", "Wi—Fi", "ÉLAN"],)], "features array<string>")
    assert df.select(C.normalized_tags()).first()[0] == ["prewar", "prewar", "pre war", "elevator ", "**doorman**", "wi—fi", "élan"]


def test_clamps_keep_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, 10.0), (2.0, 1.5), (None, None)], "bedrooms double, bathrooms double")
    got = [tuple(r) for r in df.select(C.clamp_bedrooms(), C.clamp_bathrooms()).collect()]
    assert got == [(1.0, 0.0), (4.0, 2.0), (2.0, 1.5), (None, None)]


def test_training_rows_drop_repeats(spark, six):
    doubled = six.unionByName(six)
    assert training_rows(doubled).count() == 6


def test_only_repeats_are_compared(spark):
    rows = [("a", 1), ("b", 1), ("b", 3), ("b", 2), ("c", 5), (None, 1), (None, 2), ("d", 9)]
    df = spark.createDataFrame(rows, "row_id string, received_at int")
    seen = []

    def choose(some):
        seen.append(sorted(r["received_at"] for r in some.collect()))
        return current_rows(some)

    want = sorted(map(str, current_rows(df).collect()))
    assert sorted(map(str, among_repeats(df, choose).collect())) == want
    assert sorted(map(str, among_repeats(df, choose, max_keys=1).collect())) == want
    assert seen == [[1, 1, 2, 2, 3], [1, 1, 1, 2, 2, 3, 5, 9]]


def test_pipeline_stage_matches_featurize(spark, six, tmp_path):
    from pyspark.ml import Pipeline

    from rentsignal.plans.pipeline import ListingFeatures, ListingFeaturesModel, slot_assembler

    fitted = Pipeline(stages=[ListingFeatures(SIX_PARAMS, with_label=True), slot_assembler()]).fit(six)
    out = fitted.transform(six)
    assert out.count() == 6 and "slots" in out.columns
    stage = fitted.stages[0]
    stage.save(str(tmp_path / "features"))
    again = ListingFeaturesModel.load(str(tmp_path / "features"))
    assert sorted(tuple(r) for r in again.transform(six).collect()) == sorted(tuple(r) for r in stage.transform(six).collect())
