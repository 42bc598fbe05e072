"""Keyed merges and streams: any batching gives the batch result, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from fixtures import TRAIN_BODIES, files_frame, fresh_rows
from oracle_helpers import spark_rows
from rentsignal.operators.rows import current_rows
from rentsignal.operators import model as mdl
from rentsignal.plans import history_queries as hq
from rentsignal.plans import io_queries as io
from rentsignal.plans import listing_queries as lq
from rentsignal.plans import merge_queries as mq
from rentsignal.plans import model_queries as mo
from rentsignal.plans.chain import Chain, ChainParams
from rentsignal.plans.features import load_state
from rentsignal.sources.keyed_table import KeyedTable
from rentsignal.sources.tables import read_fresh_rentals
from rentsignal.streaming import jobs as st

T0 = dt.datetime(2025, 5, 1, 9, 0, 0)


def versions(spark):
    # (row_id, manager, building, price, created, received, description): made up for the test
    return fresh_rows(
        spark,
        [
            ("1", "m1", "b1", 1000.0, "2025-04-30 10:00:00", T0, "first"),
            ("1", "m1", "b1", 1100.0, "2025-04-30 10:00:00", T0 + dt.timedelta(days=3), "revised"),
            ("1", "m1", "b1", 1100.0, "2025-04-30 10:00:00", T0 + dt.timedelta(days=3), "revised"),
            ("2", "m2", "0", 2000.0, "2025-04-31 10:00:00", T0, "bad date"),
            ("3", None, "b9", 3000.0, "2025-04-01 10:00:00", T0 + dt.timedelta(days=30), None),
            ("3", "m3", "b9", 2900.0, "2025-04-01 10:00:00", T0 + dt.timedelta(days=1), "older"),
        ],
    )


def test_merge_order_and_batching_do_not_matter(spark, tmp_path):
    rows = versions(spark).collect()
    schema = versions(spark).schema
    want = spark_rows(current_rows(versions(spark)))
    for i, order in enumerate([rows, list(reversed(rows)), rows[3:] + rows[:3]]):
        table = KeyedTable(spark, str(tmp_path / f"t{i}"))
        for part in (order[:2], order[2:4], order[4:]):
            table.merge(spark.createDataFrame(part, schema))
        table.merge(spark.createDataFrame(order[:3], schema))
        assert spark_rows(table.read().select(*schema.names)) == want


def _landing(tmp_path, spark, batches):
    data_dir = tmp_path / "data"
    landing = data_dir / "fresh_rentals.parquet"
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"b{i}"))
        landing.mkdir(parents=True, exist_ok=True)
        for part in (tmp_path / f"b{i}").glob("*.parquet"):
            shutil.copy(part, landing / f"batch-{i}-{part.name}")
    return str(data_dir)


def test_stream_upsert_resumes_without_repeats(spark, tmp_path):
    df = versions(spark)
    rows = df.collect()
    data_dir = _landing(tmp_path, spark, [spark.createDataFrame(rows[:3], df.schema)])
    first = st.run_stream_upsert_fresh_rentals(spark, data_dir)
    assert {r["row_id"] for r in first.collect()} == {"1"}
    _landing(tmp_path, spark, [spark.createDataFrame(rows[:3], df.schema), spark.createDataFrame(rows[3:], df.schema)])
    final = st.run_stream_upsert_fresh_rentals(spark, data_dir)
    assert spark_rows(final) == spark_rows(mq.run_upsert_fresh_rentals(spark, data_dir))
    assert final.count() == 3
    got = {r["row_id"]: r for r in final.collect()}
    assert got["1"]["price"] == 1100.0 and got["3"]["manager_id"] is None


def test_later_deliveries_add_to_earlier_ones(spark, tmp_path):
    df = versions(spark)
    deliver = lambda where: df.where(where).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "data" / "fresh_rentals.parquet"))
    data_dir = str(tmp_path / "data")
    jobs = (mq.run_upsert_fresh_rentals, st.run_stream_upsert_fresh_rentals)
    deliver("row_id = '3' OR description = 'first'")
    assert [{r["row_id"] for r in job(spark, data_dir).collect()} for job in jobs] == [{"1", "3"}] * 2
    deliver("row_id = '2' OR description IN ('revised', 'older')")  # takes the place of the first files
    for job in jobs + jobs:
        assert spark_rows(job(spark, data_dir)) == spark_rows(current_rows(df).select(*mq.CURRENT_COLUMNS))


def test_a_late_version_takes_its_place_in_time(spark, tmp_path):
    rows, data_dir = versions(spark).where("row_id = '1'"), str(tmp_path)
    for part in ("description = 'revised'", "description = 'first'"):  # the older version comes last, alone
        rows.where(part).coalesce(1).write.mode("overwrite").parquet(f"{data_dir}/fresh_rentals.parquet")
        history = hq.run_listing_history(spark, data_dir).orderBy("version").collect()
    later = T0 + dt.timedelta(days=3)
    assert [(r["version"], r["received_at"], r["valid_to"], r["changed"]) for r in history] == [(1, T0, later, []), (2, later, None, ["description", "price"])]


def test_building_turnover_counts_months_in_utc(spark):
    sent = [(str(i % 2), "2025-03-31 23:30:00") for i in range(6)]
    df = spark.createDataFrame(sent, "row_id string, at string").selectExpr("row_id", "timestamp(at || '+00:00') AS received_at", "'b' AS building_id")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [tuple(r) for r in lq.building_turnover(df).collect()] == [("b", "2025-03", 6, 0, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streams_read_a_rewritten_file(spark, tmp_path):
    df, data_dir = versions(spark), tmp_path / "data"
    data_dir.mkdir()
    for i, (rows, want) in enumerate([(df.limit(0), 0), (df.where("row_id = '1'"), 1), (df, 3)]):
        rows.coalesce(1).write.parquet(str(tmp_path / f"v{i}"))
        shutil.copy(next((tmp_path / f"v{i}").glob("*.parquet")), data_dir / "fresh_rentals.parquet")
        assert st.run_stream_upsert_fresh_rentals(spark, str(data_dir)).count() == want
        assert {r["n"] for r in st.run_stream_tag_frequency(spark, str(data_dir)).collect()} == ({want} if want else set())


def test_only_what_arrives_is_scored(spark, data_root, tmp_path):
    data_dir = str(tmp_path)
    shutil.copy(f"{data_root}/sf0.001/rentals.parquet", data_dir)
    fresh = read_fresh_rentals(spark, f"{data_root}/sf0.001")
    parts = [F.crc32(F.col("row_id").cast("binary")) % 10 != 0, F.crc32(F.col("row_id").cast("binary")) % 10 == 0]
    models = set()
    for part in parts:
        fresh.where(part).coalesce(1).write.mode("overwrite").parquet(f"{data_dir}/fresh_rentals.parquet")
        chain = Chain(spark, data_dir, ChainParams(forest=mdl.ForestParams(num_trees=3, max_depth=3)))
        scorer = mq.IncrementalScorer(spark, data_dir, chain=chain)
        scored = mq.score_deliveries(scorer, data_dir)
        chain.ensure("transform_features")
        models.add(chain.ws.run_id("train_and_evaluate"))
    assert len(models) == 1  # new listings train no other forest
    assert chain.table("fresh_features").where(~parts[1]).isEmpty()
    want = mq.score_versions(current_rows(fresh), load_state(spark, chain.out("state")), mdl.load_forest(chain.out("forest")))
    want = spark_rows(want.where("valid").select(*scored.columns))
    assert spark_rows(scored) == want
    sizes = sorted(r["count"] for r in scorer.predictions.versions().groupBy("batch").count().collect())
    assert sizes == sorted(fresh.where(part).select("row_id").distinct().count() for part in parts)
    chain.ws.complete("train_and_evaluate", chain.ws.upstream_ids(["fit_features"]))  # as after another training run
    scorer = mq.IncrementalScorer(spark, data_dir, chain=chain)
    assert spark_rows(scorer.table()) == want


def test_stream_tag_counts_follow_revisions(spark, tmp_path):
    base = versions(spark)
    revised = base.where("row_id = '1' AND description = 'revised'").withColumn("features", F.array(F.lit("Doorman"), F.lit("Doorman")))
    data_dir = _landing(tmp_path, spark, [base.where("description <> 'revised' OR description IS NULL"), revised])
    got = {r["tag"]: r["n"] for r in st.run_stream_tag_frequency(spark, data_dir).collect()}
    assert got == {"doorman": 2, "elevator": 2}


def test_stream_encoders_equal_batch_fit(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert spark_rows(st.run_stream_entity_encoders(spark, data_dir)) == spark_rows(lq.run_fit_entity_encoders(spark, data_dir))


def test_stream_ingest_equals_batch_ingest(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cols = io.run_ingest_column_files(spark, data_dir).columns
    batch = spark_rows(io.run_ingest_column_files(spark, data_dir))
    assert spark_rows(st.run_stream_ingest_column_files(spark, data_dir).select(*cols)) == batch


@pytest.fixture(scope="module")
def scored_small(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return data_dir, spark_rows(mo.run_score_listings(spark, data_dir))


def test_incremental_scoring_equals_batch_scoring(spark, scored_small):
    data_dir, want = scored_small
    assert spark_rows(mq.run_incremental_scoring(spark, data_dir)) == want
    # A rerun finds every batch done and changes nothing.
    assert spark_rows(mq.run_incremental_scoring(spark, data_dir)) == want


def test_stream_scoring_equals_batch_scoring(spark, scored_small):
    data_dir, want = scored_small
    assert spark_rows(st.run_stream_score_fresh(spark, data_dir)) == want


def test_stream_features_equal_batch_features(spark, scored_small):
    data_dir, _ = scored_small
    assert spark_rows(st.run_stream_transform_features(spark, data_dir)) == spark_rows(mo.run_transform_features(spark, data_dir))


def test_current_rows_pick_latest(spark, data_root):
    fresh = read_fresh_rentals(spark, f"{data_root}/sf0.01")
    cur = current_rows(fresh)
    assert cur.count() == fresh.select("row_id").distinct().count()
    latest = fresh.groupBy("row_id").agg(F.max("received_at").alias("received_at"))
    assert cur.join(latest, ["row_id", "received_at"], "left_anti").count() == 0


def test_stream_ingest_updates_rows_when_late_files_land(spark, tmp_path):
    early = {k: v for k, v in TRAIN_BODIES.items() if k not in ("display_address", "price")}
    late = {k: TRAIN_BODIES[k] for k in ("display_address", "price")}
    data_dir = tmp_path / "data"
    landing = data_dir / "rental_files.parquet"
    landing.mkdir(parents=True)

    def land(bodies, name):
        files_frame(spark, [(0, "train", bodies)]).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / name))
        for part in (tmp_path / name).glob("*.parquet"):
            shutil.copy(part, landing / f"{name}-{part.name}")

    land(early, "early")
    assert st.run_stream_ingest_column_files(spark, str(data_dir)).count() == 0  # price has not landed yet
    land(late, "late")
    rows = {r["row_id"]: r for r in st.run_stream_ingest_column_files(spark, str(data_dir)).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"]["display_address"] == "Elm Street" and rows["2"]["price"] == 3000.0
    batch = spark_rows(io.run_ingest_column_files(spark, str(data_dir)))
    cols = io.run_ingest_column_files(spark, str(data_dir)).columns
    assert spark_rows(st.run_stream_ingest_column_files(spark, str(data_dir)).select(*cols)) == batch


def test_stream_ingest_leaves_out_ids_of_two_drops(spark, tmp_path):
    data_dir = str(tmp_path)
    files = files_frame(spark, [(0, "train", TRAIN_BODIES), (1, "train", {"price": TRAIN_BODIES["price"]}), (2, "train", {"price": "{"})])
    files.write.parquet(f"{data_dir}/rental_files.parquet")
    assert st.run_stream_ingest_column_files(spark, data_dir).count() == io.run_ingest_column_files(spark, data_dir).count() == 0


def test_compaction_keeps_current_rows(spark, tmp_path):
    df = versions(spark)
    rows = df.collect()
    table = KeyedTable(spark, str(tmp_path / "log"))
    for i, part in enumerate((rows[:2], rows[2:4], rows[4:])):
        table.merge(spark.createDataFrame(part, df.schema), f"{i:03d}")
    before = spark_rows(table.read().select(*df.columns))
    log, table = table, table.compact(str(tmp_path / "folded"))
    assert spark_rows(log.read().select(*df.columns)) == before
    assert table.versions().select("batch").distinct().count() == 1
    assert spark_rows(table.read().select(*df.columns)) == before
    table.merge(spark.createDataFrame(rows[:1], df.schema), "100")
    assert spark_rows(table.read().select(*df.columns)) == before
