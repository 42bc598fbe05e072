"""Every job with an exact answer equals its DuckDB statement at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from rentsignal.plans import history_queries as hq
from rentsignal.plans import listing_queries as lq
from rentsignal.plans import past_queries as pq

from oracle_helpers import duck_rows, duck_views, spark_rows

CASES = {
    "tag_frequency": (lq.run_tag_frequency, lq.TAG_FREQUENCY_SQL),
    "top_tags": (lq.run_top_tags, lq.TOP_TAGS_SQL),
    "class_counts": (lq.run_class_counts, lq.CLASS_COUNTS_SQL),
    "building_score": (lq.run_building_score, lq.BUILDING_SCORE_SQL),
    "manager_score": (lq.run_manager_score, lq.MANAGER_SCORE_SQL),
    "manager_code": (lq.run_manager_code, lq.MANAGER_CODE_SQL),
    "fallback_mean": (lq.run_fallback_mean, lq.FALLBACK_MEAN_SQL),
    "lookup_score": (lq.run_lookup_score, lq.LOOKUP_SCORE_SQL),
    "lookup_code": (lq.run_lookup_code, lq.LOOKUP_CODE_SQL),
    "fit_entity_encoders": (lq.run_fit_entity_encoders, lq.FIT_ENTITY_ENCODERS_SQL),
    "fresh_manager_encoding": (lq.run_fresh_manager_encoding, lq.FRESH_MANAGER_ENCODING_SQL),
    "unseen_entity_counts": (lq.run_unseen_entity_counts, lq.UNSEEN_ENTITY_COUNTS_SQL),
    "validate_listings": (lq.run_validate_listings, lq.VALIDATE_LISTINGS_SQL),
    "encode_label": (lq.run_encode_label, lq.ENCODE_LABEL_SQL),
    "filter_bounding_box": (lq.run_filter_bounding_box, lq.FILTER_BOUNDING_BOX_SQL),
    "filter_by_class": (lq.run_filter_by_class, lq.FILTER_BY_CLASS_SQL),
    "attach_label": (lq.run_attach_label, lq.ATTACH_LABEL_SQL),
    "normalize_tags": (lq.run_normalize_tags, lq.NORMALIZE_TAGS_SQL),
    "multi_hot_tags": (lq.run_multi_hot_tags, lq.MULTI_HOT_TAGS_SQL),
    "list_sizes": (lq.run_list_sizes, lq.LIST_SIZES_SQL),
    "clamp_rooms": (lq.run_clamp_rooms, lq.CLAMP_ROOMS_SQL),
    "price_per_unit": (lq.run_price_per_unit, lq.PRICE_PER_UNIT_SQL),
    "description_tokens": (lq.run_description_tokens, lq.DESCRIPTION_TOKENS_SQL),
    "created_parts": (lq.run_created_parts, lq.CREATED_PARTS_SQL),
    "row_features": (lq.run_row_features, lq.ROW_FEATURES_SQL),
    "downsample_class": (lq.run_downsample_class, lq.DOWNSAMPLE_CLASS_SQL),
    "rebalance_classes": (lq.run_rebalance_classes, lq.REBALANCE_CLASSES_SQL),
    "split_train_holdout": (lq.run_split_train_holdout, lq.SPLIT_TRAIN_HOLDOUT_SQL),
    "undersample_rebalance": (lq.run_undersample_rebalance, lq.UNDERSAMPLE_REBALANCE_SQL),
    "two_class_labels": (lq.run_two_class_labels, lq.TWO_CLASS_LABELS_SQL),
    "description_tfidf": (lq.run_description_tfidf, lq.DESCRIPTION_TFIDF_SQL),
    "building_turnover": (lq.run_building_turnover, lq.BUILDING_TURNOVER_SQL),
    "point_in_time_encoding": (pq.run_point_in_time_encoding, pq.POINT_IN_TIME_SQL),
    "listing_history": (hq.run_listing_history, hq.LISTING_HISTORY_SQL),
    "manager_leaderboard": (lq.run_manager_leaderboard, lq.MANAGER_LEADERBOARD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    run, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(run(spark, data_dir))
    want = duck_rows(duck_views(data_dir), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["class_counts", "fit_entity_encoders", "split_train_holdout", "tag_frequency", "lookup_score"])
def test_partitioning_changes_nothing(spark, data_root, name):
    run, _ = CASES[name]
    data_dir = f"{data_root}/sf0.01"
    before = spark_rows(run(spark, data_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(run(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
