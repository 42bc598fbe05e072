"""Jobs over the listing tables that need no trained model.

Each ``run_*`` function takes a session and a data folder holding
``rentals.parquet`` and ``fresh_rentals.parquet`` and returns a DataFrame.
SQL constants beside them state the same results for DuckDB over views
named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentsignal.functions import columns as C
from rentsignal.operators import encoders as enc
from rentsignal.operators import geo, sampling, tags
from rentsignal.operators.lookups import attach_lookup, flag_seen
from rentsignal.operators.rows import among_repeats, current_rows, training_rows
from rentsignal.operators.validation import problems
from rentsignal.plans.chain import Chain
from rentsignal.plans.workspace import Workspace
from rentsignal.sources.artifacts import load_table, save_table
from rentsignal.sources.tables import read_fresh_rentals, read_rentals


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_rentals(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_fresh_rentals(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir).withColumn("label", C.encode_label("interest_level"))


# DuckDB: one training row per row_id, with its label.
TRAIN_CTE = """
train AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY row_id) = 1
),
labelled AS (
    SELECT *, CASE WHEN interest_level = 'low' THEN 0.0::DOUBLE
                   WHEN interest_level = 'high' THEN 2.0::DOUBLE
                   ELSE 1.0::DOUBLE END AS label
    FROM train
)"""

CURRENT_CTE = """
current_rows AS (
    SELECT * FROM fresh_rentals
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1
)"""

# -- labels and simple columns -------------------------------------------------


def run_encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded interest label of every training listing."""
    return _labelled(spark, data_dir).select("row_id", "label")


ENCODE_LABEL_SQL = f"WITH {TRAIN_CTE} SELECT row_id, label FROM labelled"


def run_two_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low against the rest: high interest merged into medium."""
    return _labelled(spark, data_dir).select("row_id", sampling.two_class(F.col("label")).alias("label"))


TWO_CLASS_LABELS_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id, CASE WHEN label = 2.0 THEN 1.0::DOUBLE ELSE label END AS label FROM labelled"""


def run_filter_by_class(spark: SparkSession, data_dir: str, label: float = 2.0) -> DataFrame:
    """Training rows of one class (high by default)."""
    return sampling.filter_by_class(_labelled(spark, data_dir), label).select("row_id", "label")


FILTER_BY_CLASS_SQL = f"WITH {TRAIN_CTE} SELECT row_id, label FROM labelled WHERE label = 2.0"


def run_attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and label of every training listing: the encoders' input."""
    return enc.attach_label(_train(spark, data_dir))


ATTACH_LABEL_SQL = f"WITH {TRAIN_CTE} SELECT row_id, building_id, manager_id, label FROM labelled"


def run_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and photo counts of every training listing."""
    return _train(spark, data_dir).select(
        "row_id",
        C.list_size("features").cast("int").alias("num_tags"),
        C.list_size("photos").cast("int").alias("num_photos"),
    )


LIST_SIZES_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id, len(features)::INT AS num_tags, len(photos)::INT AS num_photos FROM train"""


def run_clamp_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped bedrooms and bathrooms used by the price ratio."""
    return _train(spark, data_dir).select(
        "row_id", C.clamp_bedrooms("bedrooms").alias("nbed"), C.clamp_bathrooms("bathrooms").alias("nbath")
    )


CLAMP_ROOMS_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id,
       CASE WHEN bedrooms > 4 THEN 4.0 WHEN bedrooms < 1 THEN 1.0 ELSE bedrooms END::DOUBLE AS nbed,
       CASE WHEN bathrooms > 2 THEN 2.0 ELSE bathrooms END::DOUBLE AS nbath
FROM train"""


def run_price_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent per room-weighted unit of every training listing."""
    return _train(spark, data_dir).select("row_id", C.price_per_unit().alias("price_per_unit"))


PRICE_PER_UNIT_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id,
       price / (1.0::DOUBLE
                + CASE WHEN bedrooms > 4 THEN 4.0 WHEN bedrooms < 1 THEN 1.0 ELSE bedrooms END::DOUBLE
                + 0.5::DOUBLE * CASE WHEN bathrooms > 2 THEN 2.0 ELSE bathrooms END::DOUBLE) AS price_per_unit
FROM train"""


def run_description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece count of every training description (Java split semantics)."""
    return _train(spark, data_dir).select("row_id", C.description_tokens("description").alias("description_tokens"))


# DuckDB: [[:punct:]] and [[:space:]] are ASCII punctuation and white space.
DESCRIPTION_TOKENS_EXPR = """CASE
    WHEN description IS NULL THEN NULL
    WHEN description = '' THEN 1
    WHEN len(regexp_extract_all(description, '[^[:punct:][:space:]]+')) = 0 THEN 0
    ELSE len(regexp_extract_all(description, '[^[:punct:][:space:]]+'))
         + CASE WHEN regexp_matches(description, '^[[:punct:][:space:]]') THEN 1 ELSE 0 END
END::INT"""

DESCRIPTION_TOKENS_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id, {DESCRIPTION_TOKENS_EXPR} AS description_tokens FROM train"""


def run_created_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and hour of creation, with a validity flag."""
    return _train(spark, data_dir).select(
        "row_id",
        C.created_part("created", "month").alias("created_month"),
        C.created_part("created", "day").alias("created_day"),
        C.created_part("created", "hour").alias("created_hour"),
        C.created_valid("created").alias("valid"),
    )


CREATED_VALID_EXPR = """(CASE
    WHEN NOT coalesce(regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false) THEN false
    WHEN substr(created, 6, 2)::INT NOT BETWEEN 1 AND 12 THEN false
    ELSE substr(created, 9, 2)::INT BETWEEN 1
             AND day(last_day(make_date(substr(created, 1, 4)::INT, substr(created, 6, 2)::INT, 1)))
         AND substr(created, 12, 2)::INT <= 23
         AND substr(created, 15, 2)::INT <= 59
         AND substr(created, 18, 2)::INT <= 59
END)"""

CREATED_PARTS_SQL = f"""WITH {TRAIN_CTE},
checked AS (SELECT row_id, created, {CREATED_VALID_EXPR} AS valid FROM train)
SELECT row_id,
       CASE WHEN valid THEN substr(created, 6, 2)::DOUBLE END AS created_month,
       CASE WHEN valid THEN substr(created, 9, 2)::DOUBLE END AS created_day,
       CASE WHEN valid THEN substr(created, 12, 2)::DOUBLE END AS created_hour,
       valid
FROM checked"""


def run_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot that needs no fitted state, for the valid training listings."""
    train = _train(spark, data_dir).where(C.row_is_valid())
    return train.select(
        "row_id",
        C.encode_label("interest_level").alias("label"),
        C.created_part("created", "month").alias("created_month"),
        C.created_part("created", "day").alias("created_day"),
        C.created_part("created", "hour").alias("created_hour"),
        F.col("bathrooms"),
        F.col("bedrooms"),
        F.col("price"),
        F.col("listing_id").cast("double").alias("listing_id"),
        C.list_size("features").cast("double").alias("num_tags"),
        C.list_size("photos").cast("double").alias("num_photos"),
        C.price_per_unit().alias("price_per_unit"),
        C.description_tokens().cast("double").alias("description_tokens"),
    )


ROW_FEATURES_SQL = f"""WITH {TRAIN_CTE},
valid AS (SELECT * FROM labelled WHERE description IS NOT NULL AND {CREATED_VALID_EXPR})
SELECT row_id, label,
       substr(created, 6, 2)::DOUBLE AS created_month,
       substr(created, 9, 2)::DOUBLE AS created_day,
       substr(created, 12, 2)::DOUBLE AS created_hour,
       bathrooms, bedrooms, price, listing_id::DOUBLE AS listing_id,
       len(features)::DOUBLE AS num_tags, len(photos)::DOUBLE AS num_photos,
       price / (1.0::DOUBLE
                + CASE WHEN bedrooms > 4 THEN 4.0 WHEN bedrooms < 1 THEN 1.0 ELSE bedrooms END::DOUBLE
                + 0.5::DOUBLE * CASE WHEN bathrooms > 2 THEN 2.0 ELSE bathrooms END::DOUBLE) AS price_per_unit,
       ({DESCRIPTION_TOKENS_EXPR})::DOUBLE AS description_tokens
FROM valid"""


def run_validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows feature jobs leave out, and unrecognised labels, with reasons; written as a table."""
    found = problems(_train(spark, data_dir), "rentals", check_label=True).unionByName(
        problems(_current(spark, data_dir), "fresh_rentals", check_label=False)
    )
    ws = Workspace.for_data(spark, data_dir)
    save_table(found, ws.path("quarantine"))
    return load_table(spark, ws.path("quarantine"))


VALIDATE_LISTINGS_SQL = f"""WITH {TRAIN_CTE}, {CURRENT_CTE},
checked AS (
    SELECT 'rentals' AS source, row_id, description, {CREATED_VALID_EXPR} AS valid,
           coalesce(interest_level IN ('low', 'medium', 'high'), false) AS recognized
    FROM train
    UNION ALL
    SELECT 'fresh_rentals', row_id, description, {CREATED_VALID_EXPR}, true FROM current_rows
)
SELECT source, row_id, 'description_null' AS reason FROM checked WHERE description IS NULL
UNION ALL SELECT source, row_id, 'created_invalid' FROM checked WHERE NOT valid
UNION ALL SELECT source, row_id, 'label_unrecognized' FROM checked WHERE NOT recognized"""


# -- tags ------------------------------------------------------------------------

NORM_EXPR = "list_transform(features, lambda t: replace(lower(t), '-', ''))"


def run_normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag entry of the training listings with its normalised form."""
    return tags.tag_entries(_train(spark, data_dir))


NORMALIZE_TAGS_SQL = f"""WITH {TRAIN_CTE},
entries AS (SELECT row_id, unnest(range(len(features))) AS position, features FROM train)
SELECT row_id, position::INT AS position, features[position + 1] AS tag,
       replace(lower(features[position + 1]), '-', '') AS norm
FROM entries"""


def run_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each normalised tag over the training listings; written as a table."""
    ws = Workspace.for_data(spark, data_dir)
    save_table(tags.tag_frequency(_train(spark, data_dir)), ws.path("tag_counts"))
    return load_table(spark, ws.path("tag_counts"))


TAG_FREQUENCY_SQL = f"""WITH {TRAIN_CTE}
SELECT tag, count(*)::BIGINT AS n FROM (SELECT unnest({NORM_EXPR}) AS tag FROM train) GROUP BY tag"""


def run_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent normalised tags, ranked; ties by tag."""
    return tags.top_tags(tags.tag_frequency(_train(spark, data_dir)))


TOP_TAGS_SQL = f"""WITH {TRAIN_CTE},
freq AS (SELECT tag, count(*)::BIGINT AS n FROM (SELECT unnest({NORM_EXPR}) AS tag FROM train) GROUP BY tag)
SELECT (row_number() OVER (ORDER BY n DESC, tag COLLATE "C" ASC))::INT AS rank, tag, n
FROM freq ORDER BY n DESC, tag COLLATE "C" ASC LIMIT 20"""


def run_multi_hot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary flags of every training listing."""
    train = _train(spark, data_dir)
    vocabulary = tags.vocabulary_tags(tags.top_tags(tags.tag_frequency(train)))
    return train.select("row_id", *tags.multi_hot_columns(vocabulary))


MULTI_HOT_TAGS_SQL = f"""WITH {TRAIN_CTE},
freq AS (SELECT tag, count(*)::BIGINT AS n FROM (SELECT unnest({NORM_EXPR}) AS tag FROM train) GROUP BY tag),
vocab AS (SELECT (row_number() OVER (ORDER BY n DESC, tag COLLATE "C") - 1)::INT AS slot, tag
          FROM freq ORDER BY n DESC, tag COLLATE "C" LIMIT 20)
SELECT row_id,
{",\n".join(f"    CASE WHEN list_contains({NORM_EXPR}, (SELECT tag FROM vocab WHERE slot = {i})) THEN 1.0 ELSE 0.0 END::DOUBLE AS tag_{i:02d}" for i in range(20))}
FROM train"""


def run_approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-20 tags from bounded per-partition summaries."""
    return tags.approx_top_tags(_train(spark, data_dir))


# -- encoders ---------------------------------------------------------------------

# A manager's code from its class counts.
CODE_CASE = """CASE
    WHEN n1 = 0 AND n2 = 0 THEN 0
    WHEN n0 = 0 AND n2 = 0 THEN 6
    WHEN n0 = 0 AND n1 = 0 THEN 11
    WHEN n2 = 0 THEN CASE WHEN n0 > n1 THEN 1 ELSE 4 END
    WHEN n1 = 0 THEN CASE WHEN n0 > n2 THEN 3 ELSE 8 END
    WHEN n0 = 0 THEN CASE WHEN n1 > n2 THEN 7 ELSE 9 END
    WHEN n0 > n1 AND n0 > n2 THEN 2
    WHEN n1 > n0 AND n1 > n2 THEN 5
    ELSE 10 END"""

COUNTS_CTE = f"""{TRAIN_CTE},
counts AS (
    SELECT 'building' AS entity, building_id AS entity_id,
           count(*) FILTER (WHERE label = 0)::BIGINT AS n0,
           count(*) FILTER (WHERE label = 1)::BIGINT AS n1,
           count(*) FILTER (WHERE label = 2)::BIGINT AS n2
    FROM labelled GROUP BY building_id
    UNION ALL
    SELECT 'manager', manager_id,
           count(*) FILTER (WHERE label = 0)::BIGINT,
           count(*) FILTER (WHERE label = 1)::BIGINT,
           count(*) FILTER (WHERE label = 2)::BIGINT
    FROM labelled GROUP BY manager_id
),
scored AS (
    SELECT *, (n1 + 2 * n2)::DOUBLE / (n0 + n1 + n2)::DOUBLE AS score,
           CASE WHEN entity = 'manager' THEN ({CODE_CASE}) END::INT AS code
    FROM counts
),
fallbacks AS (SELECT entity, avg(score) AS fallback FROM scored GROUP BY entity)"""


def run_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, medium and high training listings per building and per manager."""
    return enc.entity_counts(_labelled(spark, data_dir))


CLASS_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT entity, entity_id, n0, n1, n2 FROM counts"


def run_building_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training label per building."""
    return enc.score_table(_labelled(spark, data_dir), "building_id")


BUILDING_SCORE_SQL = f"WITH {COUNTS_CTE} SELECT entity_id AS building_id, score FROM scored WHERE entity = 'building'"


def run_manager_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training label per manager."""
    return enc.score_table(_labelled(spark, data_dir), "manager_id")


MANAGER_SCORE_SQL = f"WITH {COUNTS_CTE} SELECT entity_id AS manager_id, score FROM scored WHERE entity = 'manager'"


def run_manager_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-mix code (0-11) per manager."""
    return enc.code_table(_labelled(spark, data_dir), "manager_id")


MANAGER_CODE_SQL = f"WITH {COUNTS_CTE} SELECT entity_id AS manager_id, code FROM scored WHERE entity = 'manager'"


def fallback_frame(labelled: DataFrame) -> DataFrame:
    """(entity, fallback): the unweighted mean of each entity's scores."""
    parts = [
        enc.score_table(labelled, key).agg(F.avg("score").alias("fallback")).select(F.lit(entity).alias("entity"), "fallback")
        for entity, key in enc.ENTITY_KEYS.items()
    ]
    return parts[0].unionByName(parts[1])


def run_fallback_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of an unseen building and of an unseen manager."""
    return fallback_frame(_labelled(spark, data_dir))


FALLBACK_MEAN_SQL = f"WITH {COUNTS_CTE} SELECT entity, fallback FROM fallbacks"


def fit_encoders(labelled: DataFrame) -> DataFrame:
    """Counts, score, code and fallback of every (entity, entity_id)."""
    table = enc.encoder_table(enc.entity_counts(labelled))
    return enc.with_fallbacks(table, enc.fallbacks_of(table))


def run_fit_entity_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit building and manager encodings; write the three lookup tables."""
    ws = Workspace.for_data(spark, data_dir)
    save_table(enc.encoder_table(enc.entity_counts(_labelled(spark, data_dir))), ws.path("encoders", "table"))
    table = load_table(spark, ws.path("encoders", "table"))
    for name, entity, value in enc.LOOKUPS:
        key = enc.ENTITY_KEYS[entity]
        rows = table.where(F.col("entity") == entity).select(F.col("entity_id").alias(key), value)
        save_table(rows, ws.path("encoders", name))
    return enc.with_fallbacks(table, enc.fallbacks_of(table))


FIT_ENTITY_ENCODERS_SQL = f"""WITH {COUNTS_CTE}
SELECT s.entity, s.entity_id, s.n0, s.n1, s.n2, s.score, s.code, f.fallback
FROM scored s JOIN fallbacks f USING (entity)"""


def _encoder_lookups(spark: SparkSession, data_dir: str):
    labelled = _labelled(spark, data_dir)
    managers = enc.class_counts(labelled, "manager_id").select(
        "manager_id",
        enc.mean_label_score(F.col("n0"), F.col("n1"), F.col("n2")).alias("score"),
        enc.manager_code_expr(F.col("n0"), F.col("n1"), F.col("n2")).alias("code"),
    )
    buildings = enc.score_table(labelled, "building_id")
    fallbacks = {"manager": enc.fallback_value(managers), "building": enc.fallback_value(buildings)}
    return managers, buildings, fallbacks


def run_lookup_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager and building scores of every current fresh listing, fallback when unseen."""
    managers, buildings, fallbacks = _encoder_lookups(spark, data_dir)
    rows = _current(spark, data_dir).select("row_id", "manager_id", "building_id")
    rows = attach_lookup(rows, managers, "manager_id", "manager_id", {"manager_score": ("score", fallbacks["manager"])})
    rows = attach_lookup(rows, buildings, "building_id", "building_id", {"building_score": ("score", fallbacks["building"])})
    return rows.select("row_id", "manager_score", "building_score")


LOOKUP_SCORE_SQL = f"""WITH {COUNTS_CTE}, {CURRENT_CTE}
SELECT c.row_id,
       coalesce(m.score, (SELECT fallback FROM fallbacks WHERE entity = 'manager')) AS manager_score,
       coalesce(b.score, (SELECT fallback FROM fallbacks WHERE entity = 'building')) AS building_score
FROM current_rows c
LEFT JOIN scored m ON m.entity = 'manager' AND m.entity_id = c.manager_id
LEFT JOIN scored b ON b.entity = 'building' AND b.entity_id = c.building_id"""


def run_lookup_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager code of every current fresh listing, -1 when unseen."""
    labelled = _labelled(spark, data_dir)
    codes = enc.code_table(labelled, "manager_id")
    rows = _current(spark, data_dir).select("row_id", "manager_id")
    rows = attach_lookup(rows, codes, "manager_id", "manager_id", {"manager_code": ("code", enc.UNSEEN_CODE)})
    return rows.select("row_id", "manager_code")


LOOKUP_CODE_SQL = f"""WITH {COUNTS_CTE}, {CURRENT_CTE}
SELECT c.row_id, coalesce(m.code, -1)::INT AS manager_code
FROM current_rows c LEFT JOIN scored m ON m.entity = 'manager' AND m.entity_id = c.manager_id"""


def run_fresh_manager_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, score and seen flag each current fresh listing inherits from its manager."""
    managers, _, fallbacks = _encoder_lookups(spark, data_dir)
    rows = _current(spark, data_dir).select("row_id", "manager_id")
    marked = managers.withColumn("seen", F.lit(True))
    rows = attach_lookup(
        rows,
        marked,
        "manager_id",
        "manager_id",
        {
            "manager_code": ("code", enc.UNSEEN_CODE),
            "manager_score": ("score", fallbacks["manager"]),
            "seen": ("seen", False),
        },
    )
    return rows.select("row_id", "manager_id", "manager_code", "manager_score", "seen")


FRESH_MANAGER_ENCODING_SQL = f"""WITH {COUNTS_CTE}, {CURRENT_CTE}
SELECT c.row_id, c.manager_id, coalesce(m.code, -1)::INT AS manager_code,
       coalesce(m.score, (SELECT fallback FROM fallbacks WHERE entity = 'manager')) AS manager_score,
       m.entity_id IS NOT NULL AS seen
FROM current_rows c LEFT JOIN scored m ON m.entity = 'manager' AND m.entity_id = c.manager_id"""


def run_unseen_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fresh rows, and those whose manager or building is unseen in training."""
    train = _train(spark, data_dir)
    rows = _current(spark, data_dir).select("row_id", "manager_id", "building_id")
    rows = flag_seen(rows, train, "manager_id", "manager_id", "manager_seen")
    rows = flag_seen(rows, train, "building_id", "building_id", "building_seen")
    return rows.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(~F.col("manager_seen")).alias("unseen_managers"),
        F.count_if(~F.col("building_seen")).alias("unseen_buildings"),
    ).select(*[F.col(c).cast("bigint") for c in ["current_rows", "unseen_managers", "unseen_buildings"]])


UNSEEN_ENTITY_COUNTS_SQL = f"""WITH {TRAIN_CTE}, {CURRENT_CTE}
SELECT count(*)::BIGINT AS current_rows,
       count(*) FILTER (WHERE manager_id IS NULL OR manager_id NOT IN (SELECT manager_id FROM train WHERE manager_id IS NOT NULL))::BIGINT AS unseen_managers,
       count(*) FILTER (WHERE building_id IS NULL OR building_id NOT IN (SELECT building_id FROM train WHERE building_id IS NOT NULL))::BIGINT AS unseen_buildings
FROM current_rows"""


# -- what the feed resends ------------------------------------------------------------


def building_turnover(fresh: DataFrame) -> DataFrame:
    """Buildings and arrival months in which over half of the deliveries were seen before.

    The first version of a listing is new, each later one a revision, and a
    further copy of a version a re-delivery.  One shuffle on row_id serves both
    the copies and the order of versions.
    """
    rows = fresh.select("row_id", "received_at", "building_id").repartition("row_id")
    versions = rows.groupBy("row_id", "received_at").agg(F.min("building_id").alias("building_id"), F.count("*").alias("n"))
    first = F.min("received_at").over(Window.partitionBy("row_id"))
    versions = versions.withColumn("revised", (F.col("received_at") > first).cast("bigint"))
    utc = F.expr("timestampadd(MICROSECOND, unix_micros(received_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')")  # whatever the session's zone
    month = F.substring(utc.cast("string"), 1, 7).alias("month")
    totals = versions.groupBy("building_id", month).agg(
        F.sum("n").alias("deliveries"), F.coalesce(F.sum("revised"), F.lit(0)).cast("bigint").alias("revisions"), F.sum(F.col("n") - 1).alias("redeliveries")
    )
    return totals.where("2 * (revisions + redeliveries) > deliveries")


def run_building_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds that resend stale listings, by building and month."""
    return building_turnover(read_fresh_rentals(spark, data_dir))


BUILDING_TURNOVER_SQL = """WITH versions AS (
    SELECT row_id, received_at, min(building_id) AS building_id, count(*) AS n,
           received_at > min(received_at) OVER (PARTITION BY row_id) AS revised
    FROM fresh_rentals GROUP BY row_id, received_at
)
SELECT building_id, strftime(received_at, '%Y-%m') AS month, sum(n)::BIGINT AS deliveries,
       count(*) FILTER (WHERE revised)::BIGINT AS revisions, sum(n - 1)::BIGINT AS redeliveries
FROM versions GROUP BY ALL HAVING 2 * (revisions + redeliveries) > deliveries"""


# -- sampling -----------------------------------------------------------------------

def _u(seed: int, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


def run_downsample_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 55% of the low-interest training rows."""
    return sampling.downsample_class(_labelled(spark, data_dir)).select("row_id", "label")


DOWNSAMPLE_CLASS_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id, label FROM labelled WHERE label = 0.0 AND {_u(123456, 'row_id')} < 0.55"""


def run_rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six copies per high row, two per medium row, the sampled low rows once."""
    return sampling.rebalance(_labelled(spark, data_dir)).select("row_id", "label", "copy_no")


REBALANCE_CTE = f"""{TRAIN_CTE},
copies AS (
    SELECT row_id, label, unnest(range(1, CASE WHEN label = 2.0 THEN 6 WHEN label = 1.0 THEN 2 ELSE 1 END + 1))::INT AS copy_no
    FROM labelled WHERE label <> 0.0 OR {_u(123456, 'row_id')} < 0.55
)"""

REBALANCE_CLASSES_SQL = f"WITH {REBALANCE_CTE} SELECT row_id, label, copy_no FROM copies"


def run_split_train_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalanced copies split 70/30 at random by copy."""
    copies = sampling.rebalance(_labelled(spark, data_dir))
    return sampling.split_copies(copies).select("row_id", "copy_no", "label", "side")


SPLIT_TRAIN_HOLDOUT_SQL = f"""WITH {REBALANCE_CTE}
SELECT row_id, copy_no, label,
       CASE WHEN {_u(11, "row_id || ':' || copy_no::VARCHAR")} < 0.7 THEN 'train' ELSE 'holdout' END AS side
FROM copies"""


def run_undersample_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersampled classes: 55% of low, 35% of medium, all high rows."""
    return sampling.undersample(_labelled(spark, data_dir)).select("row_id", "label")


UNDERSAMPLE_REBALANCE_SQL = f"""WITH {TRAIN_CTE}
SELECT row_id, label FROM labelled
WHERE (label = 0.0 AND {_u(123456, 'row_id')} < 0.55)
   OR (label = 1.0 AND {_u(111111, 'row_id')} < 0.35)
   OR label = 2.0"""


# -- neighbourhoods -------------------------------------------------------------------

BOX_SQL = "longitude > -74.05 AND longitude < -73.75 AND latitude > 40.55 AND latitude < 40.95"


def run_filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training points strictly inside the city box."""
    return geo.in_box_points(_train(spark, data_dir)).select("row_id", "longitude", "latitude")


FILTER_BOUNDING_BOX_SQL = f"WITH {TRAIN_CTE} SELECT row_id, longitude, latitude FROM train WHERE {BOX_SQL}"


def run_fit_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centres of the in-box training points, saved as a model."""
    centres = Chain(spark, data_dir).centres()
    return geo.centres_frame(spark, centres)


def run_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and squared distances per fitted centre."""
    centres = Chain(spark, data_dir).centres()
    points = geo.in_box_points(_train(spark, data_dir).select("longitude", "latitude"))
    return geo.cluster_cost(points, centres)


def run_assign_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre of every training listing, 20 outside the box."""
    centres = Chain(spark, data_dir).centres()
    return _train(spark, data_dir).select("row_id", geo.neighborhood(centres).alias("neighborhood"))


# -- description weights ----------------------------------------------------------------


def term_counts(lists: DataFrame, key: str, values: str) -> DataFrame:
    """(key, term, tf): how often each different string occurs in a row's list.

    Equal strings are neighbours in the sorted list, and a run's length is the
    distance to the start of the next one.  So no row leaves its task.  Strings must
    not be empty.
    """
    ordered = lists.select(key, F.sort_array(values).alias("terms"))
    placed = F.transform("terms", lambda term, i: F.struct(term.alias("term"), i.alias("at")))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))
    first = F.zip_with(placed, before, lambda p, b: F.when(p["term"] != F.coalesce(b, F.lit("")), p))
    starts = ordered.select(key, F.size("terms").alias("n"), F.filter(first, lambda p: p.isNotNull()).alias("starts"))
    ends = F.concat(F.slice("starts.at", 2, F.col("n")), F.array("n"))
    runs = starts.where("n > 0").select(key, F.inline(F.arrays_zip(F.col("starts.term").alias("term"), F.col("starts.at").alias("at"), ends.alias("end"))))
    return runs.select(key, "term", (F.col("end") - F.col("at")).cast("bigint").alias("tf"))


def description_tfidf(train: DataFrame) -> DataFrame:
    """tf-idf of every word piece of every non-null description.

    ``tf`` is a piece's count in its description, ``df`` the number of
    descriptions holding it and ``m`` the number of non-null descriptions;
    ``tfidf = tf * ln((m + 1) / (df + 1))``.  Pieces are the maximal runs of
    characters that are neither ASCII punctuation nor ASCII white space.
    """
    docs = train.where(F.col("description").isNotNull()).select("row_id", "description")
    m = docs.count()
    pieces = docs.select("row_id", F.regexp_extract_all("description", F.lit(C.TOKEN_PIECE), 0).alias("pieces"))
    tf = term_counts(pieces, "row_id", "pieces")
    df = pieces.select(F.explode(F.array_distinct("pieces")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    joined = attach_lookup(tf, df, "term", "term", {"df": ("df", 0)})
    weight = F.col("tf").cast("double") * F.log((F.lit(m + 1.0)) / (F.col("df").cast("double") + F.lit(1.0)))
    return joined.select("row_id", "term", F.col("tf").cast("bigint"), F.col("df").cast("bigint"), weight.alias("tfidf"))


def run_description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf weights of the training descriptions' word pieces."""
    return description_tfidf(among_repeats(read_rentals(spark, data_dir).select("row_id", "description"), training_rows))


DESCRIPTION_TFIDF_SQL = f"""WITH {TRAIN_CTE},
docs AS (SELECT row_id, description FROM train WHERE description IS NOT NULL),
terms AS (SELECT row_id, unnest(regexp_extract_all(description, '[^[:punct:][:space:]]+')) AS term FROM docs),
tf AS (SELECT row_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY row_id, term),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term)
SELECT tf.row_id, tf.term, tf.tf, df.df,
       tf.tf * ln(((SELECT count(*) FROM docs) + 1.0)::DOUBLE / (df.df + 1.0)::DOUBLE) AS tfidf
FROM tf JOIN df USING (term)"""


# -- reports ---------------------------------------------------------------------------

LEADERBOARD_SIZE = 20


def manager_leaderboard(labelled: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` managers whose training listings draw the most interest.

    Ranked by score (mean label) descending, then by listing count
    descending, then by manager_id; a top-k of one small aggregate.
    """
    counts = enc.class_counts(labelled, "manager_id")
    n0, n1, n2 = F.col("n0"), F.col("n1"), F.col("n2")
    table = counts.select(
        "manager_id",
        (n0 + n1 + n2).cast("bigint").alias("listings"),
        "n0",
        "n1",
        "n2",
        enc.mean_label_score(n0, n1, n2).alias("score"),
        enc.manager_code_expr(n0, n1, n2).alias("code"),
    )
    top = table.orderBy(F.col("score").desc(), F.col("listings").desc(), F.col("manager_id").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("listings").desc(), F.col("manager_id").asc())).cast("int")).select(
        "rank", "manager_id", "listings", "n0", "n1", "n2", "score", "code"
    )


def run_manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 managers by mean interest label of their training listings."""
    return manager_leaderboard(_labelled(spark, data_dir))


MANAGER_LEADERBOARD_SQL = f"""WITH {COUNTS_CTE},
board AS (
    SELECT entity_id AS manager_id, (n0 + n1 + n2)::BIGINT AS listings, n0, n1, n2, score, code
    FROM scored WHERE entity = 'manager'
)
SELECT (row_number() OVER (ORDER BY score DESC, listings DESC, manager_id COLLATE "C"))::INT AS rank,
       manager_id, listings, n0, n1, n2, score, code
FROM board ORDER BY score DESC, listings DESC, manager_id COLLATE "C" LIMIT 20"""
