"""Structured Streaming versions of the incremental jobs.

Every stream reads Parquet files as they land, processes micro-batches in
``foreachBatch`` and merges into keyed tables whose merge is idempotent, so
a restart from the checkpoint (which replays an unfinished batch) neither
loses nor repeats rows.  Streams run with ``availableNow`` here, processing
everything present and stopping; a deployment uses a processing-time
trigger on the same code.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentsignal.functions.columns import encode_label, normalized_tags, row_is_valid
from rentsignal.operators import encoders as enc
from rentsignal.plans.chain import Chain
from rentsignal.operators.validation import problems
from rentsignal.plans.deliveries import Deliveries
from rentsignal.plans.features import featurize, load_state
from rentsignal.plans.merge_queries import CURRENT_COLUMNS, IncrementalScorer
from rentsignal.plans.workspace import Workspace
from rentsignal.sources import column_files as cf
from rentsignal.sources.keyed_table import BATCH, KeyedTable, batch_label
from rentsignal.sources.tables import FRESH_RENTALS_SCHEMA, SCHEMAS, conform, table_path
from rentsignal.operators.model import SLOT_COLUMNS


FEATURES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.StringType()), T.StructField("received_at", T.TimestampType()), T.StructField("valid", T.BooleanType())]
    + [T.StructField(name, T.DoubleType()) for name in SLOT_COLUMNS]
)

ENCODERS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("entity", "entity_id", "entity_key")]
    + [T.StructField(name, T.LongType()) for name in ("n0", "n1", "n2", "epoch")]
    + [T.StructField("score", T.DoubleType()), T.StructField("code", T.IntegerType())]
)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the files of table ``name`` in a data folder.

    A folder ``<name>.parquet`` is a landing folder whose new files are new
    data; a single file of that name is streamed from its folder with a
    file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and not os.path.isdir(path):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        path = data_dir
    return conform(reader.parquet(path), SCHEMAS[name], name)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _present_run(ws: Workspace, data_dir: str, name: str) -> Workspace:
    """Where the stream over table ``name`` keeps its state: a new place once a file was rewritten."""
    return Workspace(ws.spark, ws.path(f"run-{Deliveries(ws, data_dir, name).stream_run():06d}"))


def _write_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to, so that a replay repeats nothing."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


# -- current listings ----------------------------------------------------------------


def run_stream_upsert_fresh_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each micro-batch of fresh rows into the lasting current-listings table."""
    ws = Workspace.for_data(spark, data_dir, purpose="stream_upsert", inputs=())
    table = KeyedTable(spark, ws.path("current_rentals"), schema=FRESH_RENTALS_SCHEMA)
    run = _present_run(ws, data_dir, "fresh_rentals")
    _run(
        stream_table(spark, data_dir, "fresh_rentals"),
        lambda df, epoch: table.merge(df, f"{run.root[-6:]}-{batch_label(epoch)}"),
        run.path("_checkpoint"),
    )
    return table.read().select(*CURRENT_COLUMNS)


def run_stream_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current feature row per listing as fresh rows stream in.

    Rows that can't be featurised are written to ``quarantine``, with the reason.
    """
    chain = Chain(spark, data_dir)
    chain.ensure("fit_features")
    state = load_state(spark, chain.out("state"))
    ws = _present_run(Workspace.for_data(spark, data_dir, purpose="stream_features", inputs=("rentals",)), data_dir, "fresh_rentals")
    current = KeyedTable(spark, ws.path("current_rentals"))
    features = KeyedTable(spark, ws.path("features"), schema=FEATURES_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        label = batch_label(epoch)
        current.merge(batch, label)
        _write_parts(problems(batch, "fresh_rentals", check_label=False).withColumn(BATCH, F.lit(label)), ws.path("quarantine"), BATCH)
        versions = current.read_keys(batch.select("row_id"), up_to=label).persist()
        try:
            valid = versions.where(row_is_valid("description", "created"))
            rows = featurize(valid, state, carry=("received_at",)).withColumn("valid", F.lit(True))
            gone = versions.where(~row_is_valid("description", "created")).select("row_id", "received_at")
            for name in SLOT_COLUMNS:
                gone = gone.withColumn(name, F.lit(None).cast("double"))
            features.merge(rows.unionByName(gone.withColumn("valid", F.lit(False))), label)
        finally:
            versions.unpersist()

    _run(stream_table(spark, data_dir, "fresh_rentals"), handle, ws.path("_checkpoint"))
    return features.read().where("valid").select("row_id", *SLOT_COLUMNS)


def run_stream_score_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fresh listings as they stream in; a revision replaces its prediction."""
    ws = _present_run(Workspace.for_data(spark, data_dir, purpose="stream_score", inputs=("rentals",)), data_dir, "fresh_rentals")
    scorer = IncrementalScorer(spark, data_dir, ws)
    _run(
        stream_table(spark, data_dir, "fresh_rentals"),
        lambda df, epoch: scorer.process(batch_label(epoch), df),
        ws.path("_checkpoint"),
    )
    return scorer.table()


# -- tag counts over current listings -------------------------------------------------------


def run_stream_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tag counts over the current version of every fresh listing.

    Each batch writes the change it makes to the counts: for every row_id
    whose current version it replaces, the new version's tags count +1 and
    the old version's -1.  Both versions are read from the version log as
    of the batch, so a replayed batch writes the same change again.
    """
    ws = _present_run(Workspace.for_data(spark, data_dir, purpose="stream_tags", inputs=()), data_dir, "fresh_rentals")
    current = KeyedTable(spark, ws.path("current_rentals"), schema=FRESH_RENTALS_SCHEMA)
    deltas_path = ws.path("tag_deltas")

    def handle(batch: DataFrame, epoch: int) -> None:
        label = batch_label(epoch)
        current.merge(batch, label)
        keys = batch.select("row_id")
        after = current.read_keys(keys, up_to=label).select("row_id", "received_at", "features")
        before = current.read_keys(keys, before=label).select(
            "row_id", F.col("received_at").alias("old_at"), F.col("features").alias("old_features")
        )
        changed = after.join(before, "row_id", "left").where(
            F.col("old_at").isNull() | (F.col("old_at") != F.col("received_at"))
        )
        plus = changed.select(F.explode(normalized_tags("features")).alias("tag"), F.lit(1).alias("d"))
        minus = changed.where(F.col("old_at").isNotNull()).select(
            F.explode(normalized_tags("old_features")).alias("tag"), F.lit(-1).alias("d")
        )
        delta = plus.unionByName(minus).groupBy("tag").agg(F.sum("d").cast("bigint").alias("n"))
        _write_parts(delta.withColumn(BATCH, F.lit(label)), deltas_path, BATCH)

    _run(stream_table(spark, data_dir, "fresh_rentals"), handle, ws.path("_checkpoint"))
    try:
        deltas = spark.read.parquet(deltas_path)
    except AnalysisException:
        return spark.createDataFrame([], "tag string, n bigint")
    counts = deltas.groupBy("tag").agg(F.sum("n").cast("bigint").alias("n"))
    return counts.where(F.col("n") > 0)


# -- entity encoders ---------------------------------------------------------------------


def run_stream_entity_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, scores and codes maintained as labelled rows stream in.

    A streaming ``dropDuplicates`` on row_id counts every listing once; the
    per-entity counts are a streaming aggregation.  Each batch merges the
    entities that it changes into the encoder table and the three lookup tables.
    Fallbacks are computed when the table is read.
    The de-duplication state holds every row_id seen, so large deployments
    should use the RocksDB state store provider.
    """
    ws = _present_run(Workspace.for_data(spark, data_dir, purpose="stream_encoders", inputs=()), data_dir, "rentals")
    table = KeyedTable(spark, ws.path("encoders"), key="entity_key", order="epoch", schema=ENCODERS_SCHEMA)
    lookups = {name: KeyedTable(spark, ws.path("lookups", name), key=enc.ENTITY_KEYS[entity], order="epoch") for name, entity, _ in enc.LOOKUPS}
    rows = stream_table(spark, data_dir, "rentals").dropDuplicates(["row_id"])
    labelled = rows.select(
        encode_label("interest_level").alias("label"),
        F.explode(
            F.array(
                F.struct(F.lit("building").alias("entity"), F.col("building_id").alias("entity_id")),
                F.struct(F.lit("manager").alias("entity"), F.col("manager_id").alias("entity_id")),
            )
        ).alias("e"),
    ).select("label", "e.*")
    counts = labelled.groupBy("entity", "entity_id").agg(
        F.count_if(F.col("label") == 0.0).alias("n0"),
        F.count_if(F.col("label") == 1.0).alias("n1"),
        F.count_if(F.col("label") == 2.0).alias("n2"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            encoded = enc.encoder_table(batch).withColumn("epoch", F.lit(epoch).cast("bigint"))
            table.merge(encoded.withColumn("entity_key", F.to_json(F.struct("entity", "entity_id"))), batch_label(epoch))
            for name, entity, value in enc.LOOKUPS:
                rows = encoded.where(F.col("entity") == entity).select(F.col("entity_id").alias(enc.ENTITY_KEYS[entity]), value, "epoch")
                lookups[name].merge(rows, batch_label(epoch))
        finally:
            batch.unpersist()

    _run(counts, handle, ws.path("_checkpoint"), output_mode="update")
    encoded = table.read().drop("entity_key", "epoch")
    return enc.with_fallbacks(encoded, enc.fallbacks_of(encoded))


# -- column files -----------------------------------------------------------------------------

LISTING_ROW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.StringType()), T.StructField("drop_id", T.LongType()), T.StructField("split", T.StringType())]
    + [T.StructField(n, t) for n, t in cf.LISTING_COLUMNS]
)


VALUES_SCHEMA = (
    "path string, drop_id bigint, split string, attribute string, row_id string, num_value double, str_value string, "
    "list_value array<string>, drop bigint, epoch bigint"
)


def run_stream_ingest_column_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows from column files as they land, rebuilt per touched drop.

    Each batch's parsed values are written under its epoch (so a replay
    overwrites, never duplicates), then the listing rows of every drop the
    batch touched are rebuilt from all values of that drop.  A drop's files
    may land days apart: the drop's rows update as each file arrives.  A row_id
    that any two drops have values for is left out, complete or not.
    """
    ws = _present_run(Workspace.for_data(spark, data_dir, purpose="stream_files", inputs=()), data_dir, "rental_files")
    values_path = ws.path("column_values")
    listings_path = ws.path("listings")
    quarantine_path = ws.path("file_quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            _write_parts(cf.quarantined_files(batch).withColumn("epoch", F.lit(epoch)), quarantine_path, "epoch")
            values = cf.keyed_values(batch).withColumn("epoch", F.lit(epoch)).withColumn("drop", F.col("drop_id"))
            _write_parts(values, values_path, "drop", "epoch")
            drops = sorted(r[0] for r in batch.select("drop_id").distinct().collect())
        finally:
            batch.unpersist()
        if not drops:
            return
        values = spark.read.schema(VALUES_SCHEMA).parquet(values_path).where(F.col("drop").isin(drops)).drop("drop", "epoch")
        rows, _ = cf.assemble_listings(values.dropDuplicates(["path", "row_id"]))
        listings = cf.listings_from_rows(rows).checkpoint(eager=True)
        # One empty row per touched drop, so a drop left with no listing still replaces its old rows.
        placeholders = spark.createDataFrame(
            [(None, d, None) + (None,) * len(cf.LISTING_COLUMNS) for d in drops], LISTING_ROW_SCHEMA
        )
        _write_parts(listings.unionByName(placeholders).withColumn("drop", F.col("drop_id")), listings_path, "drop")

    _run(stream_table(spark, data_dir, "rental_files"), handle, ws.path("_checkpoint"))
    try:
        listings = spark.read.parquet(listings_path).drop("drop").where(F.col("row_id").isNotNull())
    except AnalysisException:
        return spark.createDataFrame([], LISTING_ROW_SCHEMA)
    several = spark.read.schema(VALUES_SCHEMA).parquet(values_path).groupBy("row_id").agg(F.min("drop").alias("first"), F.max("drop").alias("last")).where("first < last")
    return listings.join(several, "row_id", "left_anti")
