"""Jobs over column files, and round trips of saved state.

Each ``run_*`` function takes a session and a data folder and returns a
DataFrame read back from what the job wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.operators import encoders as enc
from rentsignal.operators import geo, tags
from rentsignal.operators import model as mdl
from rentsignal.operators.rows import training_rows
from rentsignal.plans.chain import Chain
from rentsignal.plans.features import featurize, load_state
from rentsignal.plans.workspace import Workspace
from rentsignal.sources import column_files as cf
from rentsignal.sources.artifacts import import_text_lookup, import_text_vocabulary, load_table, save_table, write_text_lookup, write_text_vocabulary
from rentsignal.sources.tables import read_rental_files, read_rentals

# -- column files ------------------------------------------------------------------------


def run_read_column_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed value per (file, row_id); malformed files are quarantined by path."""
    ws = Workspace.for_data(spark, data_dir, purpose="files")
    files = read_rental_files(spark, data_dir)
    save_table(cf.quarantined_files(files), ws.path("file_quarantine"))
    save_table(cf.keyed_values(files), ws.path("column_values"))
    return load_table(spark, ws.path("column_values"))


def run_align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows aligned from keyed column values on row_id.

    A row needs a value (possibly null) in every used attribute of its drop;
    addresses are optional.  All attributes are aligned in one shuffle on
    row_id instead of one join per attribute, and a row_id seen in two drops
    is left out rather than fanned out.
    """
    rows, _ = cf.assemble_listings(cf.keyed_values(read_rental_files(spark, data_dir)))
    return cf.listings_from_rows(rows)


def ingest_files(spark: SparkSession, data_dir: str) -> Workspace:
    """Parse the column files into train and test listing tables (written)."""
    ws = Workspace.for_data(spark, data_dir, purpose="files")
    files = read_rental_files(spark, data_dir)
    save_table(cf.quarantined_files(files), ws.path("file_quarantine"))
    save_table(cf.keyed_values(files), ws.path("column_values"))
    rows, conflicts = cf.assemble_listings(load_table(spark, ws.path("column_values")))
    save_table(conflicts, ws.path("row_id_conflicts"))
    save_table(rows, ws.path("pivoted"))
    listings = cf.listings_from_rows(load_table(spark, ws.path("pivoted")))
    for split in ("train", "test"):
        save_table(listings.where(F.col("split") == split), ws.path(f"{split}_listings"))
    return ws


def run_ingest_column_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing row per row_id present in every required file of its drop."""
    ws = ingest_files(spark, data_dir)
    return load_table(spark, ws.path("train_listings")).unionByName(load_table(spark, ws.path("test_listings")))


def _files_chain(spark: SparkSession, data_dir: str, ws: Workspace) -> Chain:
    return Chain(
        spark,
        data_dir,
        workspace=Workspace(spark, ws.path("chain")),
        labelled=lambda: load_table(spark, ws.path("train_listings")),
        fresh=lambda: load_table(spark, ws.path("test_listings")),
    )


def run_fit_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit features from the labelled listings of the column files."""
    ws = ingest_files(spark, data_dir)
    chain = _files_chain(spark, data_dir, ws)
    chain.run("fit_features")
    return chain.table("train_features")


def run_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise and score the unlabelled listings of the column files with the rentals state and forest."""
    ws = ingest_files(spark, data_dir)
    main = Chain(spark, data_dir)
    main.ensure("train_and_evaluate")
    state = load_state(spark, main.out("state"))
    test = load_table(spark, ws.path("test_listings"))
    save_table(featurize(test, state), ws.path("test_features"))
    forest = mdl.load_forest(main.out("forest"))
    scored = mdl.predict(forest, load_table(spark, ws.path("test_features")), keep=["row_id", "listing_id"])
    save_table(scored.select("row_id", "listing_id", "prediction"), ws.path("test_predictions"))
    return load_table(spark, ws.path("test_predictions"))


# -- saved state ------------------------------------------------------------------------


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_rentals(spark, data_dir))


def run_vocabulary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ranked vocabulary and load it back."""
    ws = Workspace.for_data(spark, data_dir)
    vocabulary = tags.top_tags(tags.tag_frequency(_train(spark, data_dir)))
    save_table(vocabulary.coalesce(1), ws.path("roundtrip", "vocabulary"))
    return load_table(spark, ws.path("roundtrip", "vocabulary")).select("rank", "tag", "n")


def _lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    labelled = enc.attach_label(_train(spark, data_dir))
    return {
        "building_score": enc.score_table(labelled, "building_id").select(F.col("building_id").alias("entity_id"), F.col("score").alias("value")),
        "manager_code": enc.code_table(labelled, "manager_id").select(F.col("manager_id").alias("entity_id"), F.col("code").cast("double").alias("value")),
        "manager_score": enc.score_table(labelled, "manager_id").select(F.col("manager_id").alias("entity_id"), F.col("score").alias("value")),
    }


def _tagged(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("lookup"), "entity_id", F.col("value").cast("double").alias("value"))


def run_lookup_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three lookups as tables and load them back."""
    ws = Workspace.for_data(spark, data_dir)
    loaded = []
    for name, table in _lookups(spark, data_dir).items():
        save_table(table, ws.path("roundtrip", name))
        loaded.append(_tagged(name, load_table(spark, ws.path("roundtrip", name))))
    return reduce(DataFrame.unionByName, loaded)


def run_import_text_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookups in the '(key,value)' text form and import them again."""
    ws = Workspace.for_data(spark, data_dir)
    loaded = []
    for name, table in _lookups(spark, data_dir).items():
        path = ws.path("text_lookups", name)
        write_text_lookup(table, "entity_id", "value", path)
        loaded.append(_tagged(name, import_text_lookup(spark, path)))
    return reduce(DataFrame.unionByName, loaded)


def run_kmeans_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every training point with the fitted and with the saved-and-loaded centres."""
    chain = Chain(spark, data_dir)
    before = chain.centres()
    path = chain.out("kmeans_copy")
    geo.save_kmeans(geo.load_kmeans(chain.out("neighborhoods")), path)
    after = geo.centres_of(geo.load_kmeans(path))
    if before != after:
        raise AssertionError("loaded centres differ from the saved ones")
    return _train(spark, data_dir).select(
        "row_id", geo.neighborhood(before).alias("before"), geo.neighborhood(after).alias("after")
    )


def run_import_text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amenity vocabulary in its old text form, then import it as the table that feature jobs read."""
    ws = Workspace.for_data(spark, data_dir)
    vocabulary = tags.top_tags(tags.tag_frequency(_train(spark, data_dir)))
    write_text_vocabulary(vocabulary, ws.path("text_vocabulary"))
    save_table(import_text_vocabulary(spark, ws.path("text_vocabulary")), ws.path("imported_vocabulary"))
    return load_table(spark, ws.path("imported_vocabulary"))
