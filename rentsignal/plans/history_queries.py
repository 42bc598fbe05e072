"""Every version of each fresh listing, with the time it was current and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentsignal.plans.deliveries import Deliveries
from rentsignal.plans.merge_queries import CURRENT_COLUMNS, merge_deliveries
from rentsignal.plans.workspace import Workspace
from rentsignal.sources.keyed_table import KeyedTable
from rentsignal.sources.tables import FRESH_RENTALS_SCHEMA

#: Rows that are equal in these are copies of one version.
VERSION = ["row_id", "received_at"]

VALUES = [c for c in CURRENT_COLUMNS if c not in VERSION]


def listing_history(versions: DataFrame) -> DataFrame:
    """Number the versions of each listing and compare each with the one before.

    A version is current until the next one was received, so one that arrives
    late takes its place in time.  All columns need one sort per row_id.
    """
    by_time = Window.partitionBy("row_id").orderBy("received_at")
    rows = versions.select(
        *CURRENT_COLUMNS,
        F.row_number().over(by_time).alias("version"),
        F.lead("received_at").over(by_time).alias("valid_to"),
        F.lag(F.struct(*VALUES)).over(by_time).alias("before"),
    )
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(VALUES)]
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return rows.select("row_id", "version", "received_at", "valid_to", changed.alias("changed"), *VALUES)


def run_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new deliveries into the lasting table of versions, and read the history from it."""
    ws = Workspace.for_data(spark, data_dir, purpose="history", inputs=())
    table = KeyedTable(spark, ws.path("versions"), key=VERSION, schema=FRESH_RENTALS_SCHEMA)
    merge_deliveries(Deliveries(ws, data_dir, "fresh_rentals"), lambda batch_id, batch: table.merge(batch, batch_id))
    return listing_history(table.read())


_DIFFERS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(VALUES))

#: Times are given in UTC.
LISTING_HISTORY_SQL = f"""WITH versions AS (SELECT DISTINCT ON (row_id, received_at) * FROM fresh_rentals),
compared AS (
    SELECT *, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to, [{_DIFFERS}] AS differs
    FROM versions WINDOW w AS (PARTITION BY row_id ORDER BY received_at)
)
SELECT row_id, version::INT AS version, received_at AT TIME ZONE 'UTC' AS received_at, valid_to AT TIME ZONE 'UTC' AS valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter(differs, lambda c: c IS NOT NULL) END AS changed, {", ".join(VALUES)}
FROM compared"""
