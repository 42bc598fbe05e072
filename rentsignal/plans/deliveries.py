"""Which files of a growing table a job has taken already.

A delivery is a file as it was at one time: a file that is rewritten is
delivered again.  Jobs record files after their rows are merged, so a stop
between the two repeats a merge, which changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentsignal.plans.workspace import FILE, Workspace, files_of
from rentsignal.sources.tables import SCHEMAS, conform, table_path

LEDGER = "path string, length bigint, modificationTime timestamp, run int"


class Deliveries:
    """The files of table ``name`` in a data folder, against those a workspace has on record."""

    def __init__(self, ws: Workspace, data_dir: str, name: str):
        self.spark: SparkSession = ws.spark
        self.name = name
        self.table = table_path(data_dir, name)
        self.ledger = ws.path("_taken", name)

    def taken(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER).parquet(self.ledger)
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER)

    def arrived(self) -> list[Row]:
        """Files that are new, or rewritten since they were taken, oldest first."""
        new = files_of(self.spark, self.table).join(self.taken(), FILE, "left_anti")
        return new.orderBy("modificationTime", "path").collect()

    def rows(self, files: list[Row]) -> DataFrame:
        """The rows of some of the files."""
        return conform(self.spark.read.parquet(*(f["path"] for f in files)), SCHEMAS[self.name], self.name)

    def record(self, files: list[Row], run: int = 0) -> None:
        rows = [(*(f[c] for c in FILE), run) for f in files]
        self.spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(self.ledger)

    def stream_run(self) -> int:
        """The number of the stream that reads the table, one more after each rewritten file.

        File streams know files by path alone and skip a rewritten one, so a
        new stream with its own checkpoint has to read it.
        """
        run = self.taken().agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
        files = self.arrived()
        if files:
            known = self.spark.createDataFrame([(f["path"],) for f in files], "path string").join(self.taken(), "path", "left_semi")
            if not known.isEmpty():
                run, files = run + 1, files_of(self.spark, self.table).collect()
            self.record(files, run)
        return run


def delivery_id(files: list[Row]) -> str:
    """The same for the same files in the same state."""
    return hashlib.sha1(repr([tuple(f[c] for c in FILE) for f in files]).encode()).hexdigest()[:16]
