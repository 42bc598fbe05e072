"""Where jobs keep their outputs, and which outputs are complete.

A workspace is a folder under the cluster's shared ``spark.checkpoint.dir``
(see :func:`rentsignal.session.work_root`), one per state of an input data folder.
Every job (stage) writes its outputs with overwrite semantics and, last of
all, a small completion marker naming a fresh run id and the run ids of the
stages it read.  A stage is *current* when its marker exists and the run ids
it records are still those of its inputs, so a stopped chain resumes from
the last complete stage and never mixes outputs of two runs.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.session import work_root


#: Changes whenever outputs are laid out differently, so older ones are not read.
LAYOUT = "2"

#: The tables whose change makes saved outputs out of date.
INPUTS = ("rentals", "fresh_rentals", "rental_files")


#: What tells one state of a file from another.
FILE = ["path", "length", "modificationTime"]


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and time of every file under ``path``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*FILE)


def files_state(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Changes with any file under ``path``: its path, its length or its time."""
    return tuple(files_of(spark, path).agg(F.count("*"), F.bit_xor(F.xxhash64(*FILE))).first())


def input_state(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Changes with any file of the tables."""
    state = []
    for table in tables:
        try:
            state.append((table, *files_state(spark, f"{data_dir}/{table}.parquet")))
        except AnalysisException:  # a folder need not have every table
            continue
    return repr(state)


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_data(
        cls,
        spark: SparkSession,
        data_dir: str,
        purpose: str = "main",
        inputs: tuple[str, ...] = INPUTS,
        parameters: str = "",
    ) -> "Workspace":
        """The workspace of one input folder (and purpose) under the shared root.

        The folder name depends on the files of the ``inputs`` tables and on the
        parameters, so outputs of other inputs or settings are never picked up.
        Without ``inputs`` it lasts while the folder's files come and go.
        """
        name = data_dir if "://" in data_dir else os.path.abspath(data_dir)
        tag = hashlib.sha1(f"{name}|{purpose}|{LAYOUT}|{parameters}|{input_state(spark, data_dir, inputs)}".encode()).hexdigest()[:16]
        return cls(spark, f"{work_root(spark)}/rentsignal/{tag}")

    @classmethod
    def for_folder(cls, spark: SparkSession, *folders: str, parameters: str = "") -> "Workspace":
        """The workspace of folders of files, which changes with any file in them."""
        state = repr([files_state(spark, f) for f in folders])
        tag = hashlib.sha1(f"{LAYOUT}|{parameters}|{state}".encode()).hexdigest()[:16]
        return cls(spark, f"{work_root(spark)}/rentsignal/{tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- completion markers -------------------------------------------------

    def _marker(self, stage: str) -> str:
        return self.path("_markers", stage)

    def marker(self, stage: str) -> dict | None:
        try:
            rows = self.spark.read.text(self._marker(stage)).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        return json.loads(rows[0][0])

    def begin(self, stage: str) -> None:
        """Outputs of ``stage`` are about to be replaced: until it completes, they don't count."""
        self._write_marker(stage, {"run_id": None, "inputs": {}, "info": {}})

    def _write_marker(self, stage: str, content: dict) -> None:
        body = json.dumps(content)
        self.spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("overwrite").text(self._marker(stage))

    def complete(self, stage: str, inputs: dict[str, str] | None = None, info: dict | None = None) -> str:
        """Record ``stage`` as complete; returns its new run id."""
        run_id = uuid.uuid4().hex
        self._write_marker(stage, {"run_id": run_id, "inputs": inputs or {}, "info": info or {}})
        return run_id

    def run_id(self, stage: str) -> str | None:
        m = self.marker(stage)
        return m["run_id"] if m else None

    def is_current(self, stage: str, upstream: list[str]) -> bool:
        m = self.marker(stage)
        if m is None or m["run_id"] is None:
            return False
        for name in upstream:
            rid = self.run_id(name)
            if rid is None or m["inputs"].get(name) != rid:
                return False
        return True

    def upstream_ids(self, upstream: list[str]) -> dict[str, str]:
        return {name: self.run_id(name) for name in upstream}
