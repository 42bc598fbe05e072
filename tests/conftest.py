"""Shared fixtures: one local session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from rentsignal.session import build_session

@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rentsignal-tests-")
    session = build_session(
        "rentsignal-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
