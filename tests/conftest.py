"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is taken from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlake.session import build_session

TABLES = ["loan_applications", "call_records", "loan_event_messages", "event_files", "dashboard_filters"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="loanlake-test-")
    session = build_session(
        "loanlake-tests", master="local[4]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
               "spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g",
               "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="loanlake-warehouse-")})
    session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="loanlake-out-")
