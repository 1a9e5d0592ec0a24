"""Shared fixtures: a local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from logweave import session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (session.builder("logweave-tests", "local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plain(value):
    """Spark and DuckDB values reduced to comparable Python values."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(df) -> list[tuple]:
    return [plain(r) for r in df.collect()]


def sort_key(row: tuple) -> str:
    return repr(row)
