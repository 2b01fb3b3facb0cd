from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hotzones.schemas import TABLE_SCHEMAS
from hotzones.sinks import batch_log
from tests import awkward_data
from tests.support import write_parquet

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of tiny jobs, so compilation and JVM call overhead dominate.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest provided dataset."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(base_dir, "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with ties, duplicates, boundary values and malformed rows."""
    base_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_data.TABLES.items():
        write_parquet(base_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory where every table except `saved_centers` is empty."""
    base_dir = tmp_path_factory.mktemp("empty")
    for name, rows in awkward_data.TABLES.items():
        rows_to_write = rows if name == "saved_centers" else []
        write_parquet(base_dir / f"{name}.parquet", rows_to_write, TABLE_SCHEMAS[name])
    return str(base_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(batch_log, "FOLD_EVERY", 2)
